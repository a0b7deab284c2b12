import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shelfrank.llm import quality, queries
from shelfrank.llm.chain_crf import forward_backward
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def junk(dice, words):
    """Generate synthetic, deliberately corrupted text."""
    return prose(dice, words).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(
            (junk, prose)[n % 2](rng, rng.randint(3, 60)) for _ in range(1 + n % 5)
        )
        for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (0, 1),
        (200, 0),
        (201, None),
        (None, 1),
        (999, 0),
    ]
    docs = create_documents_df(spark, texts + EDGE_CASE_TEXTS)
    return quality.fit_quality_model(
        docs.union(docs), create_df(spark, LABELS_SCHEMA, labels), 150
    )


def test_forward_backward_matches_brute_force_enumeration():
    emissions = np.array([0.3, -2, 1.5, 40, -0.7])
    has_previous = np.array([0, 1, 1, 0, 1], bool)
    label_sequences = np.array(list(product([0, 1], repeat=5)))
    agreements = (label_sequences[:, 1:] == label_sequences[:, :-1])[
        :, has_previous[1:]
    ]
    weights = np.exp(label_sequences @ emissions + 1.3 * agreements.sum(axis=1))
    marginals, agreement_probs = forward_backward(emissions, 1.3, has_previous)
    assert marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert agreement_probs == pytest.approx(weights @ agreements / weights.sum())


def test_predicts_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out.groupBy("quality").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    rng = random.Random(1)
    lines = [
        prose(rng, 50),
        prose(rng, 50),
        junk(rng, 20),
        junk(rng, 9),
        prose(rng, 40),
    ]
    row = quality.score_quality(
        create_documents_df(spark, ["\n\n".join(lines)]), model
    ).first()
    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0, 1]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_and_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(2)
    clean_prefix_text = "\n".join(
        [prose(rng, 9)] * 5_000 + [junk(rng, 9) for _ in range(15_000)]
    )
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, clean_prefix_text, prose(rng, 30)]
        )
    )
    scores = [
        row.score
        for row in quality.score_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-2] < 0.5 < scores[-1]

    filtered_docs = quality.keep_good_documents(docs, model)
    assert filtered_docs.columns == docs.columns
    expected = [(n, "extra") for n, score in enumerate(scores) if score >= 0.5]
    assert sorted(collect_rows(filtered_docs.select("doc_id", "score"))) == expected


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    docs = create_documents_df(spark, ["Some text.", "###"])
    model = quality.fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert collect_rows(quality.score_quality(docs, model).select("score")) == [
        (0.5,),
        (0.5,),
    ]
