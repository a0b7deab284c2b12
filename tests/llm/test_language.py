import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfrank.llm import language, queries
from shelfrank.llm.ftrl import Example, Ftrl, fit_temperature
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

# Syllables for two synthetic test languages.
SYLLABLES = {"ka": ["ka", "ki", "tu", "mo"], "zü": ["zü", "sch", "eng", "ör"]}


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (
        queries.language_id(spark, data_dir).filter("held_out").join(docs, "doc_id")
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    count, accuracy, confidence = held_out.agg(
        F.count("*"), avg(is_correct), avg("score")
    ).first()
    assert count > 200 and accuracy > 0.97 and abs(confidence - accuracy) < 0.03


def test_handles_edge_cases_rare_language_and_long_texts(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 20, SYLLABLES[lang]), lang) for lang in ["ka"] * 600 + ["zü"] * 12
    ]
    rows += [
        *((text, None) for text in EDGE_CASE_TEXTS),
        (None, "xx"),
        ("123", "xx"),
        *rows[:1] * 300,
    ]
    model = language.fit_language_model(
        create_df(spark, "text string, lang string", rows), 80
    )
    assert model.languages == ("ka", "zü")

    mixed_text = prose(rng, 2_000, SYLLABLES["ka"]) + prose(
        rng, 80_000, SYLLABLES["zü"]
    )
    docs = create_documents_df(
        spark, [None, "", "12 + 34", "Kitu", "ZÜSCH", mixed_text]
    )
    predicted = language.identify_languages(with_conflicting_columns(docs), model)
    labels, scores = zip(
        *collect_rows(predicted.orderBy("doc_id").select("lang_pred", "score"))
    )
    assert labels == ("und", "und", "und", "ka", "zü", "zü")
    assert scores[:3] == (0, 0, 0) and all(0.5 < score <= 1 for score in scores[3:])


def test_model_without_training_data_predicts_undetermined(spark):
    model = language.fit_language_model(
        create_df(spark, "text string, lang string", [])
    )
    predicted = language.identify_languages(create_documents_df(spark, ["word"]), model)
    assert collect_rows(predicted) == [(0, "word", "und", 0.0)]


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = prose(random.Random(0), 300)
    expected = language._ngram_counts(text)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 7)
    assert np.array_equal(language._ngram_counts(text), expected)


def test_elastic_net_drops_uninformative_features():
    values = np.array([1, 0.01], np.float32)
    examples = [Example(np.array([n % 2, 2 + n]), values, n % 2) for n in range(200)]
    features, weights = Ftrl().fit(examples, classes=2)
    assert features.tolist() == weights.argmax(axis=1).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    logits = np.tile([3 * np.log(3), 0], (100, 1))
    assert fit_temperature(logits, [0, 0, 0, 1] * 25) == pytest.approx(3, rel=0.05)
