import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.llm import queries
from shelfrank.plans.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_rows

TABLES = ("documents", "labels", "embeddings", "pages")
QUERIES = (
    queries.language_id,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.nearest_vectors,
    queries.page_texts,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, sample_data, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(sample_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    sample = pq.read_table(f"{data_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    table = pa.concat_tables(
        [sample, sample[:3], pa.Table.from_pylist([*edge_cases, {}], sample.schema)]
    )
    results = [with_conflicting_columns(spark.createDataFrame(table))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, quality_filtered, line_deduped, doc_deduped, mixed, tokenized = (
        result.collect() for result in results
    )

    labels = collect_rows(
        spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    )
    retained_ids = {row.doc_id for row in quality_filtered}
    assert all((doc_id in retained_ids) == bool(label) for doc_id, label in labels)

    texts = {row.doc_id: row.text for row in line_deduped}
    lines = [
        line for text in texts.values() for line in text.split("\n") if line.strip()
    ]
    assert len(line_deduped) == len(quality_filtered) and len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    assert len({row.text for row in doc_deduped}) == len(doc_deduped) < len(texts)
    assert {row.doc_id for row in mixed} <= {row.doc_id for row in doc_deduped}
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)

    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in mixed
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in tokenized)
