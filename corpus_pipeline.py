"""Build a tokenized training corpus from raw documents: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from shelfrank.llm import line_dedup, mixing, quality, simhash
from shelfrank.llm.queries import SOURCE_WEIGHTS, load_codec
from shelfrank.llm.rows import pack_columns, unpack_columns
from shelfrank.plans.scratch import (
    materialize,
    release,
    releasing_shuffles,
    scratch_scope,
)
from shelfrank.session import build_session
from shelfrank.sources.tables import Tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop low-quality, null and blank texts."""
    tables = Tables(spark, sf_dir)
    model = quality.fit_quality_model(
        tables.as_stored("documents"), tables.as_stored("labels")
    )
    return quality.keep_good_documents(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that end up empty are retained.
    """
    packed_df = pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    packed_df = packed_df.withColumn("row", col("row").withField("text", lit("")))
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast("long")
    return unpack_columns(
        line_dedup.remove_repeated_lines(packed_df), **updated_columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original id."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``lossless`` flags rows that round-trip exactly."""
    packed_df = pack_columns(docs, tokens=load_codec().round_trip(col("text")))
    return unpack_columns(
        packed_df,
        token_ids=col("tokens.ids"),
        n_tokens=size("tokens.ids").cast("long"),
        lossless=col("tokens.decoded") == coalesce("row.text", lit("")).cast("binary"),
    ).drop("text")


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing the output of each."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    for _, stage in STAGES:
        with releasing_shuffles(spark), scratch_scope(spark) as retained_dfs:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            retained_dfs.append(docs)
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
