"""Named queries over the corpus tables ``documents``, ``labels``, ``embeddings`` and ``pages``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2

from shelfrank.llm import language, mixing, quality
from shelfrank.llm.bpe import BytePairCodec
from shelfrank.llm.line_dedup import remove_repeated_lines
from shelfrank.llm.main_text import extract_main_text
from shelfrank.llm.pivot_search import PivotIndex, quantize
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.plans.scratch import materialize
from shelfrank.sources.tables import Tables

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its transitive near-duplicate group."""
    return near_duplicate_groups(Tables(spark, sf_dir).as_stored("documents"))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = (
        Tables(spark, sf_dir)
        .as_stored("documents")
        .withColumn("held_out", _in_fold(2, of=4))
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    tables = Tables(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    docs = tables.as_stored("documents")
    model = quality.fit_quality_model(
        docs, tables.as_stored("labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        F.size("line_scores").alias("lines"),
        F.size(F.filter("line_scores", lambda score: score < quality.THRESHOLD)).alias(
            "bad_lines"
        ),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    tokens = load_codec(rank_file).round_trip(col("text")).alias("tokens")
    ids = array_join(col("tokens.ids").cast("array<string>"), ",")
    return docs.select("doc_id", tokens).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a 1.5-epoch mix, at most 2 epochs per source."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    size = mixing.word_count(col("text")).alias("size")
    doc_sizes = materialize(docs.select("doc_id", "source", size))
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        size=col("size"),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(
    spark: SparkSession,
    sf_dir: str,
    k: int = 5,
    query_stride: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` neighbours by integer inner product, excluding self-matches.

    The queries are the embeddings whose id is a multiple of ``query_stride``.
    """
    embeddings = Tables(spark, sf_dir).as_stored("embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_stride == 0).toDF(
        "query_id", "vector"
    )
    return PivotIndex.build(vectors).search(queries, k, skip_own=True)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus and ads."""
    pages = extract_main_text(Tables(spark, sf_dir).as_stored("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def load_codec(rank_file: str | None = None) -> BytePairCodec:
    """Load a codec from ``rank_file``, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to the folder of {RANK_FILE}"
        )
    return BytePairCodec.from_rank_file(
        rank_file or f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
