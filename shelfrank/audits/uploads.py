"""Data quality audit of uploaded CSV files, for reporting issues to their senders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, when

from shelfrank.operators.totals import with_group_totals
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.scratch import materialize_if_large
from shelfrank.sources.landing import (
    FILE_KEY,
    NEEDED_COLUMNS,
    OK,
    STATUSES,
    bind_lines,
    latest_uploads,
    upload_lines,
    upload_version,
)


def summarize_file_health(uploads: DataFrame) -> DataFrame:
    """Count each file's ``uploads`` and the lines of its latest version by status.

    ``copy_of`` names the first file, in name order, with identical content in the same dataset.
    It is set only for duplicates that have valid lines, as their events are double-counted.
    """
    uploads = uploads.filter(col("dataset").isin(*NEEDED_COLUMNS))
    versions = uploads.select(
        *FILE_KEY,
        struct(upload_version(), sha2("body", 256).alias("digest")).alias("version")
    )
    line_counts = (
        bind_lines(upload_lines(latest_uploads(uploads)))
        .groupBy(*FILE_KEY, "status")
        .count()
    )
    status_counts = [
        F.sum(when(col("status") == status, col("count")).otherwise(0)).alias(status)
        for status in STATUSES
    ]
    latest_digest = F.max("version")["digest"].alias("digest")
    file_stats = materialize_if_large(
        union_by_name([versions, line_counts])
        .groupBy(*FILE_KEY)
        .agg(count("version").alias("uploads"), *status_counts, latest_digest)
    )
    is_duplicate = (col(OK) > 0) & (col("original") != col("file_name"))
    return (
        with_group_totals(
            file_stats, ["dataset", "digest"], {"original": F.min("file_name")}
        )
        .withColumn("copy_of", when(is_duplicate, col("original")))
        .drop("digest", "original")
    )
