"""Ingest the active advertiser list, which is delivered as multiple CSV files."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    nullif,
    pmod,
    when,
    xxhash64,
)

from shelfrank.functions.dates import timestamp_ntz_literal, time_bucket
from shelfrank.operators.intervals import merge_intervals
from shelfrank.operators.skew import ROWS_PER_TASK, apply_by_group_size
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.scratch import materialize
from shelfrank.schemas import ADVERTISERS
from shelfrank.sources.landing import bind_lines, upload_lines
from shelfrank.sources.tables import Tables, replace_table

MERGED_PARTS = 256


def extract_advertiser_records(lines: DataFrame) -> DataFrame:
    """The readable lines of landed list files that name an ``advertiser_id``."""
    return bind_lines(lines.filter(col("dataset") == ADVERTISERS)).dropna(
        subset="advertiser_id"
    )


def sync_advertisers(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the advertiser table in ``folder`` with the distinct ids from the landed files.

    Returns every id in the old or new list with its ``change`` (added, removed or kept) and the
    number of ``files`` that contain it.
    """
    tables = Tables(lines.sparkSession, folder)
    sources = [
        extract_advertiser_records(lines)
        .select("advertiser_id", "file_name")
        .distinct()
    ]
    if tables.has(ADVERTISERS):
        sources.append(tables.advertisers.dropna())
    ids = materialize(
        union_by_name(sources)
        .groupBy("advertiser_id")
        .agg(
            count("file_name").alias("files"),
            F.max(isnull("file_name")).alias("was_stored"),
        )
    )
    replace_table(
        ids.filter(col("files") > 0).select("advertiser_id"), tables.path(ADVERTISERS)
    )
    change_type = when(~col("was_stored"), "added").when(col("files") == 0, "removed")
    return ids.select(
        "advertiser_id", change_type.otherwise("kept").alias("change"), "files"
    )


def build_activity_periods(
    uploads: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build each advertiser's contiguous activity periods as ``[valid_from, valid_to)`` intervals.

    An id is active while the latest upload of any file contains it; ``valid_to`` is null if it is
    still active. Uploads with the same timestamp take effect together, so moving an id between
    files does not create a gap.
    """
    uploads = uploads.filter(col("dataset") == ADVERTISERS)
    max_timestamp = timestamp_ntz_literal(datetime.max)
    versions = uploads.groupBy("file_name", "uploaded_at").agg(
        F.max("upload_id").alias("upload_id")
    )
    end_times = apply_by_group_size(
        versions,
        ["file_name"],
        _with_next_upload,
        _with_next_upload_bucketed,
        rows_per_task,
    ).select("upload_id", coalesce("next_at", max_timestamp).alias("last_at"))
    intervals = extract_advertiser_records(
        upload_lines(uploads.join(end_times, "upload_id"))
    ).select(
        "advertiser_id", "file_name", col("uploaded_at").alias("first_at"), "last_at"
    )
    # Merge on a salted key first to avoid skew from ids that appear in many uploads.
    file_day_hash = xxhash64("file_name", col("first_at").cast("date"))
    salted = intervals.withColumn("part", pmod(file_day_hash, lit(MERGED_PARTS)))
    periods = merge_intervals(
        merge_intervals(salted, ["advertiser_id", "part"]), ["advertiser_id"]
    )
    return periods.select(
        "advertiser_id",
        col("first_at").alias("valid_from"),
        nullif(col("last_at"), max_timestamp).alias("valid_to"),
    )


def get_advertisers_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the advertisers that were active at ``as_of``, for point-in-time reruns."""
    as_of_ts = timestamp_ntz_literal(as_of)
    is_unexpired = col("valid_to").isNull() | (as_of_ts < col("valid_to"))
    return periods.filter((col("valid_from") <= as_of_ts) & is_unexpired).select(
        "advertiser_id"
    )


def _with_next_upload(
    versions: DataFrame, within: Sequence[str] = ("file_name",)
) -> DataFrame:
    upload_window = Window.partitionBy(*within).orderBy("uploaded_at")
    return versions.withColumn("next_at", lead("uploaded_at").over(upload_window))


def _with_next_upload_bucketed(versions: DataFrame) -> DataFrame:
    """Add the next upload time, bucketing by minute to avoid skew on frequently uploaded files."""
    bucket_key = ["file_name", "slot"]
    bucketed = versions.withColumn(
        "slot", time_bucket(col("uploaded_at"), timedelta(minutes=1))
    )
    first_uploads = bucketed.groupBy(*bucket_key).agg(
        F.min("uploaded_at").alias("uploaded_at")
    )
    next_buckets = _with_next_upload(first_uploads).select(
        *bucket_key, col("next_at").alias("later_at")
    )
    joined = _with_next_upload(bucketed, bucket_key).join(next_buckets, bucket_key)
    return joined.select(
        *versions.columns, coalesce("next_at", "later_at").alias("next_at")
    )
