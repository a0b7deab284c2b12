"""Incrementally update daily event counts as CSV files are uploaded or replaced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfrank.functions.columns import sum_columns
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.branches import run_concurrently
from shelfrank.schemas import DATE, TIMESTAMP_NTZ, LOGS, LONG, TEXT, UPLOADS, schema_of
from shelfrank.sources.day_table import collect_distinct_days
from shelfrank.sources.landing import FILE_KEY, bind_lines, upload_lines, upload_version
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob

COUNT_KEY = ("dataset", "date", "advertiser_id")

COUNTS_SCHEMA = schema_of(
    dataset=TEXT, date=DATE, advertiser_id=TEXT, events=LONG, files=LONG
)
VERSIONS_SCHEMA = schema_of(
    dataset=TEXT, file_name=TEXT, uploaded_at=TIMESTAMP_NTZ, upload_id=LONG, date=DATE
)
UPLOAD_COUNTS_SCHEMA = schema_of(
    upload_id=LONG,
    dataset=TEXT,
    event_day=DATE,
    advertiser_id=TEXT,
    events=LONG,
    date=DATE,
)


class UploadCountStream(StreamJob):
    """Counts the events in the latest upload of every file, per dataset, day and advertiser.

    ``versions`` tracks each file's latest upload, so even an empty upload supersedes an older
    version that arrives late. ``ledger`` stores the counts of each latest upload, so they can be
    retracted without rereading the old file. Both tables are partitioned by upload date.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self.counts = self._merged_table("counts", COUNTS_SCHEMA)
        self.versions = self._merged_table("versions", VERSIONS_SCHEMA)
        self.ledger = self._merged_table("ledger", UPLOAD_COUNTS_SCHEMA)
        self.successions = self._journal("successions")

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.tables.stream(UPLOADS, files_per_batch).filter(
            col("dataset").isin(*LOGS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version_changes = self.successions.keep(
            batch_id, _get_version_changes(batch_df, self.versions.read())
        )
        new, old = (
            _add_upload_date(version_changes.select(*FILE_KEY, f"{side}.*"))
            for side in ("new", "old")
        )
        days = collect_distinct_days(union_by_name([new, old]))
        replaced_ids = old.select("upload_id")

        upload_counts = self.ledger.read_before(batch_id, days)
        added = self._hold(
            "added",
            _count_events_per_upload(batch_df.join(new, "upload_id", "left_semi")),
        )
        removed = lookup_join(upload_counts, replaced_ids, ["upload_id"], "left_semi")
        unchanged_counts = lookup_join(
            upload_counts, replaced_ids, ["upload_id"], "left_anti"
        )
        unchanged_versions = self.versions.read_before(batch_id, days).join(
            replaced_ids, "upload_id", "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self._merge_counts(
                union_by_name(
                    [_to_count_deltas(added, 1), _to_count_deltas(removed, -1)]
                ),
                batch_id,
            ),
            lambda: self.ledger.replace_days(
                union_by_name([unchanged_counts, added]), days
            ),
            lambda: self.versions.replace_days(
                union_by_name([unchanged_versions, new]), days
            ),
        )

    def read(self) -> DataFrame:
        return self.counts.read()

    def _merge_counts(self, deltas: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(deltas)
        grouped = union_by_name(
            [self.counts.read_before(batch_id, days), deltas]
        ).groupBy(*COUNT_KEY)
        counts = grouped.agg(*sum_columns("events", "files")).filter(col("files") > 0)
        self.counts.replace_days(counts, days)


def _get_version_changes(uploads: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``new`` and ``old`` version of each file that ``uploads`` adds or supersedes."""
    incoming = uploads.groupBy(*FILE_KEY).agg(F.max(upload_version()).alias("new"))
    current = versions.select(*FILE_KEY, upload_version().alias("old"))
    is_newer = col("old").isNull() | (col("new") > col("old"))
    return incoming.join(current, list(FILE_KEY), "left").filter(is_newer)


def _add_upload_date(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn("date", col("uploaded_at").cast("date"))


def _count_events_per_upload(uploads: DataFrame) -> DataFrame:
    events = bind_lines(upload_lines(uploads)).dropna(subset=["date", "advertiser_id"])
    return (
        _add_upload_date(events.withColumnRenamed("date", "event_day"))
        .groupBy("upload_id", "date", "dataset", "event_day", "advertiser_id")
        .agg(count("*").alias("events"))
    )


def _to_count_deltas(upload_counts: DataFrame, sign: int) -> DataFrame:
    return upload_counts.select(
        "dataset",
        col("event_day").alias("date"),
        "advertiser_id",
        (sign * col("events")).alias("events"),
        lit(sign).alias("files"),
    )
