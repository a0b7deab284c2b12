"""Detect click bursts and clicks without an impression, using ``logged_at`` as event time."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfrank.functions.dates import (
    DayRange,
    timestamp_ntz_literal,
    add_clamped,
    time_bucket,
    duration_seconds,
)
from shelfrank.functions.rates import CLICK, IMPRESSION, is_event_type
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.intervals import events_to_intervals, merge_intervals
from shelfrank.operators.unions import union_by_name
from shelfrank.rankings.events import drop_null_ids
from shelfrank.rankings.floods import FLOOD_CLICKS, FLOOD_GAP
from shelfrank.schemas import (
    ADS_LOG,
    DATE,
    TIMESTAMP_NTZ,
    LONG,
    PRODUCT_KEY,
    TEXT,
    dated_schema,
    schema_of,
)
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob

RUNS_SCHEMA = schema_of(
    advertiser_id=TEXT,
    product_id=TEXT,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    clicks=LONG,
    date=DATE,
)
MATCHES_SCHEMA = schema_of(
    click_seq=LONG,
    advertiser_id=TEXT,
    product_id=TEXT,
    impression_seq=LONG,
    delay_seconds=LONG,
    logged_at=TIMESTAMP_NTZ,
    date=DATE,
)


class ClickBurstStream(StreamJob):
    """Detects bursts of ``min_clicks`` or more clicks on a product, spaced at most ``gap`` apart.

    Bursts are reported while still in progress. Click sessions are partitioned by end date, and
    those below the threshold are also stored because later batches can extend or merge them.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        gap: timedelta = FLOOD_GAP,
        min_clicks: int = FLOOD_CLICKS,
    ) -> None:
        super().__init__(tables, folder)
        self.gap = gap
        self.min_clicks = min_clicks
        self.runs = self._merged_table("runs", RUNS_SCHEMA)

    def source(self, files_per_batch: int | None) -> DataFrame:
        clicks = self.tables.stream(ADS_LOG, files_per_batch).filter(
            is_event_type(CLICK)
        )
        return drop_null_ids(clicks).select(*PRODUCT_KEY, "logged_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_intervals = events_to_intervals(
            batch_df, PRODUCT_KEY, "logged_at", self.gap
        )
        new_intervals = self._hold(
            "arrived", batch_intervals.withColumnRenamed("rows", "clicks")
        )
        min_ts = new_intervals.agg(F.min("first_at")).first()[0]
        if min_ts is None:
            return
        days = self.runs.days_since(add_clamped(min_ts, -self.gap).date())
        intervals = union_by_name(
            [self.runs.read_before(batch_id, days), new_intervals]
        )
        sessions = merge_intervals(intervals, PRODUCT_KEY, self.gap, add_up=["clicks"])
        self.runs.replace_days(
            sessions.withColumn("date", col("last_at").cast("date")), days
        )

    def read(self) -> DataFrame:
        return self.runs.read().filter(col("clicks") >= self.min_clicks).drop("date")


class ClickMatchingStream(StreamJob):
    """Matches each click to its product's latest impression at most ``horizon`` before it.

    Each batch matches its own clicks and rematches stored clicks that its impressions may precede.
    """

    def __init__(
        self, tables: Tables, folder: str, horizon: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(tables, folder)
        self.horizon = horizon
        self.events = self._batch_table("events", dated_schema(ADS_LOG))
        self.matches = self._merged_table("matches", MATCHES_SCHEMA)

    def source(self, files_per_batch: int | None) -> DataFrame:
        events = self.tables.stream(ADS_LOG, files_per_batch)
        dated_events = events.withColumn("date", col("logged_at").cast("date"))
        return dated_events.filter(col("type").isin(CLICK, IMPRESSION))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.add(batch_df, batch_id)
        batch_days = self.events.days_of(batch_id)
        if not batch_days:
            return
        new_events = self.events.read_batches(range(batch_id, batch_id + 1), batch_days)
        min_ts, max_ts = new_events.agg(F.min("logged_at"), F.max("logged_at")).first()
        start_ts = add_clamped(min_ts, -self.horizon)
        end_ts = add_clamped(max_ts, self.horizon)
        is_affected = _logged_between(min_ts, end_ts)

        days = _expand_days(batch_days, self.horizon)
        clicks = self.events.read(days).filter(is_event_type(CLICK) & is_affected)
        impressions = self.events.read(_expand_days(days, -self.horizon)).filter(
            is_event_type(IMPRESSION) & _logged_between(start_ts, end_ts)
        )
        unaffected_matches = self.matches.read_before(batch_id, days).filter(
            ~is_affected
        )
        updated_matches = match_clicks(clicks, impressions, self.horizon)
        self.matches.replace_days(unaffected_matches.unionByName(updated_matches), days)

    def read(self) -> DataFrame:
        return self.matches.read().drop("logged_at", "date")


def match_clicks(
    clicks: DataFrame, impressions: DataFrame, horizon: timedelta
) -> DataFrame:
    """As-of join clicks to impressions; ``impression_seq`` and ``delay_seconds`` are null if unmatched."""
    logged_at = col("logged_at")
    minute_bucket = time_bucket(logged_at, timedelta(minutes=1))
    joined = as_of_join(
        clicks, impressions, PRODUCT_KEY, "logged_at", "seq", slot=minute_bucket
    )
    delay = logged_at - col("match.logged_at")
    within_horizon = delay <= lit(horizon)
    return joined.select(
        col("seq").alias("click_seq"),
        *PRODUCT_KEY,
        when(within_horizon, col("match.seq")).alias("impression_seq"),
        when(within_horizon, duration_seconds(delay)).alias("delay_seconds"),
        "logged_at",
        "date",
    )


def _expand_days(days: Iterable[date], offset: timedelta) -> set[date]:
    """Return all dates covered by extending each full day by the signed ``offset``."""
    expanded_days = set()
    for day in days:
        boundary = datetime.combine(
            day, time.max if offset > timedelta(0) else time.min
        )
        expanded_days.update(
            DayRange(*sorted([day, add_clamped(boundary, offset).date()]))
        )
    return expanded_days


def _logged_between(start: datetime, end: datetime) -> Column:
    return col("logged_at").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
