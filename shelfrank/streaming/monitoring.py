"""Streaming monitors for advertiser traffic, using ``logged_at`` as event time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, window

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import day_literal
from shelfrank.functions.rates import CLICK, IMPRESSION, ctr_floor_one
from shelfrank.operators.intervals import events_to_intervals, merge_intervals
from shelfrank.operators.unions import union_by_name
from shelfrank.rankings.events import filter_active, type_counts
from shelfrank.schemas import (
    ADS_LOG,
    DATE,
    TIMESTAMP_NTZ,
    LONG,
    TEXT,
    VIEWS_LOG,
    schema_of,
)
from shelfrank.sources.day_table import collect_distinct_days
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob

SLOTS_SCHEMA = schema_of(
    advertiser_id=TEXT,
    slot_start=TIMESTAMP_NTZ,
    impressions=LONG,
    clicks=LONG,
    date=DATE,
)
SESSIONS_SCHEMA = schema_of(
    advertiser_id=TEXT,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    resumed_at=TIMESTAMP_NTZ,
    date=DATE,
)
ALERTS_SCHEMA = schema_of(
    advertiser_id=TEXT, silent_since=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ, date=DATE
)

NOT_RESUMED = date.max


class SlidingCtrStream(StreamJob):
    """Computes CTR per active advertiser over ``length_hours`` windows, every ``slide_hours``.

    Events are pre-aggregated into tumbling slots one slide long, which are summed into windows.
    Each batch's counts are merged into the stored slots for its dates. No watermark is used, so
    events are never dropped for arriving late or because of the clock or time zone at restart.
    """

    def __init__(
        self, tables: Tables, folder: str, length_hours: int = 24, slide_hours: int = 6
    ) -> None:
        if length_hours % slide_hours:
            raise ValueError("a window must last a whole number of slides")
        super().__init__(tables, folder)
        self.length = f"{length_hours} hours"
        self.slide = f"{slide_hours} hours"
        self.slots = self._merged_table("slots", SLOTS_SCHEMA)

    def source(self, files_per_batch: int | None) -> DataFrame:
        events = self.tables.stream(ADS_LOG, files_per_batch)
        ctr_events = events.filter(col("type").isin(CLICK, IMPRESSION))
        return ctr_events.select("advertiser_id", "type", "logged_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_start = window("logged_at", self.slide)["start"].alias("slot_start")
        counts = batch_df.groupBy("advertiser_id", slot_start).agg(*type_counts())
        new_counts = self._hold(
            "arrived", counts.withColumn("date", col("slot_start").cast("date"))
        )
        days = collect_distinct_days(new_counts)
        if not days:
            return
        totals = (
            self.slots.read_before(batch_id, days)
            .unionByName(filter_active(new_counts, self.tables.advertisers))
            .groupBy("advertiser_id", "slot_start", "date")
            .agg(*sum_columns("impressions", "clicks"))
        )
        self.slots.replace_days(totals, days)

    def read(self) -> DataFrame:
        window_start = window("slot_start", self.length, self.slide)["start"]
        return (
            self.slots.read()
            .groupBy("advertiser_id", window_start.alias("window_start"))
            .agg(*sum_columns("impressions", "clicks"))
            .withColumn("ctr", ctr_floor_one(col("clicks"), col("impressions")))
        )


class OutageStream(StreamJob):
    """Alerts when an active advertiser has no views for longer than ``silence``.

    Views are sessionized, and each alert represents the gap after a session. Both are partitioned
    by the date views resumed, so a batch reprocesses only open records and those that resumed on
    or after the date of its earliest view. An open alert has a null ``resumed_at``.
    """

    def __init__(
        self, tables: Tables, folder: str, silence: timedelta = timedelta(days=1)
    ) -> None:
        super().__init__(tables, folder)
        self.silence = silence
        self.spells = self._merged_table("spells", SESSIONS_SCHEMA)
        self.alerts = self._day_table("alerts", ALERTS_SCHEMA)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.tables.stream(VIEWS_LOG, files_per_batch).select(
            "advertiser_id", "logged_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_intervals = events_to_intervals(
            batch_df, ["advertiser_id"], "logged_at", self.silence
        )
        new_intervals = self._hold("arrived", batch_intervals)
        min_ts = new_intervals.agg(F.min("first_at")).first()[0]
        if min_ts is None:
            return
        days = self.spells.days_since(min_ts.date())
        self.spells.replace_days(
            self._extend(self.spells.read_before(batch_id, days), new_intervals), days
        )
        updated_sessions = self.spells.read(self.spells.days_since(min_ts.date()))
        self.alerts.replace_days(
            self._alerts(updated_sessions), self.alerts.days_since(min_ts.date())
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("date")

    def _extend(self, sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
        # A sentinel session with a null advertiser tracks event-time progress across the whole log.
        sentinel = new_intervals.agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        intervals = union_by_name(
            [sessions, filter_active(new_intervals, self.tables.advertisers), sentinel]
        )
        advertiser_window = Window.partitionBy("advertiser_id").orderBy("first_at")
        partition_date = coalesce(
            col("resumed_at").cast("date"), day_literal(NOT_RESUMED)
        )
        return (
            merge_intervals(intervals, ["advertiser_id"], self.silence)
            .withColumn("resumed_at", lead("first_at").over(advertiser_window))
            .withColumn("date", partition_date)
        )

    def _alerts(self, sessions: DataFrame) -> DataFrame:
        max_ts = sessions.agg(F.max("last_at")).scalar()
        is_outage = col("last_at") + lit(self.silence) < coalesce("resumed_at", max_ts)
        outages = sessions.filter(col("advertiser_id").isNotNull() & is_outage)
        return outages.withColumnRenamed("last_at", "silent_since")
