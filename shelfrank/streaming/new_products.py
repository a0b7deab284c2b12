"""Track products that have traffic but have never been recommended."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when
from pyspark.sql.types import StructType

from shelfrank.rankings.events import union_logs, filter_active, drop_null_ids
from shelfrank.rankings.lists import union_models
from shelfrank.schemas import (
    ADS_LOG,
    DATE,
    TIMESTAMP_NTZ,
    LOGS,
    PRODUCT_KEY,
    TEXT,
    VIEWS_LOG,
    schema_of,
)
from shelfrank.sources.bucketed import BucketedSet
from shelfrank.sources.day_table import collect_distinct_days
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob

NEW_PRODUCTS_SCHEMA = schema_of(
    advertiser_id=TEXT,
    product_id=TEXT,
    first_at=TIMESTAMP_NTZ,
    first_log=TEXT,
    date=DATE,
)


class NewProductStream(StreamJob):
    """Maintains one first-seen record per never-recommended product of an active advertiser.

    Records are partitioned by first-seen date, so only a late file rewrites an older partition.
    First-seen records and recommended products are also bucketed by product, so a batch can be
    joined to both tables without shuffling either.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self.register = self._merged_table("new_products", NEW_PRODUCTS_SCHEMA)
        self.sightings = self._journal("sightings")
        self.known = self._by_product("known", "first_at", "first_log")

    def source(self, files_per_batch: int | None) -> DataFrame:
        logs = union_logs(*(self.tables.stream(log, files_per_batch) for log in LOGS))
        return drop_null_ids(logs).select(*PRODUCT_KEY, "log", "logged_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = list(PRODUCT_KEY)
        first_seen = struct("first_at", "first_log")
        existing = (
            self.known.read().groupBy(*join_keys).agg(F.min(first_seen).alias("known"))
        )
        updates = self.sightings.keep(
            batch_id,
            filter_active(_get_first_seen(batch_df), self.tables.advertisers)
            .join(self._recommended, join_keys, "left_anti")
            .join(existing, join_keys, "left")
            .filter(col("known").isNull() | (first_seen < col("known"))),
        )
        old_and_new_day = array("date", col("known.first_at").cast("date"))
        days = collect_distinct_days(
            updates.select(explode(old_and_new_day).alias("date"))
        )
        unchanged = self.register.read_before(batch_id, days).join(
            updates, join_keys, "left_anti"
        )
        self.register.replace_days(unchanged.unionByName(updates.drop("known")), days)
        self.known.append(updates)

    def read(self) -> DataFrame:
        return self.register.read().drop("date")

    @cached_property
    def _recommended(self) -> DataFrame:
        """Recommended products, read once per run: any added later will already have been seen."""
        recommended = self._by_product("recommended")
        recommended.replace(union_models(self.tables.rankings))
        return recommended.read()

    def _by_product(self, name: str, *extra_columns: str) -> BucketedSet:
        schema = StructType(
            [NEW_PRODUCTS_SCHEMA[column] for column in (*PRODUCT_KEY, *extra_columns)]
        )
        return BucketedSet(
            self.spark, f"{self.folder}/work/{name}", schema, PRODUCT_KEY
        )


def _get_first_seen(events: DataFrame) -> DataFrame:
    first_at = F.min("logged_at")
    first_ad_at = F.min(when(col("log") == ADS_LOG, col("logged_at")))
    return events.groupBy(*PRODUCT_KEY).agg(
        first_at.alias("first_at"),
        when(first_ad_at == first_at, ADS_LOG).otherwise(VIEWS_LOG).alias("first_log"),
        first_at.cast("date").alias("date"),
    )
