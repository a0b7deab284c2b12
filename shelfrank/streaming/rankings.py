"""Incrementally update both models' daily rankings as events arrive."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shelfrank.functions.columns import sum_columns
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.unions import union_by_name
from shelfrank.rankings.events import active_ad_counts, active_view_counts
from shelfrank.rankings.models import rank_by_ctr, rank_by_views
from shelfrank.schemas import (
    ADS_LOG,
    DAILY_PRODUCT_KEY,
    DATE,
    DOUBLE,
    LIST_DEPTH,
    LIST_KEY,
    LONG,
    TEXT,
    VIEWS_LOG,
    schema_of,
)
from shelfrank.sources.day_table import collect_distinct_days
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob

KEY_TYPES = {"date": DATE, "advertiser_id": TEXT, "product_id": TEXT}


class RankingStream(StreamJob):
    """Merges each batch into the stored counts, then recomputes the affected rankings.

    Counts are also kept for unranked products, so a product re-enters a ranking with its full
    totals. Each date partition holds one row per product, so the cost of a batch does not grow
    with the number of earlier batches.
    """

    log: str
    counts_schema: StructType
    ranking_schema: StructType

    def __init__(self, tables: Tables, folder: str, depth: int = LIST_DEPTH) -> None:
        super().__init__(tables, folder)
        self.depth = depth
        self.counts = self._merged_table("counts", self.counts_schema)
        self.ranking = self._merged_table("ranking", self.ranking_schema)

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one batch into daily counts."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the aggregate expressions that merge counts across batches."""

    @abstractmethod
    def rank(self, counts: DataFrame) -> DataFrame:
        """Compute rankings from daily counts."""

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.tables.stream(self.log, files_per_batch).drop("logged_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = self._hold("arrived", self.count(batch_df))
        days = collect_distinct_days(batch_counts)
        if not days:
            return
        combined = self.counts.read_before(batch_id, days).unionByName(batch_counts)
        self.counts.replace_days(
            combined.groupBy(*DAILY_PRODUCT_KEY).agg(*self.totals()), days
        )
        changed_keys = batch_counts.select(*LIST_KEY).distinct()
        counts = lookup_join(
            self.counts.read(days), changed_keys, LIST_KEY, "left_semi"
        )
        unchanged = self.ranking.read_before(batch_id, days).join(
            changed_keys, list(LIST_KEY), "left_anti"
        )
        self.ranking.replace_days(union_by_name([unchanged, self.rank(counts)]), days)

    def read(self) -> DataFrame:
        return self.ranking.read()


class TopProductsStream(RankingStream):
    """Maintains each advertiser's daily top products by view count."""

    log = VIEWS_LOG
    counts_schema = schema_of(**KEY_TYPES, views=LONG)
    ranking_schema = schema_of(**KEY_TYPES, count=LONG, position=IntegerType())

    def count(self, batch_df: DataFrame) -> DataFrame:
        return active_view_counts(batch_df, self.tables.advertisers)

    def totals(self) -> list[Column]:
        return sum_columns("views")

    def rank(self, counts: DataFrame) -> DataFrame:
        return rank_by_views(counts, self.depth)


class TopCtrStream(RankingStream):
    """Maintains each advertiser's daily top products by CTR, which can increase or decrease."""

    log = ADS_LOG
    counts_schema = schema_of(
        **KEY_TYPES, impressions=LONG, clicks=LONG, first_seen=LONG
    )
    ranking_schema = schema_of(**KEY_TYPES, ctr=DOUBLE, position=IntegerType())

    def count(self, batch_df: DataFrame) -> DataFrame:
        return active_ad_counts(batch_df, self.tables.advertisers)

    def totals(self) -> list[Column]:
        return [
            *sum_columns("impressions", "clicks"),
            F.min("first_seen").alias("first_seen"),
        ]

    def rank(self, counts: DataFrame) -> DataFrame:
        return rank_by_ctr(counts, self.depth)
