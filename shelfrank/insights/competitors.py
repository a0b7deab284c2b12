"""Competitor analysis based on shared products. Product ids are global across advertisers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shelfrank.operators.components import connected_components
from shelfrank.operators.similarity import nearest_sets
from shelfrank.operators.totals import with_group_totals
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.lists import drop_null_products
from shelfrank.schemas import LIST_DEPTH, PRODUCT_KEY


def find_similar_advertisers(catalogs: DataFrame, depth: int = LIST_DEPTH) -> DataFrame:
    """Find each advertiser's nearest neighbours by Jaccard similarity of their catalogs.

    ``catalogs`` must have one row per advertiser and product. It is scanned multiple times.
    """
    members = catalogs.select(*PRODUCT_KEY).toDF("owner", "item")
    column_mapping = {"owner": "advertiser_id", "other": "other_id"}
    return nearest_sets(members, depth).withColumnsRenamed(column_mapping)


def find_competitor_groups(history: DataFrame) -> DataFrame:
    """Group advertisers into connected components linked by shared recommended products.

    Each advertiser is linked to one representative per product instead of to every other
    advertiser. This yields the same components with at most one edge per catalog row.
    """
    catalogs = materialize(history.select(*PRODUCT_KEY).distinct())
    representative_agg = {"b": F.min("advertiser_id")}
    edges = with_group_totals(
        drop_null_products(catalogs), ["product_id"], representative_agg
    )
    labels = connected_components(edges.select(col("advertiser_id").alias("a"), "b"))
    members = (
        catalogs.select("advertiser_id")
        .distinct()
        .join(
            labels.withColumnRenamed("node", "advertiser_id"), "advertiser_id", "left"
        )
        .withColumn("component", coalesce("component", "advertiser_id"))
    )
    group_aggs = {"group_id": F.min("advertiser_id"), "group_size": count("*")}
    return with_group_totals(materialize(members), ["component"], group_aggs).drop(
        "component"
    )
