"""Published rankings. A *history* DataFrame unions both models, with ``model`` and ``score``."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc_nulls_last

from shelfrank.functions.dates import day_literal
from shelfrank.operators.ranking import top_k
from shelfrank.operators.unions import union_tagged
from shelfrank.rankings.models import RANKED_PRODUCT
from shelfrank.schemas import LIST_DEPTH, LOOKBACK_DAYS, MODEL_LIST_KEY, SCORE_COLUMN
from shelfrank.sources.tables import Tables


def union_models(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """The rankings as one history frame: model, advertiser_id, product_id, date and score."""

    def select_scores(model: str) -> DataFrame:
        score = col(SCORE_COLUMN[model]).cast("double")
        return rankings[model].select(*RANKED_PRODUCT, score.alias("score"))

    return union_tagged({model: select_scores(model) for model in rankings}, "model")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both models' history tables from ``data_dir`` into one history DataFrame."""
    return union_models(Tables(spark, data_dir).rankings)


def filter_recent(
    history: DataFrame, today: date, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows dated ``lookback`` days before ``today`` or later, with no upper bound."""
    return history.filter(col("date") >= day_literal(today - timedelta(days=lookback)))


def drop_null_products(history: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id``, which only pad a short ranking."""
    return history.filter(col("product_id").isNotNull())


def deduplicate_products(history: DataFrame) -> DataFrame:
    """Deduplicate products per ranking, with the max ``score`` and the row count as ``copies``."""
    return (
        drop_null_products(history)
        .groupBy(*MODEL_LIST_KEY, "product_id")
        .agg(F.max("score").alias("score"), count("*").alias("copies"))
    )


def ranking_order() -> list[Column]:
    """Return the sort order for products within a ranking."""
    return [desc_nulls_last("score"), asc("product_id")]


def clean_lists(history: DataFrame, depth: int = LIST_DEPTH) -> DataFrame:
    """Deduplicate each ranking and keep its top ``depth`` products, numbered by ``position``."""
    return top_k(deduplicate_products(history), MODEL_LIST_KEY, ranking_order(), depth)
