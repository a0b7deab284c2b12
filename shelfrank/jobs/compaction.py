"""Full rewrites of the history tables: import existing data and deduplicate repeated inserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.plans.scratch import materialize
from shelfrank.rankings.lists import clean_lists, union_models
from shelfrank.rankings.models import RANKED_PRODUCT
from shelfrank.schemas import LIST_DEPTH, MODELS, SCHEMAS, SCORE_COLUMN
from shelfrank.sources.history import History
from shelfrank.sources.tables import Tables


def import_history(tables: Tables, output: str) -> None:
    """Copy both histories unchanged to ``output``, partitioned by date for incremental writes."""
    tables.require(*MODELS)
    History(tables.spark, output).replace_all(tables.rankings)


def compact(tables: Tables, output: str, *, depth: int = LIST_DEPTH) -> DataFrame:
    """Write both histories to ``output`` with one deduplicated list per advertiser and day.

    ``output`` may already contain a history managed by these jobs. Returns the retained products
    with the number of ``copies`` merged into each.
    """
    tables.require(*MODELS)
    lists = clean_lists(union_models(tables.rankings), depth)
    deduplicated = materialize(
        lists.select("model", *RANKED_PRODUCT, "score", "copies")
    )
    History(tables.spark, output).replace_all(
        {
            model: deduplicated.filter(col("model") == model).withColumn(
                score_col, col("score").cast(SCHEMAS[model][score_col].dataType)
            )
            for model, score_col in SCORE_COLUMN.items()
        }
    )
    return deduplicated
