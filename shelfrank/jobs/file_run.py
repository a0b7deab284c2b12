"""File-based daily job for sites that only exchange CSV.

Each run overwrites ``latest/DATASET`` and appends to ``history/MODEL`` in the output folder.
Products with clicks but no impressions get a CTR of zero.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from shelfrank.functions.dates import get_processing_range
from shelfrank.operators.ranking import number_rows
from shelfrank.operators.unions import union_tagged
from shelfrank.plans.branches import run_concurrently
from shelfrank.rankings.events import (
    count_ad_events,
    count_views,
    filter_active,
    filter_days,
    filter_rankable,
)
from shelfrank.rankings.models import rank_by_ctr_zero, rank_by_views
from shelfrank.schemas import (
    ADS_LOG,
    ADVERTISERS,
    CTR_MODEL,
    DATE,
    LIST_DEPTH,
    LOGS,
    LONG,
    SCHEMAS,
    SCORE_COLUMN,
    TEXT,
    VIEWS_LOG,
    VIEWS_MODEL,
    schema_of,
)
from shelfrank.sources.csv_files import read_csv, replace_csv, write_csv
from shelfrank.sources.tables import Tables


def run_to_files(
    tables: Tables, folder: str, run_date: date, *, depth: int = LIST_DEPTH
) -> None:
    """Run the job over the input tables."""
    tables.require(*LOGS, ADVERTISERS)
    logs = {log: tables.read(log) for log in LOGS}
    rank_to_files(logs, tables.advertisers, folder, run_date, depth=depth)


def rank_to_files(
    logs: Mapping[str, DataFrame],
    advertisers: DataFrame,
    folder: str,
    run_date: date,
    *,
    depth: int = LIST_DEPTH,
) -> None:
    """Rank the day before ``run_date``. Not idempotent: a rerun appends a duplicate batch."""
    spark = advertisers.sparkSession

    def stage_events(log: str) -> DataFrame:
        events = filter_active(
            filter_days(logs[log], get_processing_range(run_date)), advertisers
        )
        return filter_rankable(replace_snapshot(events, folder, log))

    def save_ranking(ranking: DataFrame, model: str) -> DataFrame:
        return replace_snapshot(ranking.select(*SCHEMAS[model].names), folder, model)

    views_ranking, ctr_ranking = run_concurrently(
        spark,
        lambda: save_ranking(
            rank_by_views(count_views(stage_events(VIEWS_LOG)), depth), VIEWS_MODEL
        ),
        lambda: save_ranking(
            rank_by_ctr_zero(count_ad_events(stage_events(ADS_LOG)), depth), CTR_MODEL
        ),
    )
    run_concurrently(
        spark,
        lambda: append_batches(views_ranking, folder, VIEWS_MODEL),
        lambda: append_batches(ctr_ranking, folder, CTR_MODEL),
    )


def replace_snapshot(df: DataFrame, folder: str, dataset: str) -> DataFrame:
    """Overwrite the dataset's latest snapshot and return a DataFrame backed by the new files."""
    return replace_csv(df, f"{folder}/latest/{dataset}")


def add_batch_index(ranking: DataFrame, model: str) -> DataFrame:
    """Add a zero-based ``index`` per day, ordered by advertiser, descending score and product."""
    order_by = ["advertiser_id", desc(SCORE_COLUMN[model]), "product_id"]
    numbered = number_rows(ranking, ["date"], order_by).withColumn(
        "index", col("position") - 1
    )
    return numbered.select(*_history_schema(model).names)


def append_batches(ranking: DataFrame, folder: str, model: str) -> None:
    """Append daily rankings to the model's CSV history, creating it if it does not exist."""
    write_csv(
        add_batch_index(ranking, model), f"{folder}/history/{model}", mode="append"
    )


def read_file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Both CSV histories as model, index, advertiser_id, product_id, score and date."""
    histories = {
        model: read_csv(spark, f"{folder}/history/{model}", _history_schema(model))
        .withColumn(score_col, col(score_col).cast("double"))
        .withColumnRenamed(score_col, "score")
        for model, score_col in SCORE_COLUMN.items()
    }
    return union_tagged(histories, "model")


def _history_schema(model: str) -> StructType:
    score = SCHEMAS[model][SCORE_COLUMN[model]]
    return (
        schema_of(index=LONG, advertiser_id=TEXT, product_id=TEXT)
        .add(score)
        .add("date", DATE)
    )
