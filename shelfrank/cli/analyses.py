"""CLI commands for models, sketches and named queries."""

import inspect
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.catalog import named_queries
from shelfrank.cli.options import TRAINERS, Assignments, day_list, day_range
from shelfrank.errors import InputError
from shelfrank.functions.dates import DayRange
from shelfrank.insights.sketches import DailySketchStore
from shelfrank.learning.model_folder import ModelFolder
from shelfrank.learning.next_day_ranker import rank_from_logs
from shelfrank.learning.segments import segment_advertisers
from shelfrank.schemas import LIST_DEPTH
from shelfrank.sources.tables import Tables

# Parsers for query parameters, keyed by the type of the parameter's default value.
PARSERS = {date: date.fromisoformat, DayRange: day_range, str: str, tuple: day_list}


def train(
    spark: SparkSession,
    learner: str,
    data: str,
    output: str,
    training_days: DayRange,
    test_days: DayRange,
    location: Assignments = (),
) -> None:
    """Train a model and save it with its predictions and its evaluation against a baseline."""
    tables = Tables(spark, data, dict(location))
    TRAINERS[learner](tables, ModelFolder(spark, output), training_days, test_days)


def rank_learned(
    spark: SparkSession,
    data: str,
    saved: str,
    output: str,
    dates: DayRange,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
) -> None:
    """Write rankings for a date range using a trained next-day model."""
    tables = Tables(spark, data, dict(location))
    model_folder = ModelFolder(spark, saved)
    _write_or_show(rank_from_logs(tables, model_folder, dates, depth), output)


def segment(
    spark: SparkSession, data: str, output: str, location: Assignments = ()
) -> None:
    """Segment advertisers by hourly view profile and save the assignments and mean profiles."""
    tables = Tables(spark, data, dict(location))
    model_folder = ModelFolder(spark, output)
    model_folder.save(
        "segments", segment_advertisers(tables.views, tables.advertisers, model_folder)
    )


def summarize_views(
    spark: SparkSession,
    data: str,
    output: str,
    dates: DayRange,
    location: Assignments = (),
) -> None:
    """Store a daily sketch of each advertiser's viewed products."""
    tables = Tables(spark, data, dict(location))
    DailySketchStore(spark, output).store(tables.views, tables.advertisers, dates)


def count_products(
    spark: SparkSession, saved: str, dates: DayRange, output: str | None = None
) -> None:
    """Estimate each advertiser's distinct product count over a date range from stored sketches."""
    _write_or_show(DailySketchStore(spark, saved).over(dates), output)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    param: Assignments = (),
) -> None:
    """Run a named query and write the result as Parquet or print its first rows."""
    query_fn = named_queries().get(name)
    if query_fn is None:
        raise InputError(f"there is no query {name!r}")
    defaults = query_fn.__kwdefaults__ or {}
    if unknown_params := dict(param).keys() - defaults.keys():
        raise InputError(f"{name} has no setting {', '.join(sorted(unknown_params))}")
    try:
        query_params = {
            key: PARSERS[type(defaults[key])](raw_value) for key, raw_value in param
        }
    except ValueError as error:
        raise InputError(f"a setting of {name} cannot be read: {error}") from error
    _write_or_show(query_fn(spark, data, **query_params), output)


def queries(spark: SparkSession) -> None:
    """List the named queries with their parameters and descriptions."""
    for name, query_fn in named_queries().items():
        print(
            f"{name}({', '.join(query_fn.__kwdefaults__ or ())}): {inspect.getdoc(query_fn)}"
        )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    """Write Parquet to ``output``, which must not exist yet, or show the first rows if unset."""
    if output:
        df.write.parquet(output)
    else:
        df.show()


COMMANDS = (
    train,
    rank_learned,
    segment,
    summarize_views,
    count_products,
    query,
    queries,
)
