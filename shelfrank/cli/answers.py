"""CLI commands that run lookups and export reports from files or the database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.cli.options import Assignments
from shelfrank.errors import InputError
from shelfrank.jobs import reports
from shelfrank.rankings.lists import union_models
from shelfrank.schemas import ADVERTISERS, MODELS
from shelfrank.serving import documents, lookups
from shelfrank.sources.database import Database
from shelfrank.sources.tables import Tables


def recommendations(
    spark: SparkSession,
    advertiser: str,
    model: str,
    today: date,
    data: str | None = None,
    location: Assignments = (),
    from_database: bool = False,
) -> None:
    """Print yesterday's recommendations for an advertiser as JSON."""
    rankings, advertisers = _load_lookup_tables(spark, data, location, from_database)
    response = lookups.recommendations_for(
        rankings, advertisers, advertiser, model, today
    )
    print(documents.answer_json(response, model))


def history(
    spark: SparkSession,
    advertiser: str,
    model: str,
    today: date,
    data: str | None = None,
    location: Assignments = (),
    from_database: bool = False,
) -> None:
    """Print the last seven days of recommendations for an advertiser as JSON."""
    rankings, advertisers = _load_lookup_tables(spark, data, location, from_database)
    response = lookups.history_for(rankings, advertisers, advertiser, model, today)
    print(documents.answer_json(response, model))


def stats(
    spark: SparkSession,
    today: date,
    data: str | None = None,
    location: Assignments = (),
    output: str | None = None,
    from_database: bool = False,
) -> None:
    """Print the statistics document as JSON, or write it in parts to the output directory."""
    source = _get_data_source(spark, data, location, from_database)
    rankings = union_models({model: source.read(model) for model in MODELS})
    if output:
        documents.write_statistics_json(rankings, today, output)
    else:
        print(documents.statistics_json(rankings, today))


def report(
    spark: SparkSession,
    kind: str,
    output: str,
    data: str | None = None,
    location: Assignments = (),
    from_database: bool = False,
) -> None:
    """Export a CSV report of daily click-through rates or visits, overwriting the previous one."""
    log_name, build_report = reports.REPORTS[kind]
    source = _get_data_source(spark, data, location, from_database)
    log_df = source.read(log_name) if from_database else source.as_stored(log_name)
    reports.export_report(build_report(log_df), output, kind)


def _get_data_source(
    spark: SparkSession, data: str | None, location: Assignments, from_database: bool
) -> Tables | Database:
    if from_database:
        return Database.from_environment(spark)
    if not data:
        raise InputError("give --data or --from-database")
    return Tables(spark, data, dict(location))


def _load_lookup_tables(
    spark: SparkSession, data: str | None, location: Assignments, from_database: bool
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the rankings and advertisers. Advertisers come from files whenever ``data`` is set."""
    source = _get_data_source(spark, data, location, from_database)
    advertiser_source = Tables(spark, data, dict(location)) if data else source
    return {model: source.read(model) for model in MODELS}, advertiser_source.read(
        ADVERTISERS
    )


COMMANDS = (recommendations, history, stats, report)
