"""Daily reports over the full logs: no active-advertiser filter, no cutoff, null keys included."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from shelfrank.functions.rates import ctr_or_zero, four_decimals
from shelfrank.rankings.events import count_ad_events, count_views, parse_log_date
from shelfrank.schemas import ADS_LOG, VIEWS_LOG
from shelfrank.sources.csv_files import replace_csv
from shelfrank.sources.tables import require_columns

REPORT_KEY = ("advertiser_id", "product_id", "date")


def daily_ctr(ads: DataFrame) -> DataFrame:
    """Compute each product's daily click-through rate to four decimals; 0 without impressions."""
    counts_df = count_ad_events(
        _select_with_day(ads, [*REPORT_KEY, "type"]), REPORT_KEY
    )
    ctr_df = counts_df.withColumn("ctr", ctr_or_zero(col("clicks"), col("impressions")))
    return ctr_df.select(*REPORT_KEY, four_decimals(col("ctr")).alias("ctr"))


def daily_visits(views: DataFrame) -> DataFrame:
    """Count each product's daily views; the counts sum to the log's row count."""
    return count_views(
        _select_with_day(views, [*REPORT_KEY]), REPORT_KEY
    ).withColumnRenamed("views", "count")


# Maps each report type to its source log and the function that computes it.
REPORTS = {"ctr": (ADS_LOG, daily_ctr), "visits": (VIEWS_LOG, daily_visits)}


def sort_report(report_df: DataFrame) -> DataFrame:
    """Sort by advertiser, product and date, nulls last."""
    return report_df.orderBy(*map(asc_nulls_last, REPORT_KEY))


def export_report(report_df: DataFrame, output_dir: str, report_type: str) -> DataFrame:
    """Overwrite the CSV report at ``output_dir/REPORT_TYPE_report`` and return it as read back.

    Reading the part files in filename order yields the rows in sorted order.
    """
    return replace_csv(sort_report(report_df), f"{output_dir}/{report_type}_report")


def _select_with_day(log_df: DataFrame, required_cols: list[str]) -> DataFrame:
    # The database copy of the ad log calls its date column "dates".
    if "date" not in log_df.columns:
        log_df = log_df.withColumnRenamed("dates", "date")
    require_columns(log_df, required_cols, "the log")
    return parse_log_date(log_df.select(*required_cols))
