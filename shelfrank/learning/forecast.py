"""Forecast each advertiser's daily views from its level and weekly seasonality.

Market-wide effects, such as a sale, are normalized out first. Advertiser-specific outliers (spikes
and outages) are clipped. The weekday means are then shrunk towards the advertiser's overall level
in proportion to the share of their variance that Poisson noise could explain.
"""

from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    weekday,
)

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange, day_literal
from shelfrank.learning.model_folder import (
    ModelFolder,
    MetricReport,
    validate_temporal_split,
)
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_view_counts
from shelfrank.schemas import LIST_KEY
from shelfrank.sources.tables import Tables

CLIPPED_DEVIATIONS = 2


def forecast_views(
    daily_views_df: DataFrame, training_days: DayRange, dates: DayRange
) -> DataFrame:
    """Return a ``forecast`` per date for each advertiser with views on the training days."""
    daily_views_df = daily_views_df.filter(training_days.covers(col("date")))
    day_offset = datediff("date", day_literal(training_days.first))
    market_factor = lit(_compute_market_factors(daily_views_df, training_days))[
        day_offset
    ]
    normalized_df = (
        daily_views_df.groupBy("advertiser_id")
        .agg(map_from_entries(collect_list(struct("date", "views"))).alias("views"))
        .withColumn("date", explode(training_days.as_array()))
        .withColumn(
            "views", coalesce(try_element_at("views", "date"), lit(0)) / market_factor
        )
    )
    advertiser_window = Window.partitionBy("advertiser_id")
    level = avg("mean").over(advertiser_window)
    noise_variance = level / max(len(training_days) / 7, 1)
    seasonal_weight = greatest(
        1 - try_divide(noise_variance, var_samp("mean").over(advertiser_window)),
        lit(0.0),
    )
    seasonality_df = (
        normalized_df.groupBy("advertiser_id", weekday("date").alias("weekday"))
        .agg(sort_array(collect_list("views")).alias("samples"))
        .withColumn("mean", _clipped_mean(col("samples")))
        .withColumn("expected", level + seasonal_weight * (col("mean") - level))
        .groupBy("advertiser_id")
        .agg(
            map_from_entries(collect_list(struct("weekday", "expected"))).alias(
                "pattern"
            ),
            avg("mean").alias("level"),
        )
    )
    expected_views = coalesce(try_element_at("pattern", weekday("date")), "level")
    # Approximate the Poisson median, since the median minimises the absolute error.
    forecast = floor(expected_views + 1 / 3).cast("double")
    return seasonality_df.withColumn("date", explode(dates.as_array())).select(
        "advertiser_id", "date", forecast.alias("forecast")
    )


def train_and_test(
    tables: Tables, folder: ModelFolder, training_days: DayRange, test_days: DayRange
) -> DataFrame:
    """Return forecasts and actual ``views`` for the test days, and report total absolute error.

    The seasonal naive baseline uses each advertiser's views from seven days earlier.
    """
    validate_temporal_split(training_days, test_days)
    days = DayRange(training_days.first, test_days.last)
    daily_views_df = materialize(
        active_view_counts(tables.views, tables.advertisers, days, LIST_KEY)
    )
    predictions_df = folder.save(
        "predictions",
        forecast_views(daily_views_df, training_days, test_days)
        .join(daily_views_df, list(LIST_KEY), "left")
        .select("advertiser_id", "date", "views", "forecast")
        .fillna({"views": 0}),
    )
    baseline_df = daily_views_df.withColumn(
        "date", date_add("date", 7)
    ).withColumnRenamed("views", "repeat")
    evaluation_df = predictions_df.join(baseline_df, list(LIST_KEY), "left").fillna(
        {"repeat": 0}
    )
    errors = [F.sum(F.abs(col("views") - col(name))) for name in ("forecast", "repeat")]
    folder.save_report(
        MetricReport("summed absolute error", *evaluation_df.agg(*errors).first())
    )
    return predictions_df


def _compute_market_factors(daily_views_df: DataFrame, days: DayRange) -> list[float]:
    """Return each day's total views divided by the median total for its weekday."""
    totals: dict[date, int] = dict(
        daily_views_df.groupBy("date").agg(*sum_columns("views")).collect()
    )

    def compute_factor(day: date) -> float:
        weekday_totals = [
            total
            for other_day, total in totals.items()
            if other_day.weekday() == day.weekday()
        ]
        return totals[day] / median(weekday_totals) if day in totals else 1.0

    return [compute_factor(day) for day in days]


def _clipped_mean(sorted_samples: Column) -> Column:
    sample_median = get(sorted_samples, (size(sorted_samples) / 2).cast("int"))
    max_deviation = CLIPPED_DEVIATIONS * sqrt(sample_median + 1)

    def add_clipped(acc: Column, sample: Column) -> Column:
        return acc + least(
            greatest(sample, sample_median - max_deviation),
            sample_median + max_deviation,
        )

    return aggregate(sorted_samples, lit(0.0), add_clipped) / size(sorted_samples)
