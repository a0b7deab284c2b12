"""A third ranking model, which ranks products by predicted next-day views.

A linear regression predicts a product's views from exponentially weighted averages of its past
views and impressions. Impressions let it rank advertised products that have no views yet.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange, day_literal
from shelfrank.learning.model_folder import (
    ModelFolder,
    MetricReport,
    validate_temporal_split,
)
from shelfrank.operators.ranking import top_k
from shelfrank.plans.branches import run_concurrently
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_traffic
from shelfrank.schemas import LIST_DEPTH, LIST_KEY, PRODUCT_KEY
from shelfrank.sources.tables import Tables

# Each feature is an exponentially weighted average, given as (count column, daily decay factor).
FEATURES = {
    "recent_views": ("views", 0.7),
    "usual_views": ("views", 0.9),
    "recent_impressions": ("impressions", 0.7),
    "usual_impressions": ("impressions", 0.9),
}
# Weights are integer millionths, so sums are order-independent and identical histories tie exactly.
WEIGHT_SCALE = 1_000_000

MIN_VARIANCE = 0.3

LIST_COLUMNS = (*LIST_KEY, "position", "product_id", "score")


def build_candidates(traffic_df: DataFrame, dates: DayRange) -> DataFrame:
    """For each date, return every product with earlier traffic and features from that traffic.

    ``views`` is the label: the product's view count on the date itself.
    """

    def compute_ewma(count: str, decay: float) -> Column:
        weights = _decay_weights(decay)
        return (
            _age_weighted_sum(count, lambda age: get(weights, age - 1)) / WEIGHT_SCALE
        )

    return _aggregate_as_of_dates(
        traffic_df,
        dates,
        {name: compute_ewma(*spec) for name, spec in FEATURES.items()},
    )


def train(traffic_df: DataFrame, days: DayRange, folder: ModelFolder) -> None:
    """Fit and save a model that predicts views on each of ``days`` from the preceding days.

    Every candidate on every day is a training example; the normal equation solver needs one pass.
    """
    # A count's variance grows with its mean, so downweight busy products or they dominate the fit.
    weight = 1 / (sum(map(col, FEATURES)) / len(FEATURES) + MIN_VARIANCE)
    examples_df = build_candidates(
        traffic_df.filter(days.covers(col("date"))), days
    ).select(weight.alias("weight"), *FEATURES, "views")
    # Two synthetic examples of constant traffic keep the fit defined when there is little data.
    synthetic_df = traffic_df.sparkSession.range(2, numPartitions=1).select(
        lit(1.0).alias("weight"),
        *(col("id").alias(name) for name in (*FEATURES, "views")),
    )
    training_df = examples_df.unionByName(synthetic_df).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    estimator = LinearRegression(
        solver="normal", labelCol="views", weightCol="weight", regParam=1e-3
    )
    estimator.fit(training_df).write().overwrite().save(folder.regression_path)


def recommend(
    traffic_df: DataFrame, dates: DayRange, folder: ModelFolder, depth: int = LIST_DEPTH
) -> DataFrame:
    """Rank products for each date with the model saved in ``folder``, scoring on earlier days."""
    model = LinearRegressionModel.load(folder.regression_path)
    terms = [
        col(name) * float(coef) for name, coef in zip(FEATURES, model.coefficients)
    ]
    scored_df = build_candidates(traffic_df, dates).select(
        *LIST_KEY, "product_id", (sum(terms) + model.intercept).alias("score"), "views"
    )
    return top_k(scored_df, LIST_KEY, [desc("score"), "product_id"], depth)


def rank_from_logs(
    tables: Tables, folder: ModelFolder, dates: DayRange, depth: int = LIST_DEPTH
) -> DataFrame:
    """Rank products for ``dates`` with a saved model and no lookback limit on candidates."""
    traffic_df = active_traffic(tables.views, tables.ads, tables.advertisers)
    return recommend(traffic_df, dates, folder, depth).select(*LIST_COLUMNS)


def train_and_test(
    tables: Tables, folder: ModelFolder, training_days: DayRange, test_days: DayRange
) -> DataFrame:
    """Train, rank products for the test days, and report how many views the rankings cover.

    The baseline ranks products by their views over the previous seven days.
    """
    validate_temporal_split(training_days, test_days)
    days = DayRange(training_days.first, test_days.last)
    counts_df = active_traffic(tables.views, tables.ads, tables.advertisers, days)
    traffic_df = materialize(counts_df.drop("clicks", "first_seen"))

    def train_and_rank() -> DataFrame:
        train(traffic_df, training_days, folder)
        return folder.save("predictions", recommend(traffic_df, test_days, folder))

    rankings_df, baseline_views = run_concurrently(
        tables.spark,
        train_and_rank,
        lambda: _count_covered_views(_rank_by_last_week_views(traffic_df, test_days)),
    )
    folder.save_report(
        MetricReport("covered views", _count_covered_views(rankings_df), baseline_views)
    )
    return rankings_df.select(*LIST_COLUMNS)


def _aggregate_as_of_dates(
    traffic_df: DataFrame, dates: DayRange, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute same-day ``views`` and ``metrics`` for each date and each product seen before it.

    Each product's ``days`` array is collected in one shuffle and holds at most one entry per date.
    """
    daily_counts = collect_list(struct("date", "views", "impressions")).alias("days")
    num_partitions = int(
        traffic_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        traffic_df.filter(col("date") <= day_literal(dates.last))
        .repartition(num_partitions, *PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("date").alias("first_day"), daily_counts)
        .withColumn("date", explode(dates.as_array()))
        .filter(col("first_day") < col("date"))
        .withColumns(
            {
                "views": _age_weighted_sum("views", lambda age: when(age == 0, 1)),
                **metrics,
            }
        )
        .drop("first_day", "days")
    )


def _age_weighted_sum(count: str, weight_fn: Callable[[Column], Column]) -> Column:
    """Sum a product's daily counts, weighted by age in days; a null weight is treated as 0."""

    def add_weighted(acc: Column, day: Column) -> Column:
        return acc + day[count] * coalesce(
            weight_fn(datediff("date", day["date"])), lit(0)
        )

    return aggregate("days", lit(0).cast("long"), add_weighted)


def _decay_weights(decay: float) -> Column:
    """Build an array of exponential decay weights, from yesterday back until they reach zero."""
    lags = range(math.ceil(math.log(1 / WEIGHT_SCALE, decay)))
    weights = (str(round(WEIGHT_SCALE * (1 - decay) * decay**lag)) for lag in lags)
    return expr(f"array({', '.join(weights)})")


def _rank_by_last_week_views(traffic_df: DataFrame, dates: DayRange) -> DataFrame:
    last_week_views = {
        "score": _age_weighted_sum("views", lambda age: when(age.between(1, 7), 1))
    }
    scored_df = _aggregate_as_of_dates(
        traffic_df.filter(col("views") > 0), dates, last_week_views
    )
    viewed_df = scored_df.filter(col("score") > 0)
    return top_k(viewed_df, LIST_KEY, [desc("score"), "product_id"], LIST_DEPTH)


def _count_covered_views(rankings_df: DataFrame) -> int:
    return rankings_df.agg(*sum_columns("views")).first()[0]
