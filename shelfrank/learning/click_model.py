"""Predict the probability that a product impression is clicked.

A product's historical CTR is shrunk towards its advertiser's, which is shrunk towards the overall
CTR. This also handles cold-start products and advertisers. A logistic regression then corrects
the estimate, using features from the earlier training days and labels from the later ones.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
)

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange
from shelfrank.learning.model_folder import (
    ModelFolder,
    MetricReport,
    validate_temporal_split,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.plans.branches import run_concurrently
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_ad_counts, active_traffic
from shelfrank.schemas import PRODUCT_KEY
from shelfrank.sources.tables import Tables

# Prior strength for CTR smoothing, in pseudo-impressions.
ADVERTISER_PRIOR_IMPRESSIONS = 100
PRODUCT_PRIOR_IMPRESSIONS = 20
REGULARIZATION = 0.01
MIN_PROBABILITY = 1e-6
NUM_FEATURES = 3

COUNT_COLUMNS = ("views", "impressions", "clicks")


def count_by_period(tables: Tables, days: DayRange) -> DataFrame:
    """Sum product counts for the first two thirds of ``days`` and the last third (``is_later``).

    Daily ``clicks`` are capped at that day's impressions, so that a single click spike does not
    inflate a product's CTR; ``all_clicks`` is uncapped.
    """
    is_later = days.without_first(len(days) * 2 // 3).covers(col("date"))
    return (
        active_traffic(tables.views, tables.ads, tables.advertisers, days)
        .withColumnRenamed("clicks", "all_clicks")
        .withColumn("clicks", least("all_clicks", "impressions"))
        .groupBy(*PRODUCT_KEY, is_later.alias("is_later"))
        .agg(*sum_columns(*COUNT_COLUMNS, "all_clicks"))
    )


def train(period_counts_df: DataFrame, folder: ModelFolder) -> None:
    """Fit on the output of :func:`count_by_period` and save the artifacts :func:`predict` needs."""

    def fit_and_save_model() -> None:
        labels_df = period_counts_df.filter(col("is_later") & (col("impressions") > 0))
        training_df = _add_features(
            labels_df, period_counts_df.filter(~col("is_later"))
        )
        _fit(training_df).write().overwrite().save(folder.regression_path)

    def save_product_counts() -> None:
        folder.save(
            "products",
            period_counts_df.groupBy(*PRODUCT_KEY).agg(*sum_columns(*COUNT_COLUMNS)),
        )

    run_concurrently(folder.spark, fit_and_save_model, save_product_counts)


def predict(products_df: DataFrame, folder: ModelFolder) -> DataFrame:
    """Add ``predicted_ctr``, strictly between 0 and 1, using the model saved in ``folder``."""
    model, features_df = run_concurrently(
        folder.spark,
        lambda: GeneralizedLinearRegressionModel.load(folder.regression_path),
        lambda: _add_features(products_df, folder.load("products")),
    )
    predictions_df = model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    probability = least(
        greatest("prediction", lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
    )
    return predictions_df.select(
        *products_df.columns, probability.alias("predicted_ctr")
    )


def train_and_test(
    tables: Tables, folder: ModelFolder, training_days: DayRange, test_days: DayRange
) -> DataFrame:
    """Train, score the products shown on the test days, and report the log loss per impression.

    The baseline predicts the overall training CTR for every product.
    """
    validate_temporal_split(training_days, test_days)
    period_counts_df, test_df = run_concurrently(
        tables.spark,
        lambda: materialize(count_by_period(tables, training_days)),
        lambda: materialize(_get_products_with_impressions(tables, test_days)),
    )
    train(period_counts_df, folder)
    predictions_df = folder.save("predictions", predict(test_df, folder))
    overall_ctr = period_counts_df.agg(
        try_divide(F.sum("all_clicks"), F.sum("impressions"))
    ).scalar()
    evaluation_df = predictions_df.withColumn("overall_ctr", overall_ctr)
    losses = evaluation_df.agg(
        _log_loss("predicted_ctr"), _log_loss("overall_ctr")
    ).first()
    folder.save_report(MetricReport("log loss per impression", *losses))
    return predictions_df


def _get_products_with_impressions(tables: Tables, days: DayRange) -> DataFrame:
    counts_df = active_ad_counts(tables.ads, tables.advertisers, days, PRODUCT_KEY)
    capped_clicks = least("clicks", "impressions").alias("clicks")
    return counts_df.filter(col("impressions") > 0).select(
        *PRODUCT_KEY, "impressions", capped_clicks
    )


def _add_features(products_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``log_odds`` and ``features`` columns derived from the counts in ``history_df``."""
    total_clicks, total_impressions = history_df.agg(
        *sum_columns("clicks", "impressions")
    ).first()
    overall_ctr = lit((total_clicks + 0.5) / (total_impressions + 1))
    advertiser_ctr = _smoothed_rate(
        F.sum("clicks"), F.sum("impressions"), overall_ctr, ADVERTISER_PRIOR_IMPRESSIONS
    )
    advertiser_ctr_df = history_df.groupBy("advertiser_id").agg(
        advertiser_ctr.alias("advertiser_ctr")
    )
    product_counts_df = history_df.select(
        *PRODUCT_KEY, struct(*COUNT_COLUMNS).alias("past")
    )

    views, impressions, clicks = (
        coalesce(f"past.{name}", lit(0)) for name in COUNT_COLUMNS
    )
    prior = coalesce("advertiser_ctr", overall_ctr)
    log_odds = _logit(
        _smoothed_rate(clicks, impressions, prior, PRODUCT_PRIOR_IMPRESSIONS)
    )
    shrinkage = PRODUCT_PRIOR_IMPRESSIONS / (impressions + PRODUCT_PRIOR_IMPRESSIONS)
    features = array(
        shrinkage * (log_odds - _logit(prior)),
        shrinkage * (_logit(prior) - _logit(overall_ctr)),
        shrinkage * (log1p(views) - log1p(impressions)),
    )
    joined_df = products_df.join(product_counts_df, list(PRODUCT_KEY), "left")
    return lookup_join(joined_df, advertiser_ctr_df, ["advertiser_id"], "left").select(
        *products_df.columns, log_odds.alias("log_odds"), features.alias("features")
    )


def _fit(features_df: DataFrame) -> GeneralizedLinearRegressionModel:
    label = (col("clicks") / col("impressions")).alias("label")
    # One synthetic example that needs no correction keeps the fit defined with no clicks or data.
    synthetic_df = features_df.sparkSession.range(1, numPartitions=1).select(
        lit(0.5), lit(1), lit(0.0), lit([0.0] * NUM_FEATURES)
    )
    training_df = features_df.select(
        label, "impressions", "log_odds", "features"
    ).union(synthetic_df)
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="impressions",
        offsetCol="log_odds",
        regParam=REGULARIZATION,
        tol=1e-4,
    )
    return estimator.fit(
        materialize(training_df).withColumn("features", array_to_vector("features"))
    )


def _smoothed_rate(
    clicks: Column, impressions: Column, prior: Column, prior_strength: int
) -> Column:
    return (clicks + prior * prior_strength) / (impressions + prior_strength)


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _log_loss(probability_col: str) -> Column:
    clicks = col("clicks")
    impressions = col("impressions")
    log_likelihood = clicks * log(probability_col) + (impressions - clicks) * log(
        1 - col(probability_col)
    )
    return try_divide(-F.sum(log_likelihood), F.sum(impressions))
