"""Estimate the incremental daily views and clicks a product gains from being recommended.

Listed products are already popular, so comparing them with unlisted ones would introduce selection
bias. A published list only takes effect when it is requested, so listed products whose list was
served (treatment) are compared with listed products whose list was not (control). Each is measured
against its own average on unlisted days, and comparisons are stratified by day and traffic level.
Products served by the other model that day are excluded from both groups.

This is an observational estimate: it assumes requests do not anticipate a product's traffic peaks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.dates import DayRange
from shelfrank.functions.rates import CLICK, is_event_type
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.totals import with_group_totals
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import filter_active, filter_rankable
from shelfrank.rankings.lists import drop_null_products
from shelfrank.schemas import DAILY_PRODUCT_KEY, MODEL_LIST_KEY, MODELS, PRODUCT_KEY
from shelfrank.serving.calls import RECOMMENDATIONS

VIEW = "view"
OUTCOMES = ("views", "clicks")
Z_95 = 1.96


def estimate_uplift(
    traffic: DataFrame,
    history: DataFrame,
    requests: DataFrame,
    advertisers: DataFrame,
    days: DayRange,
) -> DataFrame:
    """Estimate ``uplift`` per served product-day and its 95% interval for each model and outcome.

    ``traffic`` holds the daily counts for ``days``. Uses within-stratum least squares with standard
    errors clustered by advertiser. Both are null if no stratum has served and unserved products.
    """
    exposure = filter_active(_compute_exposure(history, requests, days), advertisers)
    observations = materialize(_build_observations(traffic, exposure, days))
    stratum_means = {"usual_served": avg("served"), "usual_excess": avg("excess")}
    stratum_keys = ["model", "outcome", "date", "band"]
    centred_treatment = col("served") - col("usual_served")
    centred_response = col("excess") - col("usual_excess")
    cluster_sums = (
        with_group_totals(observations, stratum_keys, stratum_means)
        .groupBy("model", "outcome", "advertiser_id")
        .agg(
            F.sum("served").alias("served"),
            F.sum(1 - col("served")).alias("unserved"),
            F.sum(centred_treatment * centred_response).alias("moved"),
            F.sum(centred_treatment * centred_treatment).alias("varied"),
        )
    )
    sum_xy, sum_xx = col("moved"), col("varied")
    uplift = try_divide(F.sum(sum_xy), F.sum(sum_xx))
    sum_squared_scores = (
        F.sum(sum_xy * sum_xy)
        - 2 * uplift * F.sum(sum_xy * sum_xx)
        + uplift**2 * F.sum(sum_xx * sum_xx)
    )
    std_error = try_divide(sqrt(greatest(sum_squared_scores, lit(0.0))), F.sum(sum_xx))
    return cluster_sums.groupBy("model", "outcome").agg(
        F.sum("served").alias("served"),
        F.sum("unserved").alias("unserved"),
        uplift.alias("uplift"),
        std_error.alias("standard_error"),
        (uplift - Z_95 * std_error).alias("low"),
        (uplift + Z_95 * std_error).alias("high"),
    )


def aggregate_trial_traffic(events: DataFrame, days: DayRange) -> DataFrame:
    """Count daily ``views`` and ``clicks`` from a trial log that contains both event types."""
    counts = (
        count_if(is_event_type(VIEW)).alias("views"),
        count_if(is_event_type(CLICK)).alias("clicks"),
    )
    return filter_rankable(events, days).groupBy(*DAILY_PRODUCT_KEY).agg(*counts)


def _compute_exposure(
    history: DataFrame, requests: DataFrame, days: DayRange
) -> DataFrame:
    """Flag each product-day per model: 1 if served, 0 if only listed, null if unlisted."""
    request_date = col("requested_at").cast("date")
    min_date, max_date = (
        requests.agg(agg_fn(request_date)).scalar() for agg_fn in (F.min, F.max)
    )
    served_lists = (
        requests.filter(col("endpoint") == RECOMMENDATIONS)
        .select(
            "model", "advertiser_id", request_date.alias("date"), lit(1).alias("served")
        )
        .distinct()
    )
    listed_products = (
        drop_null_products(history)
        .filter(days.shifted(-1).covers(col("date")))
        .select("model", *PRODUCT_KEY, date_add("date", 1).alias("date"))
        .filter(col("date").between(min_date, max_date))
    )
    served = coalesce("served", lit(0))
    return (
        lookup_join(listed_products, served_lists, MODEL_LIST_KEY, "left")
        .groupBy(*DAILY_PRODUCT_KEY)
        .agg(
            *(
                F.max(when(col("model") == model, served)).alias(model)
                for model in MODELS
            )
        )
    )


def _build_observations(
    traffic: DataFrame, exposure: DataFrame, days: DayRange
) -> DataFrame:
    """Return ``served``, ``excess`` and traffic ``band`` per model, outcome and listed product-day."""
    product_window = Window.partitionBy(*PRODUCT_KEY)
    is_listed = coalesce(*MODELS).isNotNull()
    unlisted_days = greatest(
        len(days) - count_if(is_listed).over(product_window), lit(1)
    )

    def build_outcome_struct(outcome: str) -> Column:
        unlisted_total = F.sum(when(is_listed, 0).otherwise(col(outcome))).over(
            product_window
        )
        return struct(
            lit(outcome).alias("outcome"),
            col(outcome).alias("observed"),
            (unlisted_total / unlisted_days).alias("baseline"),
        )

    model_exposures = [
        struct(lit(m).alias("model"), col(m).alias("served")) for m in MODELS
    ]
    times_served = sum(coalesce(model, lit(0)) for model in MODELS)
    return (
        union_by_name([traffic, exposure])
        .repartition(*PRODUCT_KEY)
        .groupBy(*DAILY_PRODUCT_KEY)
        .agg(*(F.max(name).alias(name) for name in (*OUTCOMES, *MODELS)))
        .fillna(0, list(OUTCOMES))
        .withColumn("measured", array(*map(build_outcome_struct, OUTCOMES)))
        .select("*", inline(array(*model_exposures)))
        .filter(times_served == col("served"))
        .select("model", "date", "advertiser_id", "served", inline("measured"))
        .withColumn("excess", col("observed") - col("baseline"))
        .withColumn("band", floor(log2(1 + len(days) * col("baseline"))))
    )
