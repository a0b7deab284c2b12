"""Audit of the lookup service's call outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    lit,
    when,
)

from shelfrank.functions.columns import sum_if, sum_columns
from shelfrank.rankings.events import with_active_flag
from shelfrank.serving.calls import (
    CALL_KEY,
    HISTORY,
    INVALID_ADVERTISER,
    INVALID_MODEL,
    RECOMMENDATIONS,
    lookup_calls,
    rejection_reason,
)

OUTCOMES = (INVALID_MODEL, INVALID_ADVERTISER, "empty", "answered")


def count_call_outcomes(
    requests: DataFrame, advertisers: DataFrame, history: DataFrame
) -> DataFrame:
    """Count ``calls`` per day and endpoint, in total and by outcome.

    The service treats an ``empty`` response as a success, so a missed run is only visible here.
    Calls are pre-aggregated before the joins, which reduces even the busiest advertiser to a few
    rows per day.
    """
    call_counts = (
        lookup_calls(requests, RECOMMENDATIONS, HISTORY)
        .groupBy("endpoint", *CALL_KEY, "yesterday", "since")
        .agg(count("*").alias("calls"))
    )
    published_dates = history.groupBy(*CALL_KEY).agg(collect_set("date").alias("dates"))
    has_rows = when(
        col("endpoint") == HISTORY, array_max("dates") >= col("since")
    ).otherwise(array_contains("dates", col("yesterday")))
    outcome = coalesce(rejection_reason(), when(has_rows, "answered"), lit("empty"))
    outcome_counts = [
        sum_if(col("outcome") == name, col("calls")).alias(name) for name in OUTCOMES
    ]
    return (
        with_active_flag(call_counts, advertisers)
        .join(published_dates, list(CALL_KEY), "left")
        .withColumn("outcome", outcome)
        .groupBy(date_add("yesterday", 1).alias("called_on"), "endpoint")
        .agg(*sum_columns("calls"), *outcome_counts)
    )
