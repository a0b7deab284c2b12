"""Batch processing of logged lookup requests, using joins instead of one query per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, date_sub, datediff, when

from shelfrank.functions.columns import collect_in_order
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.joins import fan_out_join, lookup_join
from shelfrank.operators.ranking import number_rows
from shelfrank.plans.scratch import materialize_if_large
from shelfrank.rankings.events import filter_active, with_active_flag
from shelfrank.rankings.lists import clean_lists
from shelfrank.schemas import LIST_DEPTH, LOOKBACK_DAYS, MODEL_LIST_KEY, MODELS
from shelfrank.serving.lookups import ANSWER_COLUMNS, history_order, serving_order

RECOMMENDATIONS = "recommendations"
HISTORY = "history"

INVALID_MODEL = "invalid_model"
INVALID_ADVERTISER = "invalid_advertiser"

CALL_KEY = ("model", "advertiser_id")


def lookup_calls(
    requests: DataFrame, *endpoints: str, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return distinct calls to ``endpoints``, with ``yesterday`` and ``since`` (lookback start)."""
    today = col("requested_at").cast("date")
    dates = [
        date_sub(today, 1).alias("yesterday"),
        date_sub(today, lookback).alias("since"),
    ]
    calls = requests.filter(col("endpoint").isin(*endpoints))
    return calls.select("request_id", "endpoint", *CALL_KEY, *dates).distinct()


def rejection_reason() -> Column:
    """Return a call's rejection reason, or null if valid. Checks ``model`` before ``active``."""
    is_known_model = col("model").isin(*MODELS).eqNullSafe(True)
    return when(~is_known_model, INVALID_MODEL).when(~col("active"), INVALID_ADVERTISER)


def validate_calls(requests: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return the HTTP ``status`` and rejection ``reason``, if any, for each lookup call."""
    calls = with_active_flag(
        lookup_calls(requests, RECOMMENDATIONS, HISTORY), advertisers
    )
    reason = rejection_reason()
    status = when(reason.isNull(), 200).otherwise(400)
    return calls.select("request_id", status.alias("status"), reason.alias("reason"))


def filter_requested_history(
    history: DataFrame, calls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep history rows that match at least one call on ``keys``."""
    return lookup_join(history, calls.select(*keys).distinct(), keys, "left_semi")


def answer_recommendations(
    requests: DataFrame, advertisers: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the previous day's ranking, as published, for each valid recommendation call."""
    calls = _recommendation_calls(requests, advertisers)
    requested = filter_requested_history(
        _prune_old_history(history, calls, "date"), calls, MODEL_LIST_KEY
    )
    rankings = number_rows(
        materialize_if_large(requested), MODEL_LIST_KEY, serving_order()
    )
    return _select_answer_columns(fan_out_join(rankings, calls, MODEL_LIST_KEY))


def answer_history(
    requests: DataFrame,
    advertisers: DataFrame,
    history: DataFrame,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return rows for each valid history call from ``lookback`` days before it, with no end date.

    A response is always a prefix of the advertiser's history sorted newest first, so positions
    are computed once per advertiser instead of once per call.
    """
    calls = _accepted_calls(requests, advertisers, HISTORY, lookback)
    requested = filter_requested_history(
        _prune_old_history(history, calls, "since"), calls, CALL_KEY
    )
    joined = fan_out_join(
        number_rows(materialize_if_large(requested), CALL_KEY, history_order()),
        calls,
        CALL_KEY,
    )
    return _select_answer_columns(joined.filter(col("date") >= col("since")))


def answer_with_fallback(
    requests: DataFrame,
    advertisers: DataFrame,
    history: DataFrame,
    depth: int = LIST_DEPTH,
) -> DataFrame:
    """Serve each valid recommendation call from the latest ranking before its date, if any."""
    calls = _recommendation_calls(requests, advertisers)
    rankings = (
        clean_lists(history, depth)
        .groupBy(*MODEL_LIST_KEY)
        .agg(collect_in_order(col("product_id"), col("position")).alias("products"))
    )
    requested_keys = calls.select(*MODEL_LIST_KEY).distinct()
    matched = as_of_join(requested_keys, rankings, CALL_KEY, "date", "products")
    return lookup_join(calls, matched, MODEL_LIST_KEY).select(
        "request_id",
        col("match.date").alias("served_date"),
        datediff("date", "match.date").alias("stale_days"),
        coalesce("match.products", array().cast("array<string>")).alias("products"),
    )


def _accepted_calls(
    requests: DataFrame,
    advertisers: DataFrame,
    endpoint: str,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the valid calls to ``endpoint``, materialized for reuse if large."""
    known_model_requests = requests.filter(col("model").isin(*MODELS))
    calls = lookup_calls(known_model_requests, endpoint, lookback=lookback)
    return materialize_if_large(filter_active(calls, advertisers))


def _recommendation_calls(requests: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return valid recommendation calls with the ``date`` of the requested ranking."""
    calls = _accepted_calls(requests, advertisers, RECOMMENDATIONS)
    return calls.withColumnRenamed("yesterday", "date")


def _prune_old_history(
    history: DataFrame, calls: DataFrame, date_col: str
) -> DataFrame:
    """Prune history older than the earliest ``date_col`` in ``calls`` at scan time."""
    return history.filter(col("date") >= calls.agg(F.min(date_col)).scalar())


def _select_answer_columns(df: DataFrame) -> DataFrame:
    return df.select("request_id", col("position").cast("int"), *ANSWER_COLUMNS)
