"""Lookups for one advertiser and model. Arguments are passed as literals, never as SQL text."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, lit

from shelfrank.errors import UnknownAdvertiserError, UnknownModelError
from shelfrank.functions.dates import day_before, day_literal
from shelfrank.rankings.lists import filter_recent, union_models
from shelfrank.schemas import LOOKBACK_DAYS, MODELS

ANSWER_COLUMNS = ("product_id", "model", "score")


def serving_order() -> list[Column]:
    """Return the sort order for a single-day response. Null scores sort first, as in a database."""
    return [desc_nulls_first("score"), asc_nulls_last("product_id")]


def history_order() -> list[Column]:
    """Return the sort order for a multi-day response."""
    return [desc("date"), *serving_order()]


def current_lists(history: DataFrame, today: date) -> DataFrame:
    """Return the rankings served on ``today``, which are dated the previous day."""
    return history.filter(col("date") == day_literal(day_before(today)))


def recommendations_for(
    rankings: Mapping[str, DataFrame],
    advertisers: DataFrame,
    advertiser_id: str,
    model: str,
    today: date,
) -> DataFrame:
    """Return yesterday's ranking in serving order; empty if a known advertiser has none."""
    df = current_lists(
        _get_validated_history(rankings, advertisers, advertiser_id, model), today
    )
    return df.orderBy(*serving_order()).select(*ANSWER_COLUMNS)


def history_for(
    rankings: Mapping[str, DataFrame],
    advertisers: DataFrame,
    advertiser_id: str,
    model: str,
    today: date,
    *,
    lookback: int = LOOKBACK_DAYS,
    include_date: bool = False,
) -> DataFrame:
    """Return recent rankings, newest first. Without ``include_date``, rows can look duplicated."""
    df = filter_recent(
        _get_validated_history(rankings, advertisers, advertiser_id, model),
        today,
        lookback,
    )
    columns = (*ANSWER_COLUMNS, "date") if include_date else ANSWER_COLUMNS
    return df.orderBy(*history_order()).select(*columns)


def _get_validated_history(
    rankings: Mapping[str, DataFrame],
    advertisers: DataFrame,
    advertiser_id: str,
    model: str,
) -> DataFrame:
    if model not in MODELS:
        raise UnknownModelError(
            f"unknown model {model!r}; choose {' or '.join(MODELS)}"
        )
    is_requested = col("advertiser_id") == lit(advertiser_id)
    if advertisers.filter(is_requested).isEmpty():
        raise UnknownAdvertiserError(f"unknown advertiser {advertiser_id!r}")
    return union_models({model: rankings[model].filter(is_requested)})
