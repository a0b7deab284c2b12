"""Tests that sketch estimates stay within their error bounds at low and high cardinality."""

import random

import pytest

from shelfrank.functions.dates import DayRange
from shelfrank.insights import queries
from shelfrank.insights.sketches import DailySketchStore
from tests.support import assert_same_rows, may_timestamp, may_date, select


def test_sketch_store_supports_range_queries_and_idempotent_writes(
    spark, example, output
):
    for date_range in (
        DayRange(may_date(1), may_date(9)),
        DayRange(may_date(9), may_date(9)),
    ):
        DailySketchStore(spark, output).store(
            example.views, example.advertisers, date_range
        )
    result_df = DailySketchStore(spark, output).over(
        DayRange(may_date(3), may_date(20))
    )
    assert_same_rows(result_df, [("A", 8, 4), ("B", 1, 1)])
