from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col
from shelfrank.functions.dates import DayRange, event_day, time_bucket, week_start
from shelfrank.functions.rates import (
    ctr_floor_one,
    ctr_or_zero,
    four_decimals,
    wilson_lower_bound,
)
from shelfrank.rankings.events import filter_days
from tests import brute_force
from tests.support import may_timestamp, create_df, may_date, collect_rows


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(col("value"))))]


def test_event_day_parses_date_part_and_returns_null_for_invalid_input(spark):
    valid = [
        "2024-05-01",
        "2024-5-1",
        "2024-05-01 23:10:00",
        "2024-05-01T23:10:00-03:00",
    ]
    invalid = [
        None,
        "",
        "x",
        "2024",
        "2024-05",
        "2023-02-29",
        "0000-05-01",
        "02024-05-01",
    ]
    invalid += [
        " 2024-05-01",
        "2024-05-01\n",
        "2024-05-01t",
        "2024-05-011",
        "２０２４-05-01",
    ]
    days = evaluate(spark, "string", valid + invalid, event_day)
    assert days == [may_date(1)] * len(valid) + [None] * len(invalid)


def test_event_day_matches_reference_parser_on_malformed_dates(spark):
    # Generate synthetic inputs by substituting characters at every pair of positions in a few dates.
    texts = {
        "".join({i: char_i, j: char_j}.get(pos, char) for pos, char in enumerate(text))
        for text in ("2024-02-29", "2024-5-1T3", "2024-12-1")
        for i, j in combinations(range(len(text)), 2)
        for char_i, char_j in product("013-+ T\n\x7fé", repeat=2)
    }
    assert evaluate(spark, "string", texts, event_day) == list(
        map(brute_force.event_day, texts)
    )


@pytest.mark.parametrize(
    "first, length", [(may_date(1), 1), (date(2024, 9, 28), 15), (may_date(5), 300)]
)
def test_filter_days_matches_all_supported_date_formats(spark, first, length):
    days = DayRange(first, first + timedelta(days=length - 1))
    rows = [
        (f"{day.year}-{day.month:0{month_width}d}-{day.day:0{day_width}d}{suffix}",)
        for day in DayRange(date(2024, 1, 1), date(2025, 6, 1))
        for month_width in (1, 2)
        for day_width in (1, 2)
        for suffix in ("", " ~", "T\N{GRINNING FACE}")
    ]
    assert (
        filter_days(create_df(spark, "date string", rows), days).count() == 12 * length
    )


def test_day_ranges():
    days = DayRange(may_date(3), may_date(5))
    assert list(days) == [may_date(3), may_date(4), may_date(5)]
    assert days.shifted(-1) == DayRange(may_date(2), may_date(4))
    assert days.with_lead_in(2).without_first(4) == DayRange(may_date(5), may_date(5))
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(may_date(5), may_date(3))


def test_weeks_start_on_monday(spark):
    assert evaluate(spark, "date", [may_date(6), may_date(12), None], week_start) == [
        may_date(6),
        may_date(6),
        None,
    ]


def test_time_bucket_increments_at_boundary(spark):
    timestamps = [
        may_timestamp(1, 0, 0),
        may_timestamp(1, 0, 0, 59, 999_999),
        may_timestamp(1, 0, 1),
    ]
    buckets = evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        lambda t: time_bucket(t, timedelta(minutes=1)),
    )
    assert buckets[0] == buckets[1] == buckets[2] - 1


def test_ctr_variants_differ_only_for_clicks_without_impressions(spark):
    counts = create_df(
        spark, "c long, i long", [(1, 4), (3, 2), (0, 5), (2, 0), (0, 0)]
    )
    rates = counts.select(
        ctr_floor_one(counts.c, counts.i), ctr_or_zero(counts.c, counts.i)
    )
    assert collect_rows(rates) == [(0.25, 0.25), (1.5, 1.5), (0, 0), (2, 0), (0, 0)]


def test_four_decimals_matches_python_round(spark):
    denominators = [*range(1, 700), 800, 4_000, 20_000, 60_000, 100_000]
    values = [
        clicks / impressions for clicks in range(120) for impressions in denominators
    ]
    assert evaluate(spark, "double", values, four_decimals) == [
        round(value, 4) for value in values
    ]


def test_wilson_lower_bound_penalizes_small_samples(spark):
    counts = create_df(spark, "c long, i long", [(0, 10), (1, 1), (50, 100)])
    bounds = [
        bound
        for (bound,) in collect_rows(
            counts.select(wilson_lower_bound(counts.c, counts.i))
        )
    ]
    assert bounds == [
        0.0,
        pytest.approx(0.206543, abs=1e-6),
        pytest.approx(0.403830, abs=1e-6),
    ]
