"""Helpers for parsing log dates, formatting dates and working with date ranges."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    date_format,
    date_sub,
    explode,
    floor,
    instr,
    lit,
    octet_length,
    sequence,
    substring,
    weekday,
    when,
)

DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T]|\z)"

# For longer ranges, checking every date format variant would cost more than parsing.
MAX_ENUMERATED_DAYS = 100


def event_day(text: Column) -> Column:
    """Parse the leading yyyy-M-d date in ``text``, returning null if it is missing or invalid.

    Any time or time zone after a space or ``T`` is ignored, so an offset never shifts the date.
    """
    # The cast alone would also accept signs, padding, longer years and missing parts. Nearly all
    # values are a bare 2yyy-MM-dd, for which these cheap checks rule those out without the regex.
    is_canonical_date = (
        (octet_length(text) == 10)
        & text.startswith("2")
        & (instr(text, "-") == 5)
        & lit(string.digits).contains(substring(text, 10, 1))
    )
    return when(
        is_canonical_date | text.rlike(DATE_PREFIX_PATTERN), text.try_cast("date")
    )


def dated_name(dataset: Column, day: Column) -> Column:
    """Append the date to a dataset name, as in ``ads_views_2024-05-14``; null for a null date."""
    return concat(dataset, lit("_"), date_format(day, "yyyy-MM-dd"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def day_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return lit(day.isoformat()).cast("date")


def is_in_days(day: Column, days: Iterable[date]) -> Column:
    """Check whether a date column matches one of ``days``."""
    return day.isin([day_literal(target_day) for target_day in days])


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration_seconds(duration: Column) -> Column:
    """Convert the interval between two timestamps to seconds, truncating any fraction."""
    return duration.cast("long")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the bucket index of a ``timestamp_ntz``, rounding ``bucket_size`` down to seconds."""
    bucket_seconds = bucket_size // timedelta(seconds=1)
    if bucket_seconds < 1:
        raise ValueError(f"a slot must last at least a second, not {bucket_size}")
    return floor(
        duration_seconds(timestamp - timestamp_ntz_literal(datetime.min))
        / bucket_seconds
    )


def add_clamped(timestamp: datetime, delta: timedelta) -> datetime:
    """Return ``timestamp + delta``, clamped to the years 1 to 9999.

    Faulty producers often send timestamps at these bounds.
    """
    return timestamp + max(
        min(delta, datetime.max - timestamp), datetime.min - timestamp
    )


def day_before(day: date) -> date:
    """Return the previous date, which a run on ``day`` processes and a lookup on ``day`` reads."""
    return day - timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.first == self.last
            else f"{self.first}_to_{self.last}"
        )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def shifted(self, days: int) -> DayRange:
        """Return the range shifted forward by ``days``."""
        return DayRange(
            self.first + timedelta(days=days), self.last + timedelta(days=days)
        )

    def with_lead_in(self, days: int) -> DayRange:
        """Return the range extended backward by ``days``."""
        return DayRange(self.first - timedelta(days=days), self.last)

    def without_first(self, days: int) -> DayRange:
        """Return the range with its start moved forward by ``days``."""
        return self.with_lead_in(-days)

    def covers(self, day: Column) -> Column:
        """Check whether a date column falls within the range."""
        return day.between(day_literal(self.first), day_literal(self.last))

    def may_cover(self, text: Column) -> Column:
        """Build a prefilter on raw strings that passes every date in the range, padded or not.

        It uses only comparisons and prefix matches, so scans can prune partitions and row groups.
        """
        if len(self) > MAX_ENUMERATED_DAYS:
            return lit(True)
        unpadded_prefixes = {
            f"{day.year:04d}-{day.month}-" for day in self if day.month < 10
        }
        unpadded_prefixes |= {
            f"{day.year:04d}-{day.month:02d}-{day.day}" for day in self if day.day < 10
        }
        predicate = text.between(self.first.isoformat(), f"{self.last.isoformat()}~")
        for prefix in sorted(unpadded_prefixes):
            predicate |= text.startswith(prefix)
        return predicate

    def as_array(self) -> Column:
        """Return the dates as a constant array column, ready to be exploded."""
        return sequence(day_literal(self.first), day_literal(self.last))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Build a date spine, one row per ``date``, for reports that include days without data."""
        return spark.range(1, numPartitions=1).select(
            explode(self.as_array()).alias("date")
        )


def get_processing_range(run_date: date) -> DayRange:
    """Return the single-day range that a run on ``run_date`` processes."""
    return DayRange(day_before(run_date), day_before(run_date))
