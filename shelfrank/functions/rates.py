"""Event types and the click-through rate rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

CLICK = "click"
IMPRESSION = "impression"

# Multiplier used to split a double into 26-bit high and low parts (Dekker, 1971).
FLOAT_SPLIT_FACTOR = 2.0**27 + 1


def is_event_type(event_type: str) -> Column:
    """Return whether an ad event has exactly this type; false for a null type."""
    return col("type").eqNullSafe(event_type)


def ctr_floor_one(clicks: Column, impressions: Column) -> Column:
    """Compute CTR with impressions floored at 1. The result is not capped at 1."""
    return clicks / greatest(impressions, lit(1))


def ctr_or_zero(clicks: Column, impressions: Column) -> Column:
    """Compute CTR, or 0 when either count is zero or null. The result is not capped at 1."""
    return coalesce(try_divide(clicks, impressions), lit(0.0))


def four_decimals(value: Column) -> Column:
    """Round a double to four decimal places using its exact binary value, with ties to even.

    ``bround`` uses the decimal representation, so it returns 0.0062 for 1/160 even though that
    double is slightly above 0.00625. This function recovers the floating-point error introduced
    by scaling and uses it to resolve such apparent ties.
    """
    scale = 10_000.0
    scaled = value * scale
    split_product = value * FLOAT_SPLIT_FACTOR
    high = split_product - (split_product - value)
    scaling_error = (high * scale - scaled) + (value - high) * scale
    tie_adjustment = when(
        F.abs(scaled % 1) == 0.5, signum(scaling_error) / 4
    ).otherwise(0.0)
    return rint(scaled + tie_adjustment) / scale


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, or exactly 0 with no successes."""
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    bound = (successes + z * z / 2 - margin) / (trials + z * z)
    return when(successes > 0, bound).otherwise(0.0)
