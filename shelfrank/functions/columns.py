"""General-purpose helpers for building column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    translate,
    trim,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text(name: str) -> Column:
    """Trim spaces and uppercase ASCII letters so that inconsistently formatted values match."""
    return translate(trim(name), string.ascii_lowercase, string.ascii_uppercase)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters read without recomputing it.

    Predicate pushdown inlines a column's expression into every filter on that column. For parsing,
    that means several regex matches per row; a single-element generator limits it to one.
    """
    return explode(array(value))


def collect_in_order(value: Column, *order_by: Column) -> Column:
    """Collect a group's non-null values into an array sorted by ``order_by``, ascending."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    entry = when(value.isNotNull(), struct(*sort_keys, value.alias("value")))
    return sort_array(collect_list(entry))["value"]


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column under its original name, returning 0 if all values are null."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]
