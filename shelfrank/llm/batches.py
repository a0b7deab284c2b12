"""Apply Python functions to whole texts in Arrow batches of bounded size."""

from collections.abc import Callable
from typing import Any, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.plans.shipping import runs_on_executors

RESULTS_PER_BATCH = 256


@runs_on_executors
def map_batches(
    values: Column,
    function: Callable[[pa.Array], Iterator[pa.Array]],
    result_type: pa.DataType,
) -> Column:
    """Apply ``function`` to each Arrow batch. Its output must hold one result per input value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from function(batch)

    return arrow_udf(apply, from_arrow_type(result_type))(values)


def map_values(
    values: Column, function: Callable[[pa.Scalar], Any], result_type: pa.DataType
) -> Column:
    """Apply ``function`` to each value, emitting small batches because results may be large."""

    def apply(batch: pa.Array) -> Iterator[pa.Array]:
        return (
            pa.array(list(map(function, chunk)), result_type)
            for chunk in iter_batches(batch)
        )

    return map_batches(values, apply, result_type)


def map_texts(
    text: Column, function: Callable[[str], Any], result_type: pa.DataType
) -> Column:
    """Apply ``function`` to each whole text, decoded with :func:`decode_text`."""
    return map_values(
        text.cast("binary"), lambda value: function(decode_text(value)), result_type
    )


def decode_text(value: pa.Scalar) -> str:
    """Decode UTF-8 bytes. Null becomes an empty string and invalid bytes become U+FFFD."""
    return (value.as_py() or b"").decode(errors="replace")


def iter_batches(
    values: pa.Array, batch_size: int = RESULTS_PER_BATCH
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``batch_size`` values."""
    return (
        values.slice(start, batch_size) for start in range(0, len(values), batch_size)
    )
