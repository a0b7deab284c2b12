"""MinHash LSH and exact Jaccard similarity of character shingles, using only Spark SQL functions.

Texts are encoded as UTF-16 so that a shingle can be sliced in constant time. A character outside
the Basic Multilingual Plane therefore counts as two. A text shorter than the shingle size is a
single shingle. Shingles are identified by their 64-bit hash.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from shelfrank.llm.rows import let

CODE_UNIT_BYTES = 2
SKETCH_WORDS = [f"word{number}" for number in range(32)]
SKETCH_FIELDS = ["shingles", "hidden", *SKETCH_WORDS]
ROUNDING_TOLERANCE = 1e-6

# Signatures compute faster when codegen checks all bins in one method instead of one call per bin.
SIGNATURE_SETTINGS = {"spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false"}


@dataclass(frozen=True)
class MinHash:
    """One-permutation MinHash (Li, Owen and Zhang, 2012) with ``bands`` of ``rows`` values.

    Two texts of similarity ``s`` share a band with probability about ``1 - (1 - s**rows)**bands``:
    by default 99.5% at 0.8, and 99.998% at 0.9.
    """

    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def sign(
        self,
        df: DataFrame,
        text_col: str,
        keys: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Group by ``keys`` and return LSH ``buckets``, one per band.

        The numeric ``passthrough_cols`` are preserved in the output.

        Each shingle is hashed once. The hash selects a signature bin, and each bin keeps its
        minimum. All of this runs in generated code before the shuffle.
        """
        num_bins = self.bands * self.rows
        code_units = col("_units")
        shingle_hash = col("_hash")
        shingles = (
            df.select(
                *keys, *passthrough_cols, _encode_utf16(col(text_col)).alias("_units")
            )
            .withColumn("_start", explode(self._starts(code_units)))
            .withColumn("_hash", self._shingle(code_units, col("_start")))
            .withColumn("_bin", shingle_hash.bitwiseAND(0xFFFFFFFF) % num_bins)
            .withColumn("_rank", shiftrightunsigned(shingle_hash, 32))
        )
        signatures = shingles.groupBy(*keys).agg(
            *(
                expr(f"min({name}) FILTER (WHERE _start = 1) AS {name}")
                for name in passthrough_cols
            ),
            *(
                expr(f"min(_rank) FILTER (WHERE _bin = {n}) AS _bin{n}")
                for n in range(num_bins)
            ),
        )
        bands = array(*map(self._band, range(self.bands)))
        buckets = transform(bands, lambda values, band: xxhash64(band, values))
        return signatures.select(*keys, *passthrough_cols, buckets.alias("buckets"))

    def sketch(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Group by ``keys`` and build a bitmap ``sketch`` where each distinct shingle sets a bit.

        The sketch also counts the distinct ``shingles`` and those ``hidden`` by bit collisions.
        """
        distinct_shingles = array_distinct(self.shingles(col(text_col))).alias(
            "_members"
        )
        words = (
            expr(f"coalesce(bit_or(_bit) FILTER (WHERE _word = {n}), 0)").alias(word)
            for n, word in enumerate(SKETCH_WORDS)
        )
        collisions = (col("shingles") - _count_set_bits(SKETCH_WORDS)).alias("hidden")
        return (
            df.select(*keys, distinct_shingles)
            .select(*keys, explode_outer("_members").alias("_hash"))
            .withColumn("_bit", expr("shiftleft(1L, int(_hash >>> 58))"))
            .withColumn("_word", col("_hash").bitwiseAND(len(SKETCH_WORDS) - 1))
            .groupBy(*keys)
            .agg(count("*").alias("shingles"), *words)
            .select(
                *keys, struct("shingles", collisions, *SKETCH_WORDS).alias("sketch")
            )
        )

    def shingles(self, text: Column) -> Column:
        """Return all shingle hashes of a text, including duplicates."""

        def hash_shingles(code_units: Column) -> Column:
            return transform(
                self._starts(code_units), lambda start: self._shingle(code_units, start)
            )

        return let(_encode_utf16(text), hash_shingles)

    def is_similar(self, a: str, b: str, threshold: float) -> Column:
        """Check whether the exact Jaccard similarity of two texts is at least ``threshold``.

        ``a`` and ``b`` name struct columns with ``text`` and ``sketch`` fields.
        """
        only_in_a = size(
            array_except(*(self.shingles(col(f"{x}.text")) for x in (a, b)))
        )
        return col(f"{a}.sketch.shingles") - only_in_a >= _min_overlap(a, b, threshold)

    def _starts(self, code_units: Column) -> Column:
        last_start = greatest(
            length(code_units) - CODE_UNIT_BYTES * self.shingle_chars + 1, lit(1)
        )
        return sequence(lit(1), last_start, lit(CODE_UNIT_BYTES))

    def _shingle(self, code_units: Column, start: Column) -> Column:
        return xxhash64(
            substring(code_units, start, CODE_UNIT_BYTES * self.shingle_chars)
        )

    def _band(self, band: int) -> Column:
        """Return a band's values, using fallback bins because short texts leave some bins empty.

        A band's fallback chains are disjoint and cover all bins, so its values come from different
        shingles.
        """
        band_bins = range(band * self.rows, (band + 1) * self.rows)
        rng = random.Random(band)
        fallback_bins = [
            index for index in range(self.bands * self.rows) if index not in band_bins
        ]
        bin_order = [
            f"_bin{index}"
            for index in [
                *band_bins,
                *sorted(fallback_bins, key=lambda _: rng.random()),
            ]
        ]
        chains = (", ".join(bin_order[row :: self.rows]) for row in range(self.rows))
        return array(*(expr(f"coalesce({chain})") for chain in chains))


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Return a cheap prefilter for :meth:`MinHash.is_similar` that has no false negatives.

    A shared shingle either sets a bit common to both sketches or is hidden by a collision in both.
    """
    shared_bits = _count_set_bits(
        f"{a}.sketch.{word} & {b}.sketch.{word}" for word in SKETCH_WORDS
    )
    collisions = least(f"{a}.sketch.hidden", f"{b}.sketch.hidden")
    return shared_bits + collisions >= _min_overlap(a, b, threshold)


def _min_overlap(a: str, b: str, threshold: float) -> Column:
    total_shingles = col(f"{a}.sketch.shingles") + col(f"{b}.sketch.shingles")
    return total_shingles * (threshold / (1 + threshold)) - ROUNDING_TOLERANCE


def _count_set_bits(words: Iterable[str]) -> Column:
    return expr(" + ".join(f"double(bit_count({word}))" for word in words))


def _encode_utf16(text: Column) -> Column:
    return encode(text, "UTF-16LE")
