"""Byte-level BPE encoding and decoding of columns, with tiktoken-compatible token ids."""

import base64
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, make_valid_utf8

from shelfrank.llm.batches import map_batches, map_values, iter_batches
from shelfrank.llm.bpe_tree import INSIDE_TOKEN, MergeTree
from shelfrank.plans.shipping import runs_on_executors

# Pieces that are encoded separately: contractions, words, numbers, other symbols and whitespace.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The mask flags bytes that cannot start whitespace. A space before one always starts a new piece.
WHITESPACE_LEAD_BYTES = [
    chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()
]
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), WHITESPACE_LEAD_BYTES)

BYTES_AT_ONCE = 1 << 24
WORDS_PER_BATCH = 1 << 14
DECODING_LEAF_TOKENS = 1 << 10

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.binary()})


@runs_on_executors
class BytePairCodec:
    """BPE encoder and decoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._tree = MergeTree(ranks)
        self._tokens = np.full(max(ranks.values()) + 1, None)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairCodec":
        """Read a local file with a base64 token and its rank on each line."""
        with open(path, "rb") as rank_file:
            entries = (line.split() for line in rank_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: Column) -> Column:
        """Encode a whole text as token ids, without special tokens.

        Null or empty text produces no tokens. Invalid UTF-8 bytes are treated as U+FFFD.
        """
        return map_batches(_to_utf8_bytes(text), self._encode, TOKEN_IDS_TYPE)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Nulls are treated as empty; an unknown id raises an error."""
        non_null_ids = coalesce(array_compact(ids), array())
        return map_values(
            non_null_ids, lambda row: self._decode(row.values.to_numpy()), pa.binary()
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        return map_batches(_to_utf8_bytes(text), self._round_trip, ROUND_TRIP_TYPE)

    def _round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in self._encode(texts):
            decoded = pa.array(
                [self._decode(row.values.to_numpy()) for row in ids], pa.binary()
            )
            yield pa.StructArray.from_arrays([ids, decoded], type=ROUND_TRIP_TYPE)

    def _encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode distinct words and concatenate their ids per text, as no token spans two words."""
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        ):
            words, text_offsets = _split_into_words(texts[start:end])
            word_batches = iter_batches(words.dictionary, WORDS_PER_BATCH)
            encoded = pa.concat_arrays(
                [pa.array([], TOKEN_IDS_TYPE), *map(self._encode_words, word_batches)]
            )
            ids_by_word = encoded.take(words.indices)
            ids_by_text = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(text_offsets), ids_by_word.values
            )
            yield from iter_batches(ids_by_text)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        pieces = chain.from_iterable(map(PRETOKENIZE_PATTERN.findall, texts))
        marks = self._tree.marks(list(map(str.encode, pieces)))
        token_starts = np.flatnonzero(marks != INSIDE_TOKEN)
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(_byte_offsets(words)), marks[token_starts]
        )

    def _decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > DECODING_LEAF_TOKENS:
            return self._decode(ids[: len(ids) // 2]) + self._decode(
                ids[len(ids) // 2 :]
            )
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._tokens):
            raise ValueError("a token id is not in the vocabulary")
        return b"".join(self._tokens[ids].tolist())


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words with their leading spaces, and the texts' word offsets."""
    joined = b"".join(texts.to_pylist())
    text_offsets = _byte_offsets(texts)
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = NON_WHITESPACE_MASK[data[spaces + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), boundaries.searchsorted(text_offsets)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))


def _to_utf8_bytes(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")
