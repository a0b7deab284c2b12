"""Byte-level BPE as a monoid: encode each half independently, then join the encodings.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
of tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Joining two encodings
therefore only requires re-encoding a window around the split point, widened until its outermost
tokens are unchanged. Every adjacent pair then comes from a valid encoding.

The trees of many pieces are reduced together, level by level. An encoding is stored as *marks*: for
each byte, the id of the token that starts there, or ``INSIDE_TOKEN``.
"""

from heapq import heappop, heappush
from itertools import pairwise, repeat

import numpy as np
import pandas as pd

from shelfrank.plans.shipping import runs_on_executors

LEAF_BYTES = 8
MAX_SHORT_WINDOW = 128
INSIDE_TOKEN = -1
NO_MERGE_RANK = np.iinfo(np.int32).max


@runs_on_executors
class MergeTree:
    """BPE encoder for a vocabulary in which each token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([*merges.values(), NO_MERGE_RANK])

    def marks(self, pieces: list[bytes]) -> np.ndarray:
        """Return the pieces' concatenated marks. A piece in the vocabulary becomes one token."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = np.cumsum([0, *map(len, pieces)])
        marks = np.full(len(data), INSIDE_TOKEN, np.int32)
        marks[offsets[:-1]] = np.fromiter(
            map(self.ranks.get, pieces, repeat(INSIDE_TOKEN)), np.int32
        )
        is_pending = marks[offsets[:-1]] == INSIDE_TOKEN
        starts = offsets[:-1][is_pending]
        ends = offsets[1:][is_pending]
        width = LEAF_BYTES

        self._encode(data, marks, *_node_bounds(starts, ends, width))
        while (is_pending := ends - starts > width).any():
            starts = starts[is_pending]
            ends = ends[is_pending]
            node_starts, node_ends = _node_bounds(starts, ends, 2 * width)
            nodes = np.stack(
                [node_starts, node_ends, node_starts + width, node_starts + width]
            )
            self._join(data, marks, nodes[:, node_starts + width < node_ends])
            width *= 2
        return marks

    def _join(self, data: np.ndarray, marks: np.ndarray, nodes: np.ndarray) -> None:
        """Join each node's halves, given its bounds and an initially empty window at the split."""
        step, left_changed, right_changed = 1, True, True
        while nodes.size:
            node_starts, node_ends, starts, ends = nodes
            offsets = np.append(np.flatnonzero(marks != INSIDE_TOKEN), len(marks))
            new_starts = offsets.take(
                offsets.searchsorted(starts) - step * left_changed, mode="clip"
            )
            new_ends = offsets.take(
                offsets.searchsorted(ends) + step * right_changed, mode="clip"
            )
            starts = np.maximum(new_starts, node_starts)
            ends = np.minimum(new_ends, node_ends)
            outermost = np.stack([starts, offsets[offsets.searchsorted(ends) - 1]])
            old_marks = marks[outermost]
            self._encode(data, marks, starts, ends)
            changed = (marks[outermost] != old_marks) & [
                starts > node_starts,
                ends < node_ends,
            ]
            unstable = changed.any(axis=0)
            nodes = np.stack([node_starts, node_ends, starts, ends])[:, unstable]
            step, (left_changed, right_changed) = 2 * step, changed[:, unstable]

    def _encode(
        self, data: np.ndarray, marks: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Run standard BPE on each leaf or window, merging the leftmost lowest-rank pair first."""
        is_long = ends - starts > MAX_SHORT_WINDOW
        for start, end in zip(starts[is_long], ends[is_long]):
            self._encode_long(data[start:end].tobytes(), marks[start:end])

        sizes = (ends - starts)[~is_long]
        positions = _concat_ranges(starts[~is_long], sizes)
        marks[positions] = INSIDE_TOKEN
        ids = self.byte_ids[data[positions]]
        ranks = self._ranks_with_next(ids, np.arange(len(ids)))
        while len(sizes):
            stops = np.cumsum(sizes)
            ranks[stops - 1] = NO_MERGE_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), stops - sizes
            )
            can_merge = best_pairs >> 32 != NO_MERGE_RANK
            is_active = np.repeat(can_merge, sizes)
            marks[positions[~is_active]] = ids[~is_active]

            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            sizes = sizes[can_merge] - 1
            ids[merge_indices], is_active[merge_indices + 1] = (
                ranks[merge_indices],
                False,
            )
            positions = positions[is_active]
            ids = ids[is_active]
            ranks = ranks[is_active]
            merge_indices += np.cumsum(sizes) + 1 - stops[can_merge]
            for changed in (merge_indices - 1, merge_indices):
                ranks[changed] = self._ranks_with_next(ids, changed)

    def _ranks_with_next(self, ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return self.merged[
            self.pairs.get_indexer(
                ids[indices] << 32 | ids.take(indices + 1, mode="clip")
            )
        ]

    def _encode_long(self, window: bytes, marks: np.ndarray) -> None:
        """Run heap-based BPE on the rare window that keeps growing over a long repeated pattern."""
        end_by_start = dict(pairwise(range(len(window) + 1)))
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end and window[start:end] in self.ranks:
                heappush(merge_heap, (self.ranks[window[start:end]], start, end))

        for start in range(len(window) - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if end_by_start.get(middle := end_by_start.get(start)) == end:
                del end_by_start[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        marks[:] = INSIDE_TOKEN
        marks[list(end_by_start)] = [
            self.ranks[window[start:end]] for start, end in end_by_start.items()
        ]


def _node_bounds(
    starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces' node bounds at the tree level where each node covers ``width`` bytes."""
    counts = (ends - starts + width - 1) // width
    node_starts = _concat_ranges(starts, counts, width)
    return node_starts, np.minimum(node_starts + width, np.repeat(ends, counts))


def _concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - step * offsets, counts) + step * np.arange(counts.sum())
