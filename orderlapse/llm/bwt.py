"""Burrows-Wheeler transforms (BWTs) of small text shards, merged by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). Those advance one
symbol per iteration; this version uses prefix doubling, so 400 bytes take nine iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from orderlapse.llm.arrays import changes, lengths_to_offsets, positions_in_runs

# At this size, three ranks and a position fit in one sort key, and the arrays fit in the CPU cache.
SHARD_SYMBOLS = (1 << 16) - 1


class BwtShard(NamedTuple):
    """Multi-string BWT in which each string ends with a unique sentinel that sorts before any byte.

    Row ``i`` represents the shard's ``i``-th smallest suffix, and ``symbols[i]`` is the preceding
    byte. ``openings`` holds the row of each complete string, which has no preceding byte.
    """

    symbols: bytes
    openings: Sequence[int]
    lengths: Sequence[int]


def transform(strings: Sequence[bytes]) -> BwtShard:
    """Compute the BWT of ``strings``, which must total fewer than two million bytes."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    symbol_ranks = np.cumsum(np.bincount(text) > 0) + len(strings)
    ranks = symbol_ranks[text].astype(np.uint64)
    ranks[offsets[1:] - 1] = np.arange(len(strings))
    rows = _rank_suffixes(ranks)
    symbols = np.empty_like(text)
    symbols[rows] = np.roll(text, 1)
    return BwtShard(
        symbols.tobytes(), rows[offsets[:-1]].tolist(), (np.diff(offsets) - 1).tolist()
    )


def _rank_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Rank all suffixes by repeatedly sorting keys packed with as many prefix ranks as fit."""
    size, depth = len(ranks), 1
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(depth, min(ranks_per_key * depth, size), depth):
            keys <<= np.uint64(rank_bits)
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        sorted_ranks = np.cumsum(changes(keys >> np.uint64(position_bits))) - 1
        ranks[(keys & np.uint64(2**position_bits - 1)).view(np.int64)] = (
            sorted_ranks.view(np.uint64)
        )
        if sorted_ranks[-1] == size - 1:
            return ranks.view(np.int64)
        depth *= ranks_per_key


class MergedShards:
    """Merged suffix order of multiple shards, sorted by at least the first ``depth`` bytes.

    The order is built from the BWTs alone. Rows are numbered globally across shards, and
    ``interleave`` lists them in merged order. Rows with the same prefix at the current depth form a
    block. Within each block, an iteration merges the shards' presorted runs, keyed by the block of
    each row's successor. Row order within a shard is preserved, and singleton blocks are skipped.
    """

    def __init__(self, shards: Sequence[BwtShard], depth: int) -> None:
        offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
        first_columns, successors = zip(
            *(_first_column(shard, offset) for shard, offset in zip(shards, offsets))
        )
        self._openings = np.concatenate(
            [np.add(shard.openings, offset) for shard, offset in zip(shards, offsets)]
        )
        self._lengths = np.concatenate([shard.lengths for shard in shards])
        self._rows: np.ndarray | None = None

        first_column = self._first = np.concatenate(first_columns)
        self.interleave = np.argsort(first_column, kind="stable")
        # Level k holds each row's successor 2**k bytes ahead and the block of its 2**k-byte prefix.
        self._onward = [np.concatenate(successors).astype(np.int32)]
        self._blocks = [np.empty(len(first_column), np.int32)]
        sorted_symbols = first_column[self.interleave]
        unresolved = self._split(
            np.arange(len(first_column)),
            self.interleave,
            changes(sorted_symbols) | (sorted_symbols == 0),
        )
        while self.depth < depth:
            unresolved = self._refine(unresolved)

    @property
    def depth(self) -> int:
        """Number of leading bytes by which the suffixes are sorted."""
        return 1 << (len(self._blocks) - 1)

    def common_prefixes(self, min_length: int = 1) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of adjacent suffixes.

        Lengths are capped at ``depth``, and those below ``min_length`` are reported as 0.
        """
        is_full_match = self._same_block_as_next(len(self._blocks) - 1)
        pairs = np.flatnonzero(
            self._same_block_as_next(min_length.bit_length() - 1) & ~is_full_match
        )
        left = self.interleave[pairs]
        right = self.interleave[pairs + 1]
        pair_lcp = np.zeros(len(pairs), np.int32)
        for level in reversed(range(len(self._blocks) - 1)):
            matches = np.flatnonzero(
                self._blocks[level][left] == self._blocks[level][right]
            )
            pair_lcp[matches] += 1 << level
            left[matches] = self._rows_onward(level)[left[matches]]
            right[matches] = self._rows_onward(level)[right[matches]]
        lcp = is_full_match * np.int32(self.depth)
        lcp[pairs] = pair_lcp * (pair_lcp >= min_length)
        return lcp

    def repeated_starts(
        self, length: int | np.ndarray, counts: int | np.ndarray = 1
    ) -> np.ndarray:
        """Mark positions in the concatenated text that start a duplicate ``length``-byte substring.

        Occurrences of a substring form an interval of the merged order in which adjacent suffixes
        share ``length`` bytes. ``length`` may vary by position, provided it depends only on the
        bytes starting there. A 2D ``length`` returns one mask per row. ``counts`` gives the number
        of occurrences each position represents; 0 excludes the position.
        """
        rows = self.rows_by_position()
        positions = np.empty(len(self.interleave), np.int32)
        positions[rows] = np.arange(len(rows))
        lcp = self.common_prefixes(int(np.min(length)))
        pairs = np.flatnonzero(lcp)
        left_starts = positions[self.interleave[pairs]]
        right_starts = positions[self.interleave[pairs + 1]]

        lengths = np.broadcast_arrays(length, rows)[0]
        counts = np.broadcast_to(counts, len(rows))
        is_duplicate = np.broadcast_to(counts > 1, lengths.shape).copy()
        for min_lengths, mask in zip(
            np.atleast_2d(lengths), np.atleast_2d(is_duplicate)
        ):
            matches = np.flatnonzero(lcp[pairs] >= min_lengths[left_starts])
            left = left_starts[matches]
            right = right_starts[matches]
            is_interval_start = changes(pairs[matches] - np.arange(len(matches)))
            interval_ids = np.cumsum(is_interval_start) - 1
            has_duplicates = (
                np.bincount(interval_ids, counts[right])
                + counts[left[is_interval_start]]
                > 1
            )[interval_ids]
            mask[left[has_duplicates]] = mask[right[has_duplicates]] = True
        return is_duplicate & (counts > 0)

    def text(self) -> np.ndarray:
        """Reconstruct the concatenated strings as a byte array."""
        return (self._first[self.rows_by_position()] - 1).astype(np.uint8)

    def rows_by_position(self) -> np.ndarray:
        """Return the suffix row for each byte position in the concatenated strings."""
        if self._rows is not None:
            return self._rows
        offsets = lengths_to_offsets(self._lengths)
        rows = self._rows = np.empty(offsets[-1], np.int32)
        rows[offsets[:-1][self._lengths > 0]] = self._openings[self._lengths > 0]
        for level in range(int(self._lengths.max()).bit_length()):
            counts = np.clip(self._lengths - (1 << level), 0, 1 << level)
            resolved = np.repeat(offsets[:-1], counts) + positions_in_runs(counts)
            rows[resolved + (1 << level)] = self._rows_onward(level)[rows[resolved]]
        return rows

    def _refine(self, unresolved: np.ndarray) -> np.ndarray:
        blocks = self._blocks[-1]
        successors = self._rows_onward(len(self._blocks) - 1)
        rows = self.interleave[unresolved]
        keys = blocks[rows].astype(np.int64) << 32 | blocks.take(successors[rows])
        sort_order = np.argsort(keys, kind="stable")
        rows = self.interleave[unresolved] = rows[sort_order]
        self._blocks.append(blocks.copy())
        return self._split(unresolved, rows, changes(keys[sort_order]))

    def _split(
        self, positions: np.ndarray, rows: np.ndarray, is_block_start: np.ndarray
    ) -> np.ndarray:
        """Label each block with its start position and return positions in non-singleton blocks."""
        self._blocks[-1][rows] = np.maximum.accumulate(positions * is_block_start)
        return positions[~(is_block_start & np.roll(is_block_start, -1))]

    def _rows_onward(self, level: int) -> np.ndarray:
        while len(self._onward) <= level:
            self._onward.append(self._onward[-1].take(self._onward[-1]))
        return self._onward[level]

    def _same_block_as_next(self, level: int) -> np.ndarray:
        return ~changes(self._blocks[level][self.interleave])[1:]


def _first_column(shard: BwtShard, row_offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and its successor row one byte ahead (inverse LF mapping).

    Sentinel rows have symbol 0 and map to themselves.
    """
    symbols = np.frombuffer(shard.symbols, np.uint8).astype(np.uint16) + 1
    symbols[shard.openings] = 0
    successors = np.argsort(symbols, kind="stable")
    first_column = symbols[successors]
    successors[: len(shard.openings)] = np.arange(len(shard.openings))
    return first_column, successors + row_offset
