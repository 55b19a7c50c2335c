"""Minimizer anchors for co-locating identical substrings.

A window is a fixed-extent substring identified by its start offset. Its anchor is its minimizer:
the substring of a shorter fixed extent with the smallest hash. Identical windows have the same
anchor regardless of position, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlapse.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    iter_slices_by_size,
    iter_text_slices,
)

# Texts are processed in chunks of this many windows. Runs never cross a chunk boundary.
CHUNK_BYTES = 8192
POSITION_BITS = 16
SCAN_BYTES = 1 << POSITION_BITS
MAX_WINDOW = SCAN_BYTES - CHUNK_BYTES


class WindowExtent(NamedTuple):
    """Window limit: ``size`` bytes, or through the first byte of the ``words``-th word if shorter.

    Words are delimited by ASCII whitespace, so a window's length depends only on its own content.
    """

    size: int
    words: int | None = None

    def shortened(self, percent: int) -> WindowExtent:
        return WindowExtent(
            *(limit and limit - limit * percent // 100 for limit in self)
        )


def find_window_ends(
    data: np.ndarray, extents: Sequence[WindowExtent]
) -> Iterator[np.ndarray]:
    """For each extent, yield the end offset of the window starting at each byte.

    Incomplete windows get an offset past the end of ``data``.
    """
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    word_starts = np.append(word_boundaries[::2], len(data) + MAX_WINDOW)
    # Count whitespace as part of the following word.
    word_lengths = np.diff(word_boundaries[1::2], prepend=0, append=len(data))
    for max_bytes, max_words in extents:
        ends = np.arange(max_bytes, max_bytes + len(data))
        if max_words:
            last_word_starts = word_starts.take(
                np.arange(len(word_starts)) + max_words - 1, mode="clip"
            )
            np.minimum(ends, np.repeat(last_word_starts + 1, word_lengths), out=ends)
        yield np.maximum(ends, np.arange(len(data)) + 1) if max_words == 1 else ends


def compute_anchor_runs(
    texts_df: DataFrame, window: WindowExtent, anchor: WindowExtent
) -> DataFrame:
    """Group consecutive windows with the same anchor into runs.

    ``texts_df`` has columns (id, data, n_starts). Windows start within the first ``n_starts`` bytes
    of a text, and each belongs to exactly one run. Each output row has the text ``id``, the anchor
    hash (``key``), the range of window start offsets [``start``, ``stop``), the end offset of the
    last window (``reach``), and the number of anchor ``occurrences`` selected by those windows.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _AnchorScanner(window, anchor)
        for batch in batches:
            for row_slice in iter_text_slices(batch["data"]):
                ids, data, n_starts = (
                    batch[name][row_slice] for name in ("id", "data", "n_starts")
                )
                yield from scanner.scan(ids, data.to_pylist(), n_starts.to_pylist())

    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, key long, start long, stop long, reach long, occurrences long"
    )
    return texts_df.mapInArrow(find_anchors, schema)


class _AnchorScanner:
    def __init__(self, window: WindowExtent, anchor: WindowExtent) -> None:
        self.window, self.anchor = window, anchor
        # Candidate anchors must start within this extent to fit inside the window.
        self.choices = WindowExtent(
            *(outer and outer - inner + 1 for outer, inner in zip(window, anchor))
        )
        self.powers = np.cumprod(np.full(SCAN_BYTES, GOLDEN_GAMMA))
        self.places = np.arange(SCAN_BYTES)
        # Sparse table for range minimum queries: row k of minima covers ranges of 2**k hashes,
        # and any range can be covered by two entries from one row.
        widths = np.arange(self.choices.size + 1)
        levels = np.log2(widths.clip(1)).astype(np.int64)
        self.minima = np.zeros((levels[-1] + 1, SCAN_BYTES), np.uint64)
        self.covers = levels * SCAN_BYTES, levels * SCAN_BYTES + widths - (1 << levels)

    def scan(
        self, ids: pa.Array, texts: list[bytes], n_starts: list[int]
    ) -> Iterator[pa.RecordBatch]:
        chunk_specs = [
            (row, start, min(count - start, CHUNK_BYTES))
            for row, count in enumerate(n_starts)
            for start in range(0, count, CHUNK_BYTES)
        ]
        chunk_span = CHUNK_BYTES + self.window.size - 1
        chunks = [
            memoryview(texts[row])[start : start + chunk_span]
            for row, start, _ in chunk_specs
        ]
        for chunk_slice in iter_slices_by_size(
            [len(chunk) for chunk in chunks], SCAN_BYTES
        ):
            rows, chunk_offsets, counts = np.array(chunk_specs[chunk_slice]).T
            chunk_ids, keys, occurrences, *bounds = self._runs(
                chunks[chunk_slice], counts
            )
            absolute_bounds = [bound + chunk_offsets[chunk_ids] for bound in bounds]
            yield pa.record_batch(
                [
                    ids.take(rows[chunk_ids]),
                    keys.view(np.int64),
                    *absolute_bounds,
                    occurrences,
                ],
                names=["id", "key", "start", "stop", "reach", "occurrences"],
            )

    def _runs(
        self, chunks: list[memoryview], n_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        data = np.frombuffer(b"".join(chunks), np.uint8)
        extents = self.window, self.anchor, self.choices
        window_ends, anchor_ends, candidate_ends = find_window_ends(data, extents)
        chunk_stops = np.minimum(
            window_ends.searchsorted(offsets[1:], "right"), offsets[:-1] + n_starts
        )
        hashes = self._hashes(data, anchor_ends)
        anchor_positions = self._smallest(hashes, candidate_ends)

        is_run_start = changes(anchor_positions)
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        chunk_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < chunk_stops[chunk_ids]
        starts = starts[in_bounds]
        chunk_ids = chunk_ids[in_bounds]
        keys = hashes[anchor_positions[starts]]

        # Periodic text repeats the same anchor, so merge consecutive occurrences into one run.
        first_indices = np.flatnonzero(changes(keys) | changes(chunk_ids))
        occurrences = np.diff(first_indices, append=len(keys))
        starts = starts[first_indices]
        chunk_ids = chunk_ids[first_indices]
        stops = np.minimum(
            np.append(starts[1:], len(anchor_positions)), chunk_stops[chunk_ids]
        )
        bounds = np.array([starts, stops, window_ends[stops - 1]]) - offsets[chunk_ids]
        return chunk_ids, keys[first_indices], occurrences, *bounds

    def _hashes(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each substring ``data[i:ends[i]]`` using prefix sums."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.powers[::-1][: len(data)] * data, out=prefix_sums[1:])
        return (prefix_sums.take(ends, mode="clip") - prefix_sums[:-1]) * self.powers[
            : len(data)
        ]

    def _smallest(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum in each range ``hashes[i:ends[i]]``."""
        size = len(hashes)
        position_mask = np.uint64(SCAN_BYTES - 1)
        positions = self.places[:size]
        minima = np.bitwise_or(
            hashes & ~position_mask,
            positions.view(np.uint64),
            out=self.minima[0, :size],
        )
        for level, row in enumerate(self.minima[1:]):
            shifted = minima[1 << level :]
            minima = np.minimum(
                minima[: len(shifted)], shifted, out=row[: len(shifted)]
            )
        widths = np.minimum(ends, size) - positions
        left, right = (
            self.minima.take(offsets.take(widths) + positions)
            for offsets in self.covers
        )
        return (np.minimum(left, right) & position_mask).view(np.int64)
