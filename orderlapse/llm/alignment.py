"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Per-word scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
START_BITS = 32


class Alignments(NamedTuple):
    """Score and passage word span of the best local alignment for each pair."""

    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def align(queries: np.ndarray, passages: np.ndarray) -> Alignments:
    """Align each row of ``queries`` with the corresponding row of ``passages``.

    Rows may be padded with values that never match. Ties are broken by latest start, then earliest
    end. Each cell packs its score into the high bits and its alignment's start position into the
    low bits, so no traceback is needed.
    """
    columns = np.arange(passages.shape[1] + 1)
    gap_penalties = (GAP * columns) << START_BITS
    dp_row = np.tile(columns, (len(queries), 1))
    column_max = dp_row.copy()
    for words in queries.T:
        scores = np.where(
            passages == words[:, None], MATCH << START_BITS, MISMATCH << START_BITS
        )
        dp_row[:, 1:] = np.maximum(
            dp_row[:, :-1] + scores, dp_row[:, 1:] + (GAP << START_BITS)
        )
        # Horizontal gap scores depend on each other; a cumulative max resolves them in one pass.
        dp_row = (
            np.maximum.accumulate(np.maximum(dp_row, columns) - gap_penalties, axis=1)
            + gap_penalties
        )
        np.maximum(column_max, dp_row, out=column_max)
    best_cells = column_max.max(axis=1)
    return Alignments(
        best_cells >> START_BITS,
        best_cells & (2**START_BITS - 1),
        column_max.argmax(axis=1),
    )
