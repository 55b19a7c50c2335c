"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from orderlapse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase
    return bytes.maketrans(
        from_chars.encode(), to_chars.ljust(len(from_chars)).encode()
    )


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class Hashes(NamedTuple):
    """The concatenated hashes of several texts, with the start offset of each text."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.values[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def count_words(texts: Sequence[bytes]) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data = b" ".join([b"", *texts, b""]).translate(WHITESPACE_TRANSLATION)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    return np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> Hashes:
    """Hash every word, in order. Words of any length are read in full, eight bytes at a time."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunk(offset: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.astype(np.uint64)

    hashes = hash_chunk(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_tail_chunks)
    tail_offsets = 8 * (positions_in_runs(n_tail_chunks) + 1)
    tail_hashes = mix64(
        hash_chunk(starts[word_idx] + tail_offsets, lengths[word_idx] - tail_offsets)
    )
    hashes[long_idx] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return Hashes(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_ngrams(words: Hashes, width: int, keep_short: bool = False) -> Hashes:
    """Hash every n-gram of ``width`` words, in order.

    A text with fewer words produces no hashes. With ``keep_short``, it produces a single hash of
    all its words, provided it has at least one.
    """
    lengths = np.diff(words.offsets)
    counts = np.maximum(
        lengths - width + 1, np.minimum(lengths, 1) if keep_short else 0
    )
    offsets = lengths_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], counts
    )
    short_idx = np.flatnonzero((counts > 0) & (lengths < width))
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        word_hashes = words.values.take(starts + position, mode="clip")
        word_hashes[offsets[short_idx[lengths[short_idx] <= position]]] = 0
        hashes = hashes * GOLDEN_GAMMA + word_hashes
    return Hashes(mix64(hashes), offsets)
