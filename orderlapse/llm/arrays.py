"""NumPy and Arrow helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time, sized so that intermediate arrays fit in the CPU cache.
BATCH_SLICE_BYTES = 1 << 18
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different pseudorandom bijection."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated runs, followed by their total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def iter_slices_by_size(
    sizes: Sequence[int] | np.ndarray, max_size: int
) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, overhead: int = 1
) -> Iterator[slice]:
    """Yield size-limited slices of ``texts`` to avoid copying a whole batch at once."""
    return iter_slices_by_size(
        pc.binary_length(texts).to_numpy() + overhead, BATCH_SLICE_BYTES
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_binary` into its values and offsets."""
    blobs = packed.to_pylist()
    offsets = (
        lengths_to_offsets([len(blob) for blob in blobs]) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(blobs), dtype), offsets


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, filler: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded with ``filler`` to ``width`` columns."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    matrix = np.full((len(lists), width), filler, np.int64)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix
