"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes (empty for null). ``bytes.split`` uses only ASCII whitespace."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in bounded_ranges(sizes, max_bytes):
        yield texts[start:stop]


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    starts, stops = find_run_bounds((np.cumsum(sizes) - sizes) // limit)
    return zip(starts.tolist(), stops.tolist())


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(offsets, lengths) + np.arange(lengths.sum())


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values, in log2(width) passes."""
    num_bits = 8 * values.itemsize
    multiplier = values.dtype.type(_HASH_MULTIPLIER >> (64 - num_bits))
    for step in _doubling_steps(width):
        values = values[:-step] * multiplier + values[step:]
        values ^= values >> (num_bits // 2)
        values *= multiplier
    return values


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
