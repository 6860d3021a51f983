"""Whole columns of text as byte arrays: word bounds and rolling hashes.

The functions work on the UTF-8 bytes of an Arrow column at once, so a task
never loops over characters in Python. Hashes are 64 bits wide and the same
in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are handled together until they hold this many bytes; a longer text is
# handled alone, at about twelve times its own size in memory.
SLICE_BYTES = 1 << 20

_STEP = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_LOW, _LOW_INVERSE = _powers(_FACTOR, _STEP), _powers(_INVERSE, _STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    width = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES, most_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes and ``most_rows`` rows each, or of
    one longer row."""
    lo, rows = 0, len(offsets) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        hi = min(hi, rows, lo + most_rows)
        yield lo, hi
        lo = hi


class RollingHash:
    """Hashes of any byte range, from one pass over the bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        steps = len(data) // _STEP + 2
        self._high, self._high_inverse = _powers(pow(_FACTOR, _STEP, 1 << 64), steps), _powers(pow(_INVERSE, _STEP, 1 << 64), steps)
        for i, lo in enumerate(range(0, len(data), _STEP)):
            part = _BYTE_VALUES[data[lo : lo + _STEP]]
            part *= _LOW[: len(part)]
            part *= self._high[i]
            self.sums[lo + 1 : lo + 1 + len(part)] = part
        np.cumsum(self.sums, out=self.sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = self.sums[ends] - self.sums[starts]
        value *= _LOW_INVERSE[starts & (_STEP - 1)]
        value *= self._high_inverse[starts >> 16]
        return mix(value)


def byte_table(separators: bytes) -> np.ndarray:
    """Which bytes belong to words, given those that part them."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts with A-Z in lower case: start, end and hash of
    each word, and for each text the index of its first word (one entry more
    than texts). A word never reaches over the end of its text."""
    data = _LOWER[data]
    flags = inside[data]
    first, last = flags.copy(), flags.copy()
    if len(flags):
        first[1:] &= ~flags[:-1]
        last[:-1] &= ~flags[1:]
        at = offsets[:-1][offsets[:-1] < len(flags)]
        first[at] = flags[at]
        at = offsets[1:][offsets[1:] > 0] - 1
        last[at] = flags[at]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, RollingHash(data).of(starts, ends), np.searchsorted(starts, offsets)
