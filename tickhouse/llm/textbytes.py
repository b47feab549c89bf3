"""Vectorised work on whole columns of UTF-8 text inside Arrow tasks.

Texts of a batch stay in one byte buffer; word boundaries and hashes of any
byte range are array operations over that buffer, so no text is looped over
in Python. Batches are cut into slices of bounded size first, which bounds the
memory of a task whatever the length of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240601).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.random.default_rng(7).integers(0, 2, 256, dtype=np.uint64)
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RangeHash:
    """64-bit hashes of any ranges of bytes or of 64-bit values, in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * power_table(_BASE, n), out=self._sums[1:])
        self._shift = power_table(_INVERSE, n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shift[starts]

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes at each start position."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._shift[:n] if n > 0 else np.zeros(0, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text (one
    row at least); give each with its text bytes and row offsets. A null text
    counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words of a slice, and for each row the index of its
    first word (one more entry closes the last row)."""
    inside = np.empty(len(data) + 1, dtype=bool)
    inside[-1] = False
    np.logical_not(separator[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, read in blocks: memory stays small however
    long a word is."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for low in range(0, len(data), SLICE_BYTES):
        high = min(low + SLICE_BYTES, len(data))
        a, b = np.searchsorted(ends, low, side="right"), np.searchsorted(starts, high)
        if a < b:
            part = RangeHash(data[low:high]).ranges(np.maximum(starts[a:b], low) - low, np.minimum(ends[a:b], high) - low)
            if starts[a] < low:
                part[:1] *= np.uint64(pow(_BASE, int(low - starts[a]), 1 << 64))
            hashes[a:b] += part
    return mix(hashes)


def _cut_long(data: np.ndarray, separator: np.ndarray, overlap: int, max_bytes: int) -> Iterator[tuple[int, int]]:
    at = 0
    while at + max_bytes < len(data):
        cut, width = at + max_bytes, 4096
        while True:
            inside = ~separator[data[cut - 1:cut + width]]
            begins = np.flatnonzero(inside[1:] & ~inside[:-1])
            if len(begins) > overlap or cut + width >= len(data):
                break
            width *= 4
        yield at, int(cut + begins[overlap]) if len(begins) > overlap else len(data)
        if not len(begins):
            return
        at = int(cut + begins[0])
    yield at, len(data)


def pieces(column: pa.Array, separator: np.ndarray, overlap: int = 0,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Cut a column of texts into ``(first row, bytes, row offsets, base)`` of
    about ``max_bytes`` each. A longer text comes in several pieces, cut before
    a word; ``base`` is where in its text a piece begins. Each piece repeats the
    first ``overlap`` words of the next, so every run of ``overlap + 1`` words
    lies in exactly one piece. A null text counts as empty."""
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    row = 0
    for part, data, offsets in slices(iter([batch]), "text", max_bytes):
        if len(data) <= max_bytes:
            yield row, data, offsets, 0
        else:
            for low, high in _cut_long(data, separator, overlap, max_bytes):
                yield row, data[low:high], np.array([0, high - low]), low
        row += part.num_rows
