"""Vectorised access to the words of Arrow text columns.

Tasks receive documents as Arrow batches.  The helpers here work on the bytes
of many documents at once with numpy, a few megabytes at a time, so memory
stays bounded by ``CHUNK_BYTES`` or the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

U64 = np.uint64
_MIX1, _MIX2 = U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose high and low bits are both usable."""
    out = (values ^ (values >> U64(30))) * _MIX1
    out = (out ^ (out >> U64(27))) * _MIX2
    return out ^ (out >> U64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; a null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole rows of about ``size`` bytes.

    Yields (first row, row after the last, bytes, offsets within those bytes).
    """
    data, bounds = column_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def byte_table(word_bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(word_bytes)] = True
    return table


# Words end at a space or at one of the control characters tab to carriage return.
SPACED = byte_table(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray = SPACED):
    """Start and end offsets of all words, and the number of words before each row.

    ``is_word`` tells for each byte value whether it belongs to a word.  Words
    never cross rows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = is_word[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = False
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[bounds[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, U64), np.full(size, b, U64)]))
                                  for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_BASES = (_Powers(0x2545F4914F6CDD1D), _Powers(0x9FB21C651E98DF25))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """64-bit hashes of the slices ``values[start:end]``, equal for equal slices anywhere."""
    up, down = _BASES[base].upto(len(values) + 1)
    sums = np.empty(len(values) + 1, U64)
    sums[0] = 0
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTES[data], starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices start, start + 1, ..., start + length - 1 of each range, one after another."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow binary (or text) column over existing bytes and int64 offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))]).cast(kind or pa.binary())


def add_columns(df, column: str, fields: str, worker, size: int = CHUNK_BYTES):
    """Add columns computed from a text column, whole rows at a time.

    ``worker()`` is called once per task and returns a function from a record
    batch of about ``size`` bytes of text to a list of Arrow arrays, one for
    each of ``fields`` (``"name type, ..."``).  Other columns pass through; one
    that has the name of a new field is replaced.
    """
    from pyspark.sql.types import StructType

    added = StructType.fromDDL(fields)
    passed = [f for f in df.schema.fields if f.name not in added.names]
    read = list(dict.fromkeys([*(f.name for f in passed), column,
                               *(n for n in df.columns if n in added.names)]))

    def run(batches):
        compute = worker()
        for batch in batches:
            for first, last, *_ in chunks(batch.column(column), size):
                part = batch.slice(first, last - first)
                arrays = [part.column(f.name) for f in passed] + list(compute(part))
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in passed] + added.names)

    return df.select(*(f"`{n}`" for n in read)).mapInArrow(run, StructType(passed + added.fields))
