"""Finds windows of consecutive units (words or bytes) that repeat across documents.

A window is represented by its smallest gram hash, which equal windows share
and which neighbouring windows mostly share too, so a run of windows travels as
one record.  Counts per representative are kept in count-min sketches, one for
each partition, merged to a bitmap of fixed size; only windows whose estimate
is at least two are then compared.  An estimate never falls short, so no
repeated window is lost; a saturated sketch only means more comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.batches import _BASES, U64, chunks, mix, ranges, sliding_min
from tierflow.session import shuffle_partitions

RANGES = "_repeated_ranges"  # joined to the documents while they are cut
SKETCH_ROWS = 2
SEGMENT = 1 << 16
_ROW_SEEDS = (U64(0), U64(0x9E3779B97F4A7C15))
FLUSH = 1_000_000  # representatives that a task holds before it writes out a sketch


@dataclass(frozen=True)
class Runs:
    """Runs of neighbouring windows with one representative; payload of run r is data[cuts[r]:cuts[r + 1]]."""

    anchor: np.ndarray
    id: np.ndarray
    start: np.ndarray
    count: np.ndarray
    data: np.ndarray
    cuts: np.ndarray

    def take(self, index: np.ndarray) -> Runs:
        sizes = np.diff(self.cuts)[index]
        data = self.data[ranges(self.cuts[:-1][index], sizes)]
        return Runs(self.anchor[index], self.id[index], self.start[index], self.count[index], data,
                    np.concatenate([[0], np.cumsum(sizes)]))

    @staticmethod
    def join(parts: list[Runs]) -> Runs:
        sizes = np.concatenate([np.diff(p.cuts) for p in parts])
        return Runs(*(np.concatenate([getattr(p, n) for p in parts]) for n in ("anchor", "id", "start", "count", "data")),
                    np.concatenate([[0], np.cumsum(sizes)]))

    def pack(self) -> tuple[bytes, bytes]:
        head = np.stack([self.anchor, *(x.astype(np.int64).view(U64) for x in (self.id, self.start, self.count, np.diff(self.cuts)))])
        return tuple(len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in (head.tobytes(), self.data.tobytes()))

    @staticmethod
    def unpack(head: bytes, data: bytes, kind) -> Runs:
        head, data = (pa.decompress(memoryview(x)[8:], int.from_bytes(x[:8], "little"), "zstd") for x in (head, data))
        rows = np.frombuffer(head, U64).reshape(5, -1)
        id_, start, count, sizes = rows[1:].view(np.int64)
        return Runs(rows[0], id_, start, count, np.frombuffer(data, kind), np.concatenate([[0], np.cumsum(sizes)]))


@dataclass(frozen=True)
class Method:
    """How windows are cut and compared.

    ``units(data, bounds)`` gives the hashed units of a chunk of texts and each
    row's offset among them.  ``payload(data, values, start, count)`` gives what
    travels with runs, as one array and its sizes.  ``near`` and ``far`` mark the
    windows of a set of runs that also start in a row with a smaller id: ``near``
    inside one batch, where it may leave some to ``far``, which must find all.
    """

    window: int
    gram: int
    units: Callable
    payload: Callable
    near: Callable[[Runs], np.ndarray]
    far: Callable[[Runs], np.ndarray]
    kind: type
    sketch_cells: int = 1 << 27


def _window_runs(values: np.ndarray, rows: np.ndarray, how: Method):
    """(representative, first window, number of windows, row) of each run in a chunk."""
    windows = np.maximum(np.diff(rows) - how.window + 1, 0)
    if not windows.any():
        none = np.zeros(0, np.int64)
        return none.view(U64), none, none, none
    up, down = _BASES[0].upto(len(values) + 1)
    sums = np.empty(len(values) + 1, U64)
    sums[0] = 0
    np.cumsum(values * up[:-1], out=sums[1:])
    grams = mix((sums[how.gram:] - sums[:-how.gram]) * down[:len(values) - how.gram + 1])
    low = sliding_min(grams, how.window - how.gram + 1)
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    valid = np.zeros(len(low) + 1, np.int8)
    first, stop = rows[:-1][windows > 0], (rows[:-1] + windows)[windows > 0]
    valid[first] += 1
    valid[stop] -= 1
    valid = np.cumsum(valid[:-1], dtype=np.int8) > 0
    new[first] = True
    new[stop[stop < len(low)]] = True
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(low))
    start, count = start[valid[start]], count[valid[start]]
    return low[start], start, count, np.searchsorted(rows, start, side="right") - 1


def _cells(anchors: np.ndarray, cells: int):
    for seed in _ROW_SEEDS:
        yield (mix(anchors ^ seed) & U64(cells - 1)).astype(np.int64)


def _sketch_rows(anchors: list[np.ndarray], cells: int):
    """One partition's sketch: the used places of each segment, twice where the count is above one."""
    anchors, segments, places = np.concatenate(anchors), [], []
    for row, cell in enumerate(_cells(anchors, cells)):
        cell.sort()
        again = np.ones(len(cell), bool)
        again[2:] = cell[2:] != cell[:-2]  # a third and later one would not change the estimate
        cell = cell[again]
        segment = cell // SEGMENT
        cuts = np.flatnonzero(np.diff(segment, prepend=-1, append=-1)).tolist()
        offsets = (cell % SEGMENT).astype(np.uint16)
        segments += (segment[cuts[:-1]] + row * (cells // SEGMENT)).tolist()
        places += [offsets[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(places, pa.binary())], ["segment", "places"])


def _repeated_cells(docs: DataFrame, how: Method) -> np.ndarray:
    """Bitmap of the cells whose merged count is at least two, for each sketch row."""
    def partition_sketches(batches):
        held, size = [], 0
        for batch in batches:
            for *_, data, bounds in chunks(batch.column(1)):
                held.append(_window_runs(*how.units(data, bounds), how)[0])
                size += len(held[-1])
                if size > FLUSH:
                    yield _sketch_rows(held, how.sketch_cells)
                    held, size = [], 0
        if size:
            yield _sketch_rows(held, how.sketch_cells)

    def merged(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, places in zip(*(c.to_pylist() for c in batch.columns)):
                more = np.bincount(np.frombuffer(places, np.uint16), minlength=SEGMENT)
                counts[segment] = np.minimum(counts.get(segment, 0) + more, 2).astype(np.uint8)
        for segment, count in counts.items():
            if (count > 1).any():
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(count > 1).tobytes()])], ["segment", "places"])

    shape = "segment int, places binary"
    bits = np.zeros(SKETCH_ROWS * how.sketch_cells // 8, np.uint8)
    # At most SKETCH_ROWS * sketch_cells bits come back, whatever the corpus.
    for segment, places in docs.mapInArrow(partition_sketches, shape).repartition("segment").mapInArrow(merged, shape).collect():
        bits[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(places, np.uint8)
    return bits


def _estimated_repeated(anchors: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    out = np.ones(len(anchors), bool)
    for row, cell in enumerate(_cells(anchors, cells)):
        cell = cell + row * cells
        out &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return out


_FOUND = "bucket int, runs binary, payload binary, id long, start int, stop int"


_NAMES, _TYPES = _FOUND.replace(",", "").split()[::2], (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32())


def _open_rows(bucket: list, runs: list, payload: list) -> pa.RecordBatch:
    """Packed runs that still have to meet those of other batches."""
    columns = [*map(pa.array, (bucket, runs, payload), _TYPES), *(pa.nulls(len(bucket), t) for t in _TYPES[3:])]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _settled_rows(found: tuple, buckets: int) -> pa.RecordBatch:
    """Ranges to remove; they share the way of the packed runs, dealt evenly over the buckets."""
    none = [pa.nulls(len(found[0]), pa.binary())] * 2
    return pa.RecordBatch.from_arrays([pa.array(found[0] % buckets, pa.int32()), *none, *map(pa.array, found, _TYPES[3:])], _NAMES)


def _removed(runs: Runs, marked: np.ndarray, window: int):
    """(id, start, stop) of the units covered by marked windows, run by run."""
    run = np.repeat(np.arange(len(runs.id)), runs.count)[marked]
    at = ranges(runs.start, runs.count)[marked]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])
    last = np.append(new[1:], True)[:len(at)]
    return runs.id[run[new]], at[new], at[last] + window


def repeated_ranges(docs: DataFrame, how: Method) -> DataFrame:
    """(id, ranges): the units of each document that windows also found in a smaller id cover.

    ``docs`` has the columns id and text.  Windows that are settled inside a
    batch are not shuffled, so a passage that many rows share reaches its
    bucket at most once for each batch.
    """
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(_repeated_cells(docs, how))
    buckets = 16 * shuffle_partitions(spark)
    edges = np.array([(b << 64) // buckets for b in range(buckets)], U64)

    def candidates(batches):
        for batch in (b.slice(first, last - first) for b in batches for first, last, *_ in chunks(b.column(1), 4 << 20)):
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for first, _, data, bounds in chunks(batch.column(1)):
                values, rows = how.units(data, bounds)
                anchor, start, count, row = _window_runs(values, rows, how)
                on = _estimated_repeated(anchor, sketch.value, how.sketch_cells)
                anchor, start, count, row = anchor[on], start[on], count[on], row[on]
                payload, sizes = how.payload(data, values, start, count)
                parts.append(Runs(anchor, ids[first + row], start - rows[row], count, payload, np.concatenate([[0], np.cumsum(sizes)])))
            runs = Runs.join(parts) if parts else None
            if runs is None or not len(runs.id):
                continue
            marked = how.near(runs)
            done = np.add.reduceat(~marked, np.cumsum(runs.count) - runs.count) == 0
            yield _settled_rows(_removed(runs, marked, how.window), buckets)
            order = np.flatnonzero(~done)
            runs = runs.take(order[np.argsort(runs.anchor[order], kind="stable")])
            cuts = [*np.searchsorted(runs.anchor, edges).tolist(), len(runs.id)]
            used = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            packed = [runs.take(np.arange(cuts[b], cuts[b + 1])).pack() for b in used]
            yield _open_rows(used, [p[0] for p in packed], [p[1] for p in packed])

    def settled(batches):
        def settle(held):
            runs = Runs.join([Runs.unpack(*h, how.kind) for h in held])
            return _settled_rows(_removed(runs, how.far(runs), how.window), buckets)

        current, held = None, []
        for batch in batches:
            is_open = pc.is_valid(batch.column(1))
            yield batch.filter(pc.invert(is_open))
            for bucket, *packed in zip(*(batch.filter(is_open).column(k).to_pylist() for k in range(3))):
                if bucket != current and held:
                    yield settle(held)
                if bucket != current:
                    current, held = bucket, []
                held.append(packed)
        if held:
            yield settle(held)

    return (docs.mapInArrow(candidates, _FOUND).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(settled, _FOUND).select("id", "start", "stop")
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges")))


def covered(ranges_column: pa.Array, rows: np.ndarray, total: int) -> np.ndarray:
    """Mask of the units inside each row's ranges; rows[r] is the first unit of row r."""
    row = np.repeat(np.arange(len(ranges_column)), np.asarray(ranges_column.value_lengths().fill_null(0)))
    pairs = ranges_column.flatten()
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, rows[row] + pairs.field("start").to_numpy(zero_copy_only=False), 1)
    np.add.at(change, rows[row] + pairs.field("stop").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(change[:-1]) > 0
