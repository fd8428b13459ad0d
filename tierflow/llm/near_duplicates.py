"""Near-duplicate groups by MinHash with tensored banding.

Each table key combines one member of a first small collection of hashes with
one of a second, so ``TABLES_PER_SIDE ** 2`` tables need only twice
``TABLES_PER_SIDE`` groups of minimum hashes.  Within a table, documents that
share a key are first compared with one leader.  Where a comparison fails, all
documents around it are then compared with each other by sketches of one bit
for each of ``SKETCH_BITS`` minimum hashes, so similar documents also meet when
none of them leads.  Every link is confirmed on the full sets of word shingles.

A document's set holds the hashes of its distinct shingles (A-Z in lower
case); with fewer words than a shingle, the whole text is one.  Null, empty
and blank texts have an empty set and link with nothing.  Equal sets always
link.  Ids must be integers; rows with the same id and text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import U64, chunks, column_bytes, mix, ranges, span_hashes, word_hashes, word_spans
from tierflow.llm.components import connected_components
from tierflow.llm.decontamination import LOWER
from tierflow.session import materialize, shuffle_partitions, table

TABLES_PER_SIDE = 10
HASHES_PER_KEY = 2  # minimum hashes in each half of a table's key
_SEEDS = mix(np.arange(1, 2 * TABLES_PER_SIDE * HASHES_PER_KEY + 1, dtype=U64))
SKETCH_BITS = 1024
_SKETCH_SEEDS = mix(np.arange(1001, 1001 + SKETCH_BITS, dtype=U64))
SHARE = 8192  # sketches that a task compares with as many others


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, row after row, and the offsets of the rows' sets."""
    low = LOWER[data]
    starts, ends, rows = word_spans(low, bounds)
    words, counts = word_hashes(low, starts, ends), np.diff(rows)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), shingles)
    first = ranges(rows[:-1], shingles)
    hashes = span_hashes(words, first, first + np.minimum(size, counts)[row])
    order = np.lexsort((hashes, row))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _per_row(op, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``op`` over each non-empty row's values."""
    filled = np.diff(offsets) > 0
    return op.reduceat(values, offsets[:-1][filled]) if filled.any() else values[:0]


def _fingerprints(batches, size: int):
    for batch in batches:
        for first, last, data, bounds in chunks(batch.column(1)):
            hashes, offsets = shingle_sets(data, bounds, size)
            prints = np.zeros((2, last - first), U64)
            filled = np.diff(offsets) > 0
            for k in (0, 1):
                prints[k, filled] = _per_row(np.add, mix(hashes ^ _SEEDS[k]), offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(np.diff(offsets)),
                 pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64))],
                ["id", "n_shingles", "print1", "print2"])


def half_keys(hashes: np.ndarray, offsets: np.ndarray, side: int) -> np.ndarray:
    """The ``TABLES_PER_SIDE`` half keys of one side for each non-empty set."""
    keys = []
    for t in range(TABLES_PER_SIDE):
        key = None
        for k in range(HASHES_PER_KEY):
            seed = _SEEDS[(side * TABLES_PER_SIDE + t) * HASHES_PER_KEY + k]
            low = _per_row(np.minimum, (hashes ^ seed) * (seed | U64(1)), offsets)
            key = low if key is None else mix(key + low * U64(3))
        keys.append(key)
    return np.stack(keys, 1)


def table_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Keys of all tables for each non-empty set; the last four bits tell who elects the leader."""
    halves = [half_keys(hashes, offsets, side) for side in range(2)]
    pairs = mix(halves[0][:, :, None] * U64(0x9E3779B97F4A7C15) + halves[1][:, None, :]
                + np.arange(TABLES_PER_SIDE ** 2, dtype=U64).reshape(1, TABLES_PER_SIDE, TABLES_PER_SIDE))
    elector = np.arange(TABLES_PER_SIDE, dtype=U64).reshape(1, TABLES_PER_SIDE, 1)
    return ((pairs & ~U64(15)) | elector).reshape(len(pairs), TABLES_PER_SIDE ** 2)


def _elect(keys: np.ndarray, ids: np.ndarray):
    """Leaders (key, id) of all keys, and distinct (leader, member, whether by the first elector)."""
    elector = keys & U64(15)
    rank = np.where(elector == 0, ids.view(U64), mix(ids.view(U64) ^ _SEEDS[elector.astype(np.int64)]))
    order = np.lexsort((rank, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    leader = ids[new][np.cumsum(new) - 1]
    apart = leader != ids
    pairs = np.stack([leader[apart], ids[apart], (keys[apart] & U64(15) == 0).astype(np.int64)], 1)
    return keys[new], ids[new], np.unique(pairs, axis=0)


_CANDIDATES = "bucket int, entries binary, a long, b long, early long"


def _pair_rows(pairs: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Candidate pairs; they share the way of the packed entries, dealt evenly over the buckets."""
    columns = [pa.array(pairs[:, 1] % buckets, pa.int32()), pa.nulls(len(pairs), pa.binary()), *(pa.array(pairs[:, k]) for k in range(3))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "entries", "a", "b", "early"])


def _map_tables(batches, size: int, buckets: int):
    """Local leaders of every key, packed by bucket of keys, and the pairs that they already settle."""
    for batch in batches:
        keys, ids = [], []
        for first, last, data, bounds in chunks(batch.column(1)):
            hashes, offsets = shingle_sets(data, bounds, size)
            filled = np.diff(offsets) > 0
            if filled.any():
                ids.append(batch.column(0).slice(first, last - first).to_numpy()[filled])
                keys.append(table_keys(hashes, offsets))
        if keys:
            keys, ids = np.concatenate(keys), np.concatenate(ids)
            keys, ids, pairs = _elect(keys.ravel(), np.repeat(ids, keys.shape[1]))
            cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], U64)).tolist() + [len(keys)]
            used = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            entries = [np.concatenate([keys[cuts[b]:cuts[b + 1]], ids[cuts[b]:cuts[b + 1]].view(U64)]).tobytes() for b in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(entries, pa.binary()), *[pa.nulls(len(used), pa.int64())] * 3],
                                             ["bucket", "entries", "a", "b", "early"])
            yield _pair_rows(pairs, buckets)


def _meet(batches, buckets: int):
    """Join the entries of each bucket; rows come sorted by bucket, so one bucket is held at a time."""
    def elect(held):
        both = np.concatenate([np.frombuffer(e, U64).reshape(2, -1) for e in held], 1)
        return _pair_rows(_elect(both[0], both[1].view(np.int64))[2], buckets)

    current, held = None, []
    for batch in batches:
        is_open = pc.is_valid(batch.column(1))
        yield batch.filter(pc.invert(is_open))
        batch = batch.filter(is_open)
        for bucket, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if bucket != current and len(held) > 1:
                yield elect(held)
            if bucket != current:
                current, held = bucket, []
            held.append(entries)
    if len(held) > 1:
        yield elect(held)


def _sketches(batches, size: int):
    """The sketch of each document (id, component, text), once for each half key of the first side."""
    for batch in batches:
        for first, last, data, bounds in chunks(batch.column(2), 1 << 18):
            hashes, offsets = shingle_sets(data, bounds, size)
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                continue
            keys = half_keys(hashes, offsets, 0) + np.arange(TABLES_PER_SIDE, dtype=U64)
            bits = np.empty((len(filled), SKETCH_BITS), np.uint8)
            for k, seed in enumerate(_SKETCH_SEEDS):
                bits[:, k] = mix(_per_row(np.minimum, (hashes ^ seed) * (seed | U64(1)), offsets)) & U64(1)
            sketches = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
            part = batch.slice(first, last - first).take(pa.array(filled))
            for k in range(TABLES_PER_SIDE):
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, k].view(np.int64)), part.column(0), part.column(1), sketches],
                                                 ["key", "id", "component", "sketch"])


class _Parts:
    """Which documents of one task are linked so far."""

    def __init__(self, components: np.ndarray):
        self.above = {c: c for c in components.tolist()}

    def top(self, name: int) -> int:
        while self.above[name] != name:
            self.above[name] = name = self.above[self.above[name]]
        return name

    def join(self, one: int, two: int) -> bool:
        one, two = self.top(one), self.top(two)
        self.above[max(one, two)] = min(one, two)
        return one != two


def _linked(batches, size: int, percent: int):
    """Links that join different components, at most one for each component that a group of documents touches.

    Rows (key, low, high, own, id, component, sketch, text) come sorted by the
    first three; documents of share ``low`` meet those of share ``high``.  Pairs
    whose sketches agree as those of similar sets do are confirmed on the full
    sets.  The bound is five standard deviations below the agreement expected at
    ``percent``.
    """
    same = (1 + percent / 100) / 2
    least = 2 * (SKETCH_BITS * same - 5 * (SKETCH_BITS * same * (1 - same)) ** 0.5) - SKETCH_BITS

    def signs(sketches):
        return np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1

    def whole_set(text):
        return shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]), size)[0]

    def similar(one, others):
        """Which of the other sets are similar enough to one."""
        sizes = np.array([len(o) for o in others])
        values = np.concatenate(others)
        found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
        return 100 * common >= percent * (len(one) + sizes - common)

    def compare(rows, sketches, texts):
        one, two = np.flatnonzero(rows[:, 3] == rows[0, 1]), np.flatnonzero(rows[:, 3] == rows[0, 2])
        others, parts, links, sets = signs(sketches[two]).T, _Parts(rows[:, 5]), [], {}
        for at in range(0, len(one), 512):
            some = one[at:at + 512]
            near = (signs(sketches[some]) @ others >= least) & (rows[some, 5][:, None] != rows[two, 5])
            for i, row in zip(some[near.any(1)], near[near.any(1)]):
                own = parts.top(int(rows[i, 5]))
                left = [j for j in two[row].tolist() if parts.top(int(rows[j, 5])) != own]
                for k in [int(i), *left] if left else []:
                    if k not in sets:
                        sets[k] = whole_set(texts[k])
                for at_once in range(0, len(left), 256):
                    tried = left[at_once:at_once + 256]
                    for j, ok in zip(tried, similar(sets[int(i)], [sets[j] for j in tried])):
                        if ok and parts.join(int(rows[i, 5]), int(rows[j, 5])):
                            links.append((min(rows[i, 4], rows[j, 4]), max(rows[i, 4], rows[j, 4])))
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def groups(rows, sketches, texts, cuts):
        for start, stop in zip(cuts, cuts[1:]):
            if stop - start > 1 and (rows[start:stop, 5] != rows[start, 5]).any():
                yield from compare(rows[start:stop], sketches[start:stop], texts[start:stop])

    rows, sketches, texts = np.zeros((0, 6), np.int64), np.zeros((0, SKETCH_BITS // 8), np.uint8), []
    for batch in batches:
        if not len(batch):
            continue
        rows = np.concatenate([rows, np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(6)], 1)])
        sketches = np.concatenate([sketches, column_bytes(batch.column(6))[0].reshape(-1, SKETCH_BITS // 8)])
        texts += batch.column(7).to_pylist()
        cuts = [0, *(np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1).tolist()]
        yield from groups(rows, sketches, texts, cuts)
        rows, sketches, texts = rows[cuts[-1]:], sketches[cuts[-1]:], texts[cuts[-1]:]
    yield from groups(rows, sketches, texts, [0, len(rows)])


def _unled_links(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join components of ``docs`` (id, component, text) within the groups of a half key.

    Keys with many documents are dealt over tasks, share against share.
    """
    entries = materialize(docs.select("id", "component", "text")
                          .mapInArrow(lambda it: _sketches(it, size), "key long, id long, component long, sketch binary"))
    used = (entries.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high").select("key", F.ceil(F.col("n") / SHARE).cast("int").alias("shares")))
    # Texts travel rather than sets: those of similar documents lie together and compress well.
    texts = docs.select("id", F.col("text").cast("binary").alias("text"))
    return (entries.join(used, "key").withColumn("own", F.pmod(F.xxhash64("id"), "shares").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).join(texts, "id")
            .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "component", "sketch", "text")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(lambda it: _linked(it, size, percent), "a long, b long"))


def _confirm(batches, size: int, percent: int):
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        for first, last, *_ in chunks(batch.column(2)):
            part = batch.slice(first, last - first)
            sets = [shingle_sets(*next((d, b) for *_, d, b in chunks(part.column(k), 1 << 62)), size) for k in (2, 3)]
            counts = [np.diff(offsets) for _, offsets in sets]
            row = np.concatenate([np.repeat(np.arange(len(part)), c) for c in counts])
            hashes = np.concatenate([h for h, _ in sets])
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            common = np.bincount(row[1:][(row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(part))
            similar = 100 * common >= percent * (counts[0] + counts[1] - common)
            yield part.select([0, 1]).filter(pa.array(similar))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for each document.

    Documents link when ``100 * |A and B| >= percent * |A or B|`` for their
    sets of ``shingle``-word shingles; a component is named by its smallest id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("text"))
    buckets = 8 * shuffle_partitions(spark)
    sets = materialize(texts.mapInArrow(lambda it: _fingerprints(it, shingle), "id long, n_shingles long, print1 long, print2 long"))
    classes = (sets.where("n_shingles > 0").groupBy("print1", "print2", "n_shingles")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    same = materialize(sets.join(classes.where("copies > 1"), ["print1", "print2", "n_shingles"])
                       .select("id", "first").distinct())

    pairs = (texts.mapInArrow(lambda it: _map_tables(it, shingle, buckets), _CANDIDATES)
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda it: _meet(it, buckets), _CANDIDATES).select("a", "b", "early"))
    # Copies are represented by the first document with the same set, which has the same size.
    known = materialize(sets.where("n_shingles > 0").select("id", F.col("n_shingles").alias("size")).distinct()
                        .join(same, "id", "left").select("id", F.coalesce("first", "id").alias("first"), "size"))
    pairs = (pairs.join(known.toDF("a", "first_a", "size_a"), "a").join(known.toDF("b", "first_b", "size_b"), "b").where("first_a != first_b")
             .groupBy(F.least("first_a", "first_b").alias("a"), F.greatest("first_a", "first_b").alias("b"))
             .agg(F.max("early").alias("early"), F.max(F.expr(f"100 * size_a >= {percent} * size_b and 100 * size_b >= {percent} * size_a")).alias("near")))
    pairs = materialize(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = materialize(texts.join(needed, "id"))

    def confirmed(candidates):
        return materialize(candidates.select("a", "b")
                           .join(held.toDF("b", "text_b"), "b").join(held.toDF("a", "text_a"), "a")
                           .select("a", "b", "text_a", "text_b")
                           .mapInArrow(lambda it: _confirm(it, shingle, percent), "a long, b long"))

    def apart(candidates, joined):
        for end in ("a", "b"):
            candidates = (candidates.join(joined.toDF(end, f"in_{end}"), end, "left")
                          .withColumn(f"in_{end}", F.coalesce(f"in_{end}", end)))
        return candidates.where("in_a != in_b")

    links = confirmed(pairs.where("near and early = 1"))
    links = links.union(confirmed(apart(pairs.where("near and early = 0"), connected_components(links))))
    joined = connected_components(links.union(same.where("id != first").toDF("a", "b")))

    # A group of one key that is not one component yet has a failed pair on the way between any two of its parts.
    unsettled = apart(pairs, joined).select(F.explode(F.array("in_a", "in_b")).alias("component")).distinct()
    around = held.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")).join(unsettled, "component")
    more = materialize(_unled_links(around, shingle, percent))
    if not more.isEmpty():
        joined = connected_components(more.union(joined.toDF("a", "b")))
    return (sets.select("id", "n_shingles").join(joined, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its set of two-word shingles, its group, and whether it stands for the group."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))
