"""The prefix trie of a conversation collection, built shard by shard.

A conversation's path is the sequence of its turns (role and text).  Every
distinct beginning of a path is a node; conversations that begin with it are its
members.  Paths are range-partitioned and sorted, so a node's members lie next
to each other.  The paths around the partition bounds (the splitters) are
broadcast: beginnings shared across a bound form the skeleton.  A shard finishes
all its other nodes alone; the shards' parts of skeleton nodes are added up.
This works since every figure of a node is a sum or a minimum over its rows.

Paths hold 16-byte digests instead of texts.  Splitters take at most twice the
longest path for each partition.  A null role or text counts as empty; turns are
ordered by number (null first), then role and digest; repeated rows are repeated
turns.  Rows without a conversation id are left out.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.batches import column_bytes, ranges
from tierflow.session import materialize

KEY = 16
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# Parts of skeleton nodes also carry the node's key, the number of the shard and the ids that end there.
_PART = NODE + ", node binary, parent binary, shard int, ends binary"
_NAMES = [f.split()[0] for f in _PART.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, turns): each conversation's turns in order, as (key, n_chars) of role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY))
    turns = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.struct("turn", role.alias("role"), key.alias("key"), F.char_length(text).alias("n_chars")).alias("t"))
    return turns.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "id", F.transform("t", lambda t: F.struct(t["key"].alias("key"), t["n_chars"].alias("n_chars"))).alias("turns"))


def _shared(one: bytes | None, two: bytes | None) -> int:
    """Number of turns that two paths have in common; -1 where one is missing."""
    if one is None or two is None:
        return -1
    size = min(len(one), len(two)) // KEY
    a, b = (np.frombuffer(p, np.uint8, size * KEY).reshape(size, KEY) for p in (one, two))
    differs = (a != b).any(1)
    return int(differs.argmax()) if differs.any() else size


def _ends(batches):
    """First and last path of a partition."""
    from pyspark import TaskContext

    first = last = None
    for batch in batches:
        if len(batch):
            first = batch.column(0)[0].as_py() if first is None else first
            last = batch.column(0)[len(batch) - 1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [first], "last": [last]})


def _node_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the nodes on a path from the root down to ``depth``."""
    digest, keys = hashlib.sha256(), [hashlib.sha256().digest()]
    for k in range(depth):
        digest.update(path[k * KEY:(k + 1) * KEY])
        keys.append(digest.copy().digest())
    return keys


def _shard_nodes(batches, splitters: dict[int, tuple[bytes | None, bytes | None]]):
    """All nodes of one sorted partition of (path, n_chars, id)."""
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId()
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    ids = rows.column(2).to_numpy()
    data, bounds = column_bytes(rows.column(0).chunk(0))
    turns = np.ascontiguousarray(data).view(np.uint64).reshape(-1, 2)
    lengths = rows.column(1).chunk(0).flatten().to_numpy()
    first, depth = bounds[:-1] // KEY, np.diff(bounds) // KEY

    def path(row):
        return data[bounds[row]:bounds[row + 1]].tobytes()

    before, after = splitters[shard]
    # Turns that each row shares with the one before it (the first row: with the shard before).
    shared = np.zeros(len(ids) + 1, np.int64)
    common = np.minimum(depth[:-1], depth[1:])
    at = ranges(first[1:], common)
    differs = np.flatnonzero((turns[at] != turns[at - np.repeat(first[1:] - first[:-1], common)]).any(1))
    row = np.searchsorted(np.cumsum(common), differs, side="right")
    shared[1:-1] = common
    np.minimum.at(shared, row + 1, differs - (np.cumsum(common) - common)[row])
    shared[0], shared[-1] = _shared(before, path(0)), _shared(path(len(ids) - 1), after)
    within = shared[:-1].copy()
    within[0] = -1

    # One cell for each row and depth, the root included, in order of rows.
    cells = depth + 1
    start = np.cumsum(cells) - cells
    cell_row, cell_depth = np.repeat(np.arange(len(ids)), cells), ranges(np.zeros(len(ids), np.int64), cells)
    chars = np.zeros(len(cell_row), np.int64)
    chars[cell_depth > 0] = lengths
    new = cell_depth > within[cell_row]  # a node's first cell in this shard
    fresh = cell_depth > shared[cell_row]  # and in all shards
    # In order of depth, then rows, a node's cells are consecutive.
    order = np.argsort(cell_depth, kind="stable")
    heads = np.flatnonzero(new[order])
    top = order[heads]
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(new[order]) - 1
    members = np.diff(np.append(heads, len(order)))
    smallest = np.minimum.reduceat(ids[cell_row[order]], heads)
    parent = np.where(cell_depth[top] > 0, node[top - 1], -1)
    last_row = cell_row[top] + members - 1
    until = start[last_row] + cells[last_row]

    def below(values):
        """Sum over the cells of each node's subtree: from its first cell to the end of its last row."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[until] - sums[top]

    children = np.bincount(parent[(parent >= 0) & fresh[top]], minlength=len(top))
    leaf = np.zeros(len(cell_row), np.int64)
    leaf[start + depth] = shared[1:] < depth
    # Later rows also hold the turns above the node, which are the same in all of them.
    passed = np.concatenate([[0], np.cumsum(chars)])
    above = (passed[top] - passed[start[cell_row[top]]]) * (members - 1)
    saved = below(chars) - above - below(np.where(fresh, chars, 0))

    spanning = np.zeros(len(top), bool)
    keys = {}
    for end, upto in ((0, shared[0]), (len(ids) - 1, shared[-1])):
        for d, key in enumerate(_node_keys(path(end), upto) if upto >= 0 else []):
            at = node[start[end] + d]
            spanning[at], keys[int(at)] = True, key

    # Rows that end at a node follow each other, ordered by id.
    ending = node[start + depth]
    cuts = np.flatnonzero(np.append(True, ending[1:] != ending[:-1]))
    ends = {int(ending[a]): ",".join(map(str, ids[a:b].tolist())).encode() for a, b in zip(cuts, np.append(cuts[1:], len(ids)))}
    digests = [_NO_ENDS if k not in ends else hashlib.sha256(ends[k]).hexdigest() for k in range(len(top))]
    branch = (parent >= 0) & spanning[parent]
    keep = [keys.get(k) for k in range(len(top))]
    yield pa.RecordBatch.from_arrays(
        [pa.array(smallest), pa.array(cell_depth[top]), pa.array(smallest[parent], mask=(parent < 0) | branch), pa.array(members), pa.array(children),
         pa.array(below(leaf)), pa.array(saved), pa.array(digests), pa.array(keep, pa.binary()),
         pa.array([keys[int(p)] if b else None for p, b in zip(parent, branch)], pa.binary()),
         pa.array(np.full(len(top), shard, np.int32)), pa.array([ends.get(k) if s else None for k, s in enumerate(spanning)], pa.binary())], _NAMES)


def _reduced(batches):
    """Add up the parts of skeleton nodes, which come sorted by node and shard."""
    held, digest, any_end = None, None, False

    def done():
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
            [*held[:2], None, *held[3:7], digest.hexdigest(), *held[8:10]],
            [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()])], _NAMES[:10])

    for batch in batches:
        for part in zip(*(batch.column(k).to_pylist() for k in range(len(_NAMES)))):
            if held is None or part[8] != held[8]:
                if held is not None:
                    yield done()
                held, digest, any_end = list(part), hashlib.sha256(), False
            else:
                held[0] = min(held[0], part[0])
                for k in range(3, 7):
                    held[k] += part[k]
            if part[11] is not None:
                digest.update(b"," + part[11] if any_end else part[11])
                any_end = True
    if held is not None:
        yield done()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``paths`` (id, turns), as ``conversation_paths`` gives them.

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the parent
    (null for the root), ``n_convs`` the number of members; ``n_leaves`` counts
    childless nodes of the subtree and ``saved_tokens`` the characters that
    storing each of its turns once saves; ``ends_sha256`` is a checksum of the
    members that end at the node.
    """
    rows = paths.select(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "").alias("path"),
                        F.transform("turns", lambda t: t["n_chars"].cast("long")).alias("n_chars"), "id")
    shards = materialize(rows.select(F.unhex("path").alias("path"), "n_chars", "id")
                         .repartitionByRange("path", "id").sortWithinPartitions("path", "id"))
    found = sorted(tuple(r) for r in shards.select("path").mapInArrow(_ends, "shard int, first binary, last binary").collect())
    around = {}
    for k, (shard, _, _) in enumerate(found):
        around[shard] = (bytes(found[k - 1][2]) if k else None, bytes(found[k + 1][1]) if k + 1 < len(found) else None)
    splitters = paths.sparkSession.sparkContext.broadcast(around)
    nodes = materialize(shards.mapInArrow(lambda it: _shard_nodes(it, splitters.value), _PART))
    skeleton = materialize(nodes.where("node is not null").repartition("node").sortWithinPartitions("node", "shard")
                           .mapInArrow(_reduced, NODE + ", node binary, parent binary"))
    every = nodes.where("node is null").select(skeleton.columns).union(skeleton)
    parents = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    return every.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id")) \
        .select([f.split()[0] for f in NODE.split(", ")])
