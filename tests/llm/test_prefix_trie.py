"""The trie against a plain version, over many small shards, with odd rows."""

import hashlib
import random
from collections import defaultdict

from tierflow.llm.prefix_trie import conversation_paths, prefix_trie


def plain_trie(paths):
    """Node figures from {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(paths):
        turns = tuple(paths[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children.get(n, 0), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n in members)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_trie_equals_plain_version(spark):
    """Made-up chat turns: a third of the conversations are equal, others share beginnings of any length."""
    rng, paths = random.Random(1), {}
    for c in range(600):
        paths[c] = [("user", "hi"), ("assistant", "hello 🙂")] if c % 3 == 0 else \
            [(rng.choice(["user", "tool"]), rng.choice(["a", "b", "long text"])) for _ in range(rng.randrange(1, 9))]
    paths[1000] = [("user", str(k)) for k in range(300)]
    paths[1001] = paths[1000][:250]
    rows = [(c, k, role, text, "x") for c, turns in paths.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    want = plain_trie(paths)
    assert rows_of(prefix_trie(conversation_paths(turns))) == want
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert rows_of(prefix_trie(conversation_paths(turns))) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_turns(spark):
    """Made-up turns: nulls count as empty, a null turn number comes first, repeated rows are repeated turns."""
    rows = [(1, None, None, "b"), (1, 0, "u", None), (2, 5, "", "b"), (2, 6, "u", ""), (2, 6, "u", ""), (None, 1, "u", "lost"), (3, 1, "x", "yz"), (4, 1, "xy", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = {1: [("", "b"), ("u", "")], 2: [("", "b"), ("u", ""), ("u", "")], 3: [("x", "yz")], 4: [("xy", "z")]}
    assert rows_of(prefix_trie(conversation_paths(turns))) == plain_trie(paths)
    assert prefix_trie(conversation_paths(turns.where("false"))).count() == 0
    bare = conversation_paths(turns).selectExpr("id", "slice(turns, 1, 0) turns")
    assert rows_of(prefix_trie(bare)) == plain_trie({k: [] for k in paths})
