"""Operators on small inputs built here, checked against brute-force Python.

All customer-like rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tierflow.functions.hashing import row_hash, safe_row_hash
from tierflow.operators import scd2, upsert
from tierflow.operators.surrogate import assign_ids
from tierflow.sources import landing
from tierflow.spec import CUSTOMER

T0 = dt.datetime(2025, 1, 1)


def d(n: int) -> dt.datetime:
    """The test epoch plus ``n`` days."""
    return T0 + dt.timedelta(days=n)


RAW_SCHEMA = ", ".join(f"{c} string" for c in CUSTOMER.business) + \
    ", source_filename string, date_added timestamp"


def raw_row(key, name="n", nation="1", bal="1.00", seg="S", email=None,
            file="f1.csv", at=T0):
    return (key, name, "addr", nation, "ph", bal, seg, "cmt", email, file, at)


# ------------------------------------------------------------------ typing
def test_strict_typing_and_rescue(spark):
    rows = [raw_row(" 007 ", bal=" 12.50"), raw_row("CUST-7"), raw_row("9", bal="1,234.50"),
            raw_row("10", nation="ten", bal="oops"), raw_row(None, bal=None),
            raw_row("99999999999999999999"), raw_row("+5", bal="-1e3", nation="99999999999")]
    df = landing.type_records(spark.createDataFrame(rows, RAW_SCHEMA))
    got = [(r.c_custkey, r.c_nationkey, r.c_acctbal, r._rescued_data) for r in df.collect()]
    assert got == [
        (7, 1, 12.5, None),
        (None, 1, 1.0, '{"c_custkey":"CUST-7"}'),
        (9, 1, None, '{"c_acctbal":"1,234.50"}'),
        (10, None, None, '{"c_nationkey":"ten","c_acctbal":"oops"}'),
        (None, 1, None, None),
        (None, 1, 1.0, '{"c_custkey":"99999999999999999999"}'),
        (5, None, -1000.0, '{"c_nationkey":"99999999999"}'),
    ]


# ------------------------------------------------------------------ hashing
def test_legacy_hash_collides_where_safe_hash_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a||b", "c", None),
                                ("a", "b||c", None)], "x string, y string, z string")
    got = df.select(row_hash(["x", "y", "z"]).alias("h"),
                    safe_row_hash(["x", "y", "z"]).alias("s")).collect()
    assert got[0].h == got[1].h and got[0].s != got[1].s
    assert got[2].h == got[3].h and got[2].s != got[3].s
    assert got[0].h == hashlib.sha256(b"a||b").hexdigest()


# ------------------------------------------------------------------ silver fold
def _random_bronze(rng: random.Random, runs: int, keys: int, hot: int = 0):
    rows = []
    for run in range(1, runs + 1):
        n = rng.randint(0, keys * 2)
        for i in range(n):
            k = hot if rng.random() < 0.3 else rng.randint(0, keys)
            # Few distinct values, so contents repeat and revert across runs.
            seg = rng.choice(["A", "B", None])
            bal = rng.choice([None, 1.0, 2.5])
            rows.append((k, f"n{k}", None, 1, None, bal, seg, None, None,
                         f"file_{run}_{rng.randint(1, 3)}.csv",
                         T0 + dt.timedelta(days=run), run))
    schema = ("c_custkey bigint, c_name string, c_address string, c_nationkey int, "
              "c_phone string, c_acctbal double, c_mktsegment string, c_comment string, "
              "c_email string, source_filename string, date_added timestamp, delivery_id bigint")
    return rows, schema


def _runs(spark, n):
    return spark.createDataFrame(
        [(d, T0 + dt.timedelta(days=d), d) for d in range(1, n + 1)],
        "delivery_id bigint, delivered_at timestamp, _commit_version bigint")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_multi_run_fold_equals_run_by_run(spark, seed):
    rng = random.Random(seed)
    rows, schema = _random_bronze(rng, runs=5, keys=6)
    bronze = spark.createDataFrame(rows, schema)
    runs = _runs(spark, 5)
    winners = upsert.run_winners(bronze, runs)
    silver_all, feed_all = upsert.fold_runs(None, winners)
    current, feeds = None, []
    for v in range(1, 6):
        w = winners.filter(F.col("_commit_version") == v)
        current, feed = upsert.fold_runs(current, w)
        current = current.checkpoint()
        feeds.append(feed.checkpoint())
    cols = CUSTOMER.silver_columns()
    assert _rows(silver_all, cols) == _rows(current, cols)
    one_by_one = feeds[0]
    for f in feeds[1:]:
        one_by_one = one_by_one.unionByName(f)
    fcols = CUSTOMER.feed_columns()
    assert _rows(feed_all, fcols) == _rows(one_by_one, fcols)
    # Laws: inserts number the silver keys; per key the last image equals silver.
    assert feed_all.filter("_change_type = 'insert'").count() == silver_all.count()
    last = upsert.state_as_of(feed_all)
    assert _rows(last, cols) == _rows(silver_all, cols)


def test_equal_hash_keeps_old_lineage(spark):
    schema = ("c_custkey bigint, c_name string, c_address string, c_nationkey int, "
              "c_phone string, c_acctbal double, c_mktsegment string, c_comment string, "
              "c_email string, source_filename string, date_added timestamp, delivery_id bigint")
    rows = [(1, "a", None, 1, None, 1.0, "X", None, None, "f1.csv", T0, 1),
            (1, "a", None, 1, None, 1.0, "X", None, None, "f2.csv", T0 + dt.timedelta(days=1), 2),
            (1, "b", None, 1, None, 1.0, "X", None, None, "f3.csv", T0 + dt.timedelta(days=2), 3),
            (1, "a", None, 1, None, 1.0, "X", None, None, "f4.csv", T0 + dt.timedelta(days=3), 4)]
    winners = upsert.run_winners(spark.createDataFrame(rows, schema), _runs(spark, 4))
    silver, feed = upsert.fold_runs(None, winners)
    assert [r.source_filename for r in silver.collect()] == ["f4.csv"]
    got = sorted((r._commit_version, r._change_type, r.source_filename) for r in feed.collect())
    assert got == [(1, "insert", "f1.csv"), (3, "update_postimage", "f3.csv"),
                   (3, "update_preimage", "f1.csv"), (4, "update_postimage", "f4.csv"),
                   (4, "update_preimage", "f3.csv")]


# ------------------------------------------------------------------ gold
def _gold_rows(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER.schema("gold"))


def _feed_row(key, seg, version, change="insert"):
    return (key, "n", None, 1, None, 1.0, seg, None, None, f"f{version}.csv",
            T0 + dt.timedelta(days=version), "h", change, version, T0 + dt.timedelta(days=version))


def test_ids_of_rows_held_already_keep_no_second_copy(spark, monkeypatch):
    rows = spark.range(20).withColumn("g", F.col("id") % 3)
    monkeypatch.setattr(type(rows), "persist", lambda *args: pytest.fail("the rows are kept again"))
    got = assign_ids(rows, ["g", "id"], "n", held=True).collect()
    assert [r.n for r in sorted(got, key=lambda r: (r.g, r.id))] == list(range(1, 21))


def test_asked_for_dimension_columns_equal_those_of_the_whole(spark):
    hist = _gold_rows(spark, [
        (10, 1, "n", None, 1, None, 1.0, "A", None, None, "old.csv", T0 - dt.timedelta(days=9), None, True)])
    feed = spark.createDataFrame([_feed_row(1, "A", 1), _feed_row(1, "B", 2, "update_postimage"), _feed_row(2, "C", 1)],
                                 CUSTOMER.schema("change_feed"))
    whole = scd2.apply_changes(hist, feed)
    for columns in (["source_filename"], ["dim_customer_id", "end_date"], ["c_custkey", "c_mktsegment", "is_current"]):
        few = scd2.apply_changes(hist, feed, columns=columns)
        assert few.columns == columns
        assert sorted(map(repr, few.collect())) == sorted(map(repr, whole.select(*columns).collect()))


def test_changes_are_not_shuffled_again_for_the_dimension(spark, capsys):
    hist = _gold_rows(spark, [
        (10, 1, "n", None, 1, None, 1.0, "A", None, None, "old.csv", T0 - dt.timedelta(days=9), None, True)])
    winners = spark.range(5).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in CUSTOMER.schema("silver")],
                                    F.lit(1).cast("bigint").alias("_commit_version"), F.lit(T0).alias("_commit_timestamp"))
    _, feed = upsert.fold_runs(None, winners.repartition(CUSTOMER.key))
    held = []
    assert scd2.apply_changes(hist, feed, cache=held, feed_by_key=True).count() == 6
    held[0].explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Union") < plan.index("Exchange")
    held[0].unpersist()


def test_backlog_gives_same_history_as_one_at_a_time(spark):
    hist = _gold_rows(spark, [
        (10, 1, "n", None, 1, None, 1.0, "A", None, None, "old.csv", T0 - dt.timedelta(days=9),
         None, True),
        # Made-up defect: a closed row still flagged current.
        (11, 2, "n", None, 1, None, 1.0, "A", None, None, "old.csv", T0 - dt.timedelta(days=9),
         T0 - dt.timedelta(days=5), True),
    ])
    feed_rows = [_feed_row(1, "A", 1), _feed_row(1, "B", 2, "update_postimage"),
                 _feed_row(1, "A", 3, "update_postimage"), _feed_row(2, "C", 1),
                 _feed_row(3, "Z", 2), _feed_row(3, "Y", 3, "update_postimage")]
    feed = spark.createDataFrame(feed_rows, CUSTOMER.schema("change_feed"))
    backlog = scd2.apply_changes(hist, feed)
    step = hist
    for v in (1, 2, 3):
        step = scd2.apply_changes(step, feed.filter(F.col("_commit_version") == v)).checkpoint()
    cols = CUSTOMER.gold_columns()
    assert _rows(backlog, cols) == _rows(step, cols)
    got = sorted((r.c_custkey, r.dim_customer_id, r.c_mktsegment, r.is_current, r.end_date)
                 for r in backlog.collect())
    assert got == [
        (1, 10, "A", False, d(2)), (1, 13, "B", False, d(3)), (1, 15, "A", True, None),
        (2, 11, "A", False, T0 - dt.timedelta(days=5)), (2, 12, "C", True, None),
        (3, 14, "Z", False, d(3)), (3, 16, "Y", True, None),
    ]


# ------------------------------------------------------------------ ids
def test_assign_ids_is_dense_and_ordered_with_a_hot_value(spark):
    rng = random.Random(7)
    rows = [(rng.choice([5, 5, 5, 6, 7]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int")
    got = assign_ids(df, ["g", "k"], "id", start_after=100, partitions=5)
    expected = {(g, k): 101 + i for i, (g, k) in enumerate(sorted(rows))}
    assert {(r.g, r.k): r.id for r in got.collect()} == expected


# ------------------------------------------------------------------ segmented scans
def _brute_versions(rows):
    by_user = {}
    for u, ts, eid, et in sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[3] is not None,
                                                          r[3] or "")):
        by_user.setdefault(u, []).append((ts, et))
    out = []
    for u, seq in by_user.items():
        starts = [i for i, (_, et) in enumerate(seq) if i == 0 or et != seq[i - 1][1]]
        for n, i in enumerate(starts):
            end = seq[starts[n + 1]][0] if n + 1 < len(starts) else None
            out.append((u, n + 1, seq[i][1], seq[i][0], end, end is None))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(5)
    big = spark.createDataFrame(
        [(1 if rng.random() < 0.7 else rng.randint(2, 30), i, rng.choice(["x", "y", None]))
         for i in range(600)] + [(1, 9999, "x")] * 5,   # repeated rows stay repeated
        "k int, v int, t string")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (99, "d"), (1, "a")],
                                  "k int, s string")
    from tierflow.operators.skew import salted_join
    got = salted_join(small, big, "k", salts=4, partitions=4)
    want = small.join(big, "k")
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


def test_records_are_shuffled_once_on_their_way_to_the_feed(spark, capsys):
    bronze = spark.range(20).selectExpr(
        "id % 4 + 1 AS delivery_id", *(f"CAST(id AS {t}) AS {c}" for c, t in CUSTOMER.columns),
        "CONCAT('f', id) AS source_filename", "TIMESTAMP'2025-01-01' AS date_added")
    runs = spark.range(1, 5).selectExpr("id AS delivery_id", "id AS _commit_version", "TIMESTAMP'2025-01-01' AS delivered_at")
    _, feed = upsert.fold_runs(None, upsert.run_winners(bronze, runs))
    feed.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert feed.count() == 20
