"""Laws of the loads after any sequence of runs, on random deliveries (made up here).

1. silver keys are unique and every hash is present;
2. in gold, ``is_current`` holds exactly when ``end_date`` is NULL for every
   key the feed touched, with one current row equal to silver;
3. a key's intervals have no gap or overlap, and ids are unique;
4. replaying the feed up to version v gives silver as folded over runs 1..v;
5. the incremental loads end with the same tables however the deliveries
   were grouped into runs of the load.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.operators import scd2, upsert
from tierflow.spec import CUSTOMER

from .test_csv_and_streaming import FULL, REORDERED, publish_delivery, rec, write_csv

T0 = dt.datetime(2025, 1, 1)
SCHEMA = ("c_custkey bigint, c_name string, c_address string, c_nationkey int, "
          "c_phone string, c_acctbal double, c_mktsegment string, c_comment string, "
          "c_email string, source_filename string, date_added timestamp, delivery_id bigint")

record = st.tuples(st.integers(0, 4),                       # key, few so they repeat
                   st.sampled_from(["A", "B", None]),       # segment
                   st.sampled_from([None, 1.0, 2.0]),       # balance
                   st.integers(1, 2))                       # file within the delivery
deliveries = st.lists(st.lists(record, max_size=8), min_size=1, max_size=4)


def _bronze(spark, runs):
    rows = []
    for d, recs in enumerate(runs, start=1):
        for k, seg, bal, f in recs:
            rows.append((k, "n", None, 1, None, bal, seg, None, None, f"d{d}_f{f}.csv",
                         T0 + dt.timedelta(days=d), d))
    run_df = spark.createDataFrame(
        [(d, T0 + dt.timedelta(days=d), d) for d in range(1, len(runs) + 1)],
        "delivery_id bigint, delivered_at timestamp, _commit_version bigint")
    return spark.createDataFrame(rows, SCHEMA), run_df


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(runs=deliveries)
def test_laws_hold_after_any_runs(spark, runs):
    bronze, run_df = _bronze(spark, runs)
    winners = upsert.run_winners(bronze, run_df).checkpoint()
    silver, feed = upsert.fold_runs(None, winners)
    silver, feed = silver.checkpoint(), feed.checkpoint()
    s_rows = silver.collect()
    keys = [r.c_custkey for r in s_rows]
    assert len(keys) == len(set(keys))
    assert all(r.hash_value for r in s_rows)

    hist = spark.createDataFrame(
        [(100 + k, k, "n", None, 1, None, 1.0, "A", None, None, "old.csv",
          T0 - dt.timedelta(days=30), None, True) for k in (0, 1)], CUSTOMER.schema("gold"))
    gold = scd2.apply_changes(hist, feed).collect()
    ids = [r.dim_customer_id for r in gold]
    assert len(ids) == len(set(ids))
    by_key: dict = {}
    for r in gold:
        by_key.setdefault(r.c_custkey, []).append(r)
    silver_by_key = {r.c_custkey: r for r in s_rows}
    for k, rows in by_key.items():
        rows.sort(key=lambda r: (r.start_date, r.dim_customer_id))
        for a, b in zip(rows, rows[1:]):
            assert a.end_date == b.start_date
        assert all(r.is_current == (r.end_date is None) for r in rows)
        current = [r for r in rows if r.is_current]
        assert len(current) == 1
        if k in silver_by_key:
            assert all(getattr(current[0], c) == getattr(silver_by_key[k], c)
                       for c in CUSTOMER.attributes)

    for v in range(1, len(runs) + 1):
        upto = upsert.fold_runs(None, winners.filter(F.col("_commit_version") <= v))[0]
        replay = upsert.state_as_of(feed, version=v)
        cols = CUSTOMER.silver_columns()
        assert sorted(map(tuple, upto.select(*cols).collect()), key=str) == \
            sorted(map(tuple, replay.select(*cols).collect()), key=str)


# ---------------------------------------------------------------- scheduling
delivery_files = st.lists(
    st.tuples(st.sampled_from(["full", "reordered"]),
              st.lists(st.tuples(st.sampled_from(["1", "2", " 3 ", None, "x9"]),
                                 st.sampled_from(["A", "B"])), max_size=4)),
    min_size=1, max_size=2)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(plan=st.lists(delivery_files, min_size=1, max_size=4),
       groups=st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_loads_do_not_depend_on_scheduling(spark, tmp_path_factory, plan, groups):
    from tierflow.sources import landing
    from tierflow.streaming import layers as L
    root = str(tmp_path_factory.mktemp("schedule"))
    land = os.path.join(root, "landing")
    os.makedirs(land)
    layout = L.Layout(root)
    hist = spark.createDataFrame([], CUSTOMER.schema("gold"))
    L.seed_gold(spark, layout, hist)
    stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    pending, g = 0, 0
    for d, files in enumerate(plan, start=1):
        entries = []
        for i, (kind, recs) in enumerate(files):
            header = FULL if kind == "full" else REORDERED
            name = f"d{d}_{i}.csv"
            write_csv(land, name, header, [rec(k, seg=s) for k, s in recs])
            entries.append((name, header))
        publish_delivery(root, d, stamp + dt.timedelta(days=d), entries)
        pending += 1
        if pending >= groups[g % len(groups)] or d == len(plan):
            L.run_all(spark, layout)
            pending, g = 0, g + 1
    manifest = L.read_manifest(spark, layout)
    bronze = L.read_bronze(spark, layout).join(
        manifest.select(F.col("file_name").alias("source_filename"), "delivery_id"),
        "source_filename")
    silver, feed = upsert.fold_runs(None, upsert.run_winners(bronze, landing.deliveries(manifest)))
    gold = scd2.apply_changes(hist, feed)
    for got, want in ((L.read_silver(spark, layout), silver), (L.read_feed(spark, layout), feed),
                      (L.read_gold(spark, layout), gold)):
        assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
            sorted(map(tuple, want.collect()), key=str)
