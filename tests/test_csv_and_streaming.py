"""CSV landing files, chunk export, layer tables and the incremental loads.

Every file and row here is made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tierflow.operators import scd2, upsert
from tierflow.plans import gold_reports
from tierflow.sources import landing
from tierflow.spec import CUSTOMER
from tierflow.streaming import layers as L

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FULL = ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
        "c_mktsegment", "c_comment"]
REORDERED = ["c_acctbal", "c_phone", "c_name", "c_custkey", "c_mktsegment", "c_address",
             "c_nationkey", "c_comment", "c_email"]


def write_csv(folder, name, header, records):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        for r in records:
            w.writerow(["" if r.get(c) is None else r[c] for c in header])


def publish_delivery(root, delivery_id, at, files):
    os.makedirs(os.path.join(root, "manifest"), exist_ok=True)
    t = pa.table({
        "file_name": [f for f, _ in files],
        "delivery_id": pa.array([delivery_id] * len(files), pa.int64()),
        "delivered_at": pa.array([at] * len(files), pa.timestamp("us", tz="UTC")),
        "header": [",".join(h) for _, h in files],
    })
    pq.write_table(t, os.path.join(root, "manifest", f"delivery_{delivery_id:04d}.parquet"))


def rec(key, name="Ann", addr="1 Main St", bal="10.00", seg="BUILDING", email=None):
    return {"c_custkey": key, "c_name": name, "c_address": addr, "c_nationkey": "3",
            "c_phone": "13-555", "c_acctbal": bal, "c_mktsegment": seg, "c_comment": "x",
            "c_email": email}


def test_csv_binds_by_header_and_keeps_quoted_text(spark, tmp_path):
    folder = str(tmp_path)
    tricky = 'a "b", c\nsecond line'
    write_csv(folder, "f1.csv", FULL, [rec("1", addr=tricky), rec(" 2 ", name=" Bo ")])
    write_csv(folder, "f2.csv", REORDERED, [rec("3", bal="oops", email="c@x")])
    write_csv(folder, "f3.csv", FULL, [])
    write_csv(folder, "odd name+1 %20.csv", FULL, [rec("4")])
    manifest = [{"file_name": n, "delivery_id": 1, "delivered_at": T0, "header": ",".join(h)}
                for n, h in (("f1.csv", FULL), ("f2.csv", REORDERED), ("f3.csv", FULL),
                             ("odd name+1 %20.csv", FULL))]
    raw = landing.read_csv_files(spark, folder, manifest)
    rows = {r.c_custkey: r for r in landing.type_records(raw).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[4].source_filename == "odd name+1 %20.csv"
    assert rows[1].c_address == tricky
    assert rows[2].c_name == " Bo "
    assert rows[3].c_acctbal is None and rows[3]._rescued_data == '{"c_acctbal":"oops"}'
    assert rows[3].c_email == "c@x" and rows[1].c_email is None
    assert rows[3].source_filename == "f2.csv"


def test_files_are_read_together_whatever_their_column_order(spark, tmp_path, capsys):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    orders = [FULL[k:] + FULL[:k] for k in range(len(FULL))]
    for k, header in enumerate(orders):
        write_csv(folder, f"f{k}.csv", header, [{"c_custkey": k, **{c: f"{c}{k}" for c in FULL[1:]}}])
    manifest = [{"file_name": f"f{k}.csv", "delivery_id": 1, "delivered_at": T0, "header": ",".join(h)}
                for k, h in enumerate(orders)]
    raw = landing.read_csv_files(spark, folder, manifest)
    raw.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    assert {(r.c_custkey, r.c_name, r.c_phone, r.c_comment) for r in raw.collect()} == {
        (str(k), f"c_name{k}", f"c_phone{k}", f"c_comment{k}") for k in range(len(orders))}
    manifest[1]["header"] = manifest[0]["header"]
    with pytest.raises(ValueError, match="f1.csv has the header"):
        landing.read_csv_files(spark, folder, manifest)


def _deliveries(root):
    land = os.path.join(root, "landing")
    os.makedirs(land, exist_ok=True)
    plan = [
        (1, T0, [("a.csv", FULL, [rec("1"), rec("2"), rec("2", seg="AUTO")]),
                 ("b.csv", FULL, [rec("3"), rec(None), rec("CUST-9")])]),
        (2, T0 + dt.timedelta(days=1), [("c.csv", REORDERED, [rec("1", bal="11.00", email="a@x"),
                                                              rec("3")]),
                                        ("d.csv", FULL, [])]),
        (3, T0 + dt.timedelta(days=2), [("e.csv", FULL, [rec("1", bal="10.00"), rec("4")])]),
    ]
    for did, at, files in plan:
        for name, header, records in files:
            write_csv(land, name, header, records)
        publish_delivery(root, did, at, [(n, h) for n, h, _ in files])
    return plan


def test_incremental_loads_equal_batch_definition(spark, tmp_path):
    root = str(tmp_path / "load")
    plan = _deliveries(root)
    layout = L.Layout(root)
    hist = spark.createDataFrame(
        [(100, 1, "Ann", "1 Main St", 3, "13-555", 9.0, "BUILDING", "x", "old.csv",
          dt.datetime(2024, 1, 1), None, True)],
        "dim_customer_id bigint, c_custkey bigint, c_name string, c_address string, "
        "c_nationkey int, c_phone string, c_acctbal double, c_mktsegment string, "
        "c_comment string, source_filename string, start_date timestamp, end_date timestamp, "
        "is_current boolean")
    L.run_all(spark, layout, history=hist)
    # The same records through the batch path.
    records = []
    for did, at, files in plan:
        for name, header, recs in files:
            for i, r in enumerate(recs):
                records.append({**{c: r.get(c) if c in header else None for c in CUSTOMER.business},
                                "file_name": name, "line_no": i + 1})
    rec_df = spark.createDataFrame(records, ", ".join(f"{c} string" for c in CUSTOMER.business)
                                   + ", file_name string, line_no int")
    files_df = L.read_manifest(spark, layout)
    bronze = landing.type_records(landing.records_from_table(rec_df, files_df),
                                  keep=("delivery_id",))
    winners = upsert.run_winners(bronze, landing.deliveries(files_df))
    silver, feed = upsert.fold_runs(None, winners)
    gold = scd2.apply_changes(
        hist.withColumn("c_email", F.lit(None).cast("string")).select(*CUSTOMER.gold_columns()),
        feed)

    def same(a, b):
        cols = b.columns
        assert sorted(map(tuple, a.select(*cols).collect()), key=str) == \
            sorted(map(tuple, b.collect()), key=str)

    same(L.read_bronze(spark, layout), bronze.select(*CUSTOMER.bronze_columns()))
    same(L.read_silver(spark, layout), silver)
    same(L.read_feed(spark, layout), feed)
    same(L.read_gold(spark, layout), gold)
    assert L.read_quarantine(spark, layout).count() == 2
    # A rerun with no new delivery changes nothing.
    before = L.read_gold(spark, layout).collect()
    L.run_all(spark, layout)
    assert sorted(L.read_gold(spark, layout).collect(), key=str) == sorted(before, key=str)
    # c_email arrived with the second delivery; it reached every layer.
    assert L.read_gold(spark, layout).filter(F.col("c_email").isNotNull()).count() == 1


def test_replayed_batch_after_crash_writes_nothing_twice(spark, tmp_path):
    root = str(tmp_path / "crash")
    _deliveries(root)
    layout = L.Layout(root)
    L.run_layer(spark, layout, "bronze")
    fired = []

    def crash_after_write(df, batch_id):
        L.silver_batch(layout)(df, batch_id)
        if not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up crash after the write")

    q = L.silver_stream(spark, layout, L.AVAILABLE_NOW, batch_fn=crash_after_write)
    with pytest.raises(Exception):
        q.awaitTermination()
    L.run_layer(spark, layout, "silver")
    feed = L.read_feed(spark, layout)
    assert feed.count() == feed.dropDuplicates().count()
    assert feed.groupBy("c_custkey", "_commit_version", "_change_type").count() \
        .filter("count > 1").count() == 0


def test_gold_batch_replayed_after_crash_opens_nothing_twice(spark, tmp_path):
    root = str(tmp_path / "gold-crash")
    _deliveries(root)
    layout = L.Layout(root)
    hist = spark.createDataFrame([], CUSTOMER.schema("gold"))
    L.seed_gold(spark, layout, hist)
    L.run_layer(spark, layout, "bronze")
    L.run_layer(spark, layout, "silver")
    fired = []

    def crash_after_write(df, batch_id):
        L.gold_batch(layout)(df, batch_id)
        if not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up crash after the write")

    q = L.gold_stream(spark, layout, L.AVAILABLE_NOW, batch_fn=crash_after_write)
    with pytest.raises(Exception):
        q.awaitTermination()
    L.run_layer(spark, layout, "gold")
    gold = L.read_gold(spark, layout)
    assert gold.count() == gold.select("dim_customer_id").distinct().count()
    expected = scd2.apply_changes(hist, L.read_feed(spark, layout))
    assert sorted(map(tuple, gold.collect()), key=str) == \
        sorted(map(tuple, expected.select(*gold.columns).collect()), key=str)


def test_silver_over_many_batches_with_compaction(spark, tmp_path):
    root = str(tmp_path / "many")
    land = os.path.join(root, "landing")
    os.makedirs(land, exist_ok=True)
    layout = L.Layout(root)
    hist = spark.createDataFrame(
        [(50, 1, "Ann", "1 Main St", 3, "13-555", 10.0, "A", "x", None, "old.csv",
          dt.datetime(2024, 1, 1), None, True),
         # Made-up defect: a second row of key 1 flagged current.
         (51, 1, "Ann", "1 Main St", 3, "13-555", 10.0, "Z", "x", None, "old.csv",
          dt.datetime(2023, 1, 1), None, True)], CUSTOMER.schema("gold"))
    L.seed_gold(spark, layout, hist)
    segments = ["A", "B", "A", "C", "C", "B"]
    for d, seg in enumerate(segments, start=1):
        recs = [rec("1", seg=seg), rec(str(d + 1)), rec("2", bal=f"{d}.00")]
        write_csv(land, f"f{d}.csv", FULL, recs)
        publish_delivery(root, d, T0 + dt.timedelta(days=d), [(f"f{d}.csv", FULL)])
        L.run_layer(spark, layout, "bronze")
        L.silver_stream(spark, layout, L.AVAILABLE_NOW, compact_every=2).awaitTermination()
        L.gold_stream(spark, layout, L.AVAILABLE_NOW, compact_every=2).awaitTermination()
    for layer, sub in (("silver", "base"), ("gold", "open/base"), ("gold", "closed_seg")):
        bases = [n for n in os.listdir(os.path.join(root, "gen=1", layer, sub))
                 if (n.startswith("v=") and n != "v=0") or n.startswith("seg=")]
        assert bases, f"no compacted {layer} base was written"
    bronze = L.read_bronze(spark, layout).join(
        L.read_manifest(spark, layout).select(F.col("file_name").alias("source_filename"),
                                              "delivery_id"), "source_filename")
    runs = landing.deliveries(L.read_manifest(spark, layout))
    silver, feed = upsert.fold_runs(None, upsert.run_winners(bronze, runs))
    assert sorted(map(tuple, L.read_silver(spark, layout).collect()), key=str) == \
        sorted(map(tuple, silver.collect()), key=str)
    assert sorted(map(tuple, L.read_feed(spark, layout).collect()), key=str) == \
        sorted(map(tuple, feed.collect()), key=str)
    gold = scd2.apply_changes(hist, feed)
    assert sorted(map(tuple, L.read_gold(spark, layout).collect()), key=str) == \
        sorted(map(tuple, gold.collect()), key=str)
    # Reading an earlier version ignores segments that reach past it.
    upto = scd2.apply_changes(hist, feed.filter(F.col("_commit_version") <= 3))
    assert sorted(map(tuple, L.read_gold(spark, layout, version=3).collect()), key=str) == \
        sorted(map(tuple, upto.collect()), key=str)


def test_silver_load_with_the_safe_hash(spark, tmp_path):
    root = str(tmp_path / "safe")
    _deliveries(root)
    layout = L.Layout(root)
    L.run_layer(spark, layout, "bronze")
    L.silver_stream(spark, layout, L.AVAILABLE_NOW, hash_mode="safe").awaitTermination()
    manifest = L.read_manifest(spark, layout)
    bronze = L.read_bronze(spark, layout).join(
        manifest.select(F.col("file_name").alias("source_filename"), "delivery_id"),
        "source_filename")
    winners = upsert.run_winners(bronze, landing.deliveries(manifest), hash_mode="safe")
    silver = upsert.fold_runs(None, winners)[0]
    assert sorted(map(tuple, L.read_silver(spark, layout).collect()), key=str) == \
        sorted(map(tuple, silver.collect()), key=str)


def test_bronze_can_follow_the_landing_folder_without_a_manifest(spark, tmp_path):
    root = str(tmp_path / "nomanifest")
    land = os.path.join(root, "landing")
    os.makedirs(land)
    layout = L.Layout(root)
    write_csv(land, "a one.csv", FULL, [rec("1", addr='x "y"\nz'), rec("2")])
    write_csv(land, "b.csv", REORDERED, [rec("3", email="e@x"), rec("1", seg="AUTO")])
    write_csv(land, "empty.csv", FULL, [])
    first = dt.datetime(2025, 2, 1, 9, 30, tzinfo=dt.timezone.utc)
    L.bronze_files_stream(spark, layout, L.AVAILABLE_NOW, clock=lambda: first).awaitTermination()
    write_csv(land, "c.csv", FULL, [rec("1", seg="LATER")])
    second = dt.datetime(2025, 2, 2, 9, 30, tzinfo=dt.timezone.utc)
    L.bronze_files_stream(spark, layout, L.AVAILABLE_NOW, clock=lambda: second).awaitTermination()
    L.run_layer(spark, layout, "silver")
    manifest = {r.file_name: r for r in L.read_manifest(spark, layout).collect()}
    assert set(manifest) == {"a one.csv", "b.csv", "empty.csv", "c.csv"}
    assert manifest["b.csv"].header == ",".join(REORDERED)
    assert manifest["a one.csv"].delivery_id == manifest["b.csv"].delivery_id
    assert manifest["c.csv"].delivery_id > manifest["a one.csv"].delivery_id
    bronze = {(r.c_custkey, r.source_filename): r for r in L.read_bronze(spark, layout).collect()}
    assert len(bronze) == 5
    assert bronze[(1, "a one.csv")].c_address == 'x "y"\nz'
    assert bronze[(3, "b.csv")].c_email == "e@x"
    assert bronze[(1, "c.csv")].date_added == second.replace(tzinfo=None)
    silver = {r.c_custkey: r for r in L.read_silver(spark, layout).collect()}
    assert silver[1].c_mktsegment == "LATER" and silver[3].c_email == "e@x"


def _landing_file(root, name, rows):
    """Made-up customers in one landing file."""
    os.makedirs(f"{root}/landing", exist_ok=True)
    with open(f"{root}/landing/{name}", "w") as f:
        f.write("c_custkey,c_name,c_address,c_nationkey,c_phone,c_acctbal,c_mktsegment,c_comment\n")
        f.writelines(f"{key},{name_},a,1,p,1.00,s,c\n" for key, name_ in rows)


def test_folder_load_survives_a_refresh_and_tables_and_reports_show_it(spark, tmp_path):
    from tierflow.plans import gold_reports as G
    from tierflow.streaming import layers as L
    root = str(tmp_path)
    _landing_file(root, "customer_20250101_000000_a.csv", [(1, "one"), (2, "two")])
    layout = L.current_layout(spark, root)
    empty = spark.createDataFrame([], layout.spec.schema("gold"))
    L.run_all(spark, layout, history=empty, follow_manifest=False)
    _landing_file(root, "customer_20250102_000000_b.csv", [(1, "uno"), (3, "three")])
    L.run_all(spark, layout, follow_manifest=False)
    fresh = L.full_refresh(spark, layout, history=empty)
    L.run_all(spark, fresh, follow_manifest=False)
    for load in (layout, fresh):
        assert {(r.c_custkey, r.c_name) for r in L.read_silver(spark, load).collect()} == {(1, "uno"), (2, "two"), (3, "three")}
    for name, read in (("bronze.customer_raw", L.read_bronze), ("silver.customer", L.read_silver),
                       ("silver.customer_changes", L.read_feed), ("gold.dim_customer", L.read_gold)):
        shown, stored = spark.table(name), read(spark, fresh)
        assert shown.count() == stored.count() > 0
        assert shown.exceptAll(stored.select(shown.columns)).isEmpty()
    assert G.scd2_flag_mismatches(spark, fresh).first()[:] == (0, 0)
    assert G.scd2_interval_integrity(spark, fresh).isEmpty() and G.check_primary_key(spark, fresh).isEmpty()
    assert all(r.null_count == 0 for r in G.check_not_null(spark, fresh).collect())


def _deliver(root, number, at, name, header, records):
    """One made-up delivery of one file."""
    os.makedirs(os.path.join(root, "landing"), exist_ok=True)
    write_csv(os.path.join(root, "landing"), name, header, records)
    publish_delivery(root, number, at, [(name, header)])


def test_a_late_delivery_keeps_silver_feed_and_dimension_in_agreement(spark, tmp_path):
    root = str(tmp_path / "late")
    layout = L.Layout(root)
    history = spark.createDataFrame([], CUSTOMER.schema("gold"))
    for number, days, segment in ((1, 0, "A"), (3, 2, "C"), (2, 1, "B")):
        _deliver(root, number, T0 + dt.timedelta(days=days), f"f{number}.csv", FULL, [rec("1", seg=segment)])
        L.run_all(spark, layout, history=history, register_tables=False)
    third = (T0 + dt.timedelta(days=2)).replace(tzinfo=None)
    runs = {r.delivery_id: (r._commit_version, r.delivered_at) for r in L.read_runs(spark, layout).collect()}
    assert runs == {1: (1, T0.replace(tzinfo=None)), 3: (2, third), 2: (3, third)}
    assert [r.c_mktsegment for r in L.read_silver(spark, layout).collect()] == ["B"]
    gold = L.read_gold(spark, layout).orderBy("dim_customer_id").collect()
    assert [(r.c_mktsegment, r.end_date, r.is_current) for r in gold] == \
        [("A", third, False), ("C", third, False), ("B", None, True)]
    feed = L.read_feed(spark, layout)
    assert feed.groupBy("c_custkey", "_commit_version", "_change_type").count().filter("count > 1").count() == 0
    per_run = gold_reports.gold_changes_per_run(spark, layout).collect()  # the last two runs share a time
    assert sorted((r.delivery_id, r.opened, r.closed) for r in per_run) == [(1, 1, 0), (2, 1, 1), (3, 1, 1)]


def test_an_undeclared_column_reaches_every_layer(spark, tmp_path):
    root = str(tmp_path / "wider")
    layout = L.Layout(root)
    history = spark.createDataFrame([], CUSTOMER.schema("gold"))
    _deliver(root, 1, T0, "a.csv", FULL, [rec("1"), rec("2")])
    L.run_all(spark, layout, history=history, register_tables=False)
    # "hash_value" is a name that silver uses itself, so its text can only be rescued.
    records = [{**rec("1"), "c_channel": "web", "hash_value": "mine"}, rec("2")]
    _deliver(root, 2, T0 + dt.timedelta(days=1), "b.csv", FULL + ["c_channel", "hash_value"], records)
    L.run_all(spark, layout)
    bronze = L.read_bronze(spark, layout).filter("c_channel = 'web'").collect()
    assert [r._rescued_data for r in bronze] == ['{"_unplaced":"{\\"hash_value\\":\\"mine\\"}"}']
    assert {r.c_custkey: r.c_channel for r in L.read_silver(spark, layout).collect()} == {1: "web", 2: None}
    gold = L.read_gold(spark, layout)
    assert gold.columns[9:12] == ["c_email", "c_channel", "source_filename"]
    assert sorted((r.c_custkey, str(r.c_channel), r.is_current) for r in gold.collect()) == \
        [(1, "None", False), (1, "web", True), (2, "None", True)]
    assert spark.table("gold.dim_customer").filter("c_channel = 'web'").count() == 1


def test_lines_with_a_wrong_number_of_fields_are_loaded(spark, tmp_path):
    root = str(tmp_path / "malformed")
    layout = L.Layout(root)
    _deliver(root, 1, T0, "a.csv", FULL, [rec("1")])
    # Made-up damage: a surplus field after a quoted line break, and a missing last field.
    with open(os.path.join(root, "landing", "a.csv"), "a", encoding="utf-8") as f:
        f.write('2,Bo,"x, ""y""\nz",3,13-555,oops,AUTO,note,surplus\n3,Cy,Road,3,13-555,5.00,AUTO\n')
        f.write("4,Di,Road,3,13-555,6.00,AUTO,last\n")
    _deliver(root, 2, T0 + dt.timedelta(days=1), "b.csv", FULL, [rec("5")])
    L.run_layer(spark, layout, "bronze")
    rows = {r.c_custkey: r for r in L.read_bronze(spark, layout).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2].c_address == 'x, "y"\nz' and rows[2].c_comment == "note" and rows[2].c_acctbal is None
    assert "surplus" in rows[2]._rescued_data and '"c_acctbal":"oops"' in rows[2]._rescued_data
    assert rows[3].c_acctbal == 5.0 and rows[3].c_comment is None
    assert rows[4].c_comment == "last" and rows[4]._rescued_data is None
