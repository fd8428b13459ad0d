"""Reports on the dimension, over a few rows of their own."""

import datetime as dt

from tierflow.operators import scd2
from tierflow.plans import gold_reports, layers


def _day(day):
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def test_changes_per_run_build_the_dimension_once(spark, monkeypatch):
    rows = [(1, 5, "old.csv", _day(1), _day(2)), (2, 5, "a.csv", _day(2), _day(3)), (3, 5, "b.csv", _day(3), None)]
    gold = spark.createDataFrame(rows, "dim_customer_id long, c_custkey long, source_filename string, "
                                       "start_date timestamp, end_date timestamp")
    built = []
    monkeypatch.setattr(layers, "gold", lambda *args: built.append(args) or gold)
    monkeypatch.setattr(layers, "dim_history", lambda *args: gold.where("dim_customer_id = 1"))
    monkeypatch.setattr(layers, "landing_files", lambda *args: spark.createDataFrame(
        [("a.csv", 1), ("b.csv", 2), ("c.csv", 3)], "file_name string, delivery_id long"))
    monkeypatch.setattr(layers, "runs", lambda *args: spark.createDataFrame(
        [(n, n, _day(n + 1)) for n in (1, 2, 3)], "delivery_id long, _commit_version long, delivered_at timestamp"))
    found = gold_reports.gold_changes_per_run(spark, "").orderBy("delivery_id").collect()
    assert [(r.delivery_id, r.opened, r["keys"], r.closed) for r in found] == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 0, 0, 0)]
    assert len(built) == 1


def test_current_rows_of_a_dimension_with_few_columns(spark):
    gold = spark.createDataFrame([(1, 5, "A", _day(1), False), (2, 5, "B", _day(2), True), (3, 6, "C", _day(1), True)],
                                 "dim_customer_id long, c_custkey long, c_mktsegment string, start_date timestamp, is_current boolean")
    assert sorted(r.c_mktsegment for r in scd2.current_rows(gold).collect()) == ["B", "C"]
