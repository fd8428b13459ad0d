"""The command line prints reports from a folder of tables."""

from __future__ import annotations

import os

from tests.test_csv_and_streaming import FULL, rec, write_csv
from tierflow.__main__ import main, reports
from tierflow.plans import gold_reports
from tierflow.spec import CUSTOMER
from tierflow.streaming import layers as L


def test_report_names_cover_the_queries():
    names = reports()
    assert {"gold_validation_report", "silver_upsert", "events_type2_history"} <= set(names)


def test_report_runs(spark, data_root, capsys):
    assert main(["report", "time_range", os.path.join(data_root, "sf0.001")]) == 0
    assert "silver_last_added" in capsys.readouterr().out


def test_refresh_keeps_following_the_landing_folder(spark, tmp_path):
    """One made-up file without a manifest is loaded again after a reset."""
    root, history = str(tmp_path / "load"), str(tmp_path / "history")
    os.makedirs(f"{root}/landing")
    write_csv(f"{root}/landing", "f1.csv", FULL, [rec("1"), rec("2")])
    spark.createDataFrame([], CUSTOMER.schema("gold")).write.parquet(history)
    main(["load", root, "--no-manifest", "--history", history])
    main(["refresh", root, "--history", history])
    assert L.read_gold(spark, L.current_layout(spark, root)).count() == 2


def test_months_begin_at_utc_midnight(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = gold_reports.monthly_customer_snapshot(spark, folder)
        assert rows.count() and rows.where("unix_seconds(snapshot_at) % 86400 != 0").isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
