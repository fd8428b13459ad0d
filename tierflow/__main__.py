"""Command line: run the layered load, reset it, or print a report.

    python -m tierflow load ROOT [--history PARQUET] [--continuous SECONDS] [--no-manifest]
    python -m tierflow refresh ROOT --history PARQUET
    python -m tierflow report NAME SOURCE [--limit N]

``ROOT`` is a load root (``landing/`` and ``manifest/`` inside it).  A report
``SOURCE`` is either a folder of landing tables or a load root.  Spark
settings come from the usual ``spark-submit`` / ``SPARK_CONF`` mechanisms;
``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import time

from pyspark.sql import SparkSession

from .plans import bronze_reports, events, gold_reports, landing_reports, orders, silver_reports
from .streaming import layers as L

REPORT_MODULES = (bronze_reports, landing_reports, silver_reports, gold_reports, orders, events)


def reports() -> dict:
    """Every report function of the plans modules, by name."""
    out = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    out[name] = fn
    return out


def _source(spark: SparkSession, text: str):
    """A load root when it holds a load's folders, else a folder of tables."""
    from .streaming import storage
    layout = L.current_layout(spark, text)
    if storage.exists(spark, layout.manifest) or storage.exists(spark, layout.p()):
        return layout
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load bronze, silver and gold")
    load.add_argument("root")
    load.add_argument("--history", help="Parquet of the dimension before the first load")
    load.add_argument("--continuous", type=float, default=None,
                      help="keep running, with this trigger interval in seconds")
    load.add_argument("--no-manifest", action="store_true",
                      help="follow the landing folder itself; each batch of new files is one run")
    refresh = sub.add_parser("refresh", help="reset to a fresh generation and reload")
    refresh.add_argument("root")
    refresh.add_argument("--history", required=True)
    report = sub.add_parser("report", help="print one report")
    report.add_argument("name")
    report.add_argument("source")
    report.add_argument("--limit", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tierflow").getOrCreate()
    if args.command == "load":
        layout = L.current_layout(spark, args.root)
        history = spark.read.parquet(args.history) if args.history else None
        follow_manifest = not args.no_manifest
        if args.continuous is None:
            L.run_all(spark, layout, history=history, follow_manifest=follow_manifest)
        else:
            if history is not None:
                L.seed_gold(spark, layout, history)
            trigger = {"processingTime": f"{args.continuous} seconds"}
            bronze = L.bronze_stream if follow_manifest else L.bronze_files_stream
            queries = [bronze(spark, layout, trigger), L.silver_stream(spark, layout, trigger),
                       L.gold_stream(spark, layout, trigger)]
            try:
                while all(q.isActive for q in queries):
                    time.sleep(args.continuous)
            finally:
                for q in queries:
                    q.stop()
    elif args.command == "refresh":
        from .streaming import storage
        layout = L.current_layout(spark, args.root)
        # A load that found its files itself goes on doing so.
        follow_manifest = not storage.exists(spark, layout.found_files)
        fresh = L.full_refresh(spark, layout, spark.read.parquet(args.history))
        L.run_all(spark, fresh, follow_manifest=follow_manifest)
    else:
        fns = reports()
        if args.name not in fns:
            parser.error(f"unknown report {args.name!r}; one of: {', '.join(sorted(fns))}")
        fns[args.name](spark, _source(spark, args.source)).show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
