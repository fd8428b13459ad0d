"""Every layer, either computed in batch from the landing tables or read from a load.

A *source* is one of:

* a folder of Parquet tables - ``customer_landing`` (text fields of each
  delivered record), ``landing_files`` (file manifest with delivery id, time
  and header), ``dim_customer_hist`` (the dimension before the loads),
  ``nation``, ``region``, ``order_feed`` and ``events``.  The layers are then
  computed in one Spark plan each - what the incremental loads write run by
  run - which is the backfill and verification path;
* a :class:`tierflow.streaming.layers.Layout` of a running or finished
  incremental load, whose persisted layer tables are read as they are.

The analysis queries in :mod:`tierflow.plans` take either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scd2, upsert
from ..session import table
from ..sources import landing
from ..spec import CUSTOMER, EntitySpec
from ..streaming import layers as loads


def is_load(source) -> bool:
    return isinstance(source, loads.Layout)


def landing_records(spark: SparkSession, folder) -> DataFrame:
    if is_load(folder):
        raise ValueError("an incremental load keeps typed bronze rows, not the landing text")
    return table(spark, folder, "customer_landing")


def landing_files(spark: SparkSession, folder) -> DataFrame:
    if is_load(folder):
        return loads.read_manifest(spark, folder)
    return table(spark, folder, "landing_files")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries with their run version, in load order."""
    if is_load(folder):
        return loads.read_runs(spark, folder)
    return landing.deliveries(landing_files(spark, folder))


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landing text with lineage and ``delivery_id``, ``line_no`` kept."""
    return landing.records_from_table(landing_records(spark, folder),
                                      landing_files(spark, folder))


def bronze(spark: SparkSession, folder, spec: EntitySpec = CUSTOMER,
           keep: tuple[str, ...] = ("delivery_id",)) -> DataFrame:
    """Bronze rows (typed, rescued, with lineage) plus the ``keep`` columns."""
    if is_load(folder):
        rows = loads.read_bronze(spark, folder)
        if "delivery_id" in keep:
            files = landing_files(spark, folder).select(
                F.col("file_name").alias(spec.source_col), "delivery_id")
            rows = rows.join(files, spec.source_col)
        return rows
    return landing.type_records(raw_records(spark, folder), spec, keep=keep)


def bronze_table(spark: SparkSession, folder) -> DataFrame:
    """Bronze rows with exactly the bronze table's columns."""
    if is_load(folder):
        return loads.read_bronze(spark, folder).select(*CUSTOMER.bronze_columns())
    return bronze(spark, folder, keep=()).select(*CUSTOMER.bronze_columns())


def winners(spark: SparkSession, folder, hash_mode: str = "legacy") -> DataFrame:
    return upsert.run_winners(bronze(spark, folder), runs(spark, folder), hash_mode=hash_mode)


def silver_and_feed(spark: SparkSession, folder) -> tuple[DataFrame, DataFrame]:
    """Silver after every run, and the change feed of all runs."""
    if is_load(folder):
        return loads.read_silver(spark, folder), loads.read_feed(spark, folder)
    return upsert.fold_runs(None, winners(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver_and_feed(spark, folder)[0]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return silver_and_feed(spark, folder)[1]


def dim_history(spark: SparkSession, folder, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """The prior dimension, widened to the current gold columns."""
    if is_load(folder):
        return loads.read_gold(spark, folder, version=0)
    hist = table(spark, folder, "dim_customer_hist")
    return align(hist, spec.schema("gold"))


def align(df: DataFrame, schema) -> DataFrame:
    """Project to a schema's columns and types; missing columns become NULL."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def checked_dimension(spark: SparkSession, source) -> DataFrame:
    """The stored dimension that integrity checks look at: a load's own, or a folder's history table."""
    return loads.read_gold(spark, source) if is_load(source) else table(spark, source, "dim_customer_hist")


def side_table(spark: SparkSession, source, name: str, tables: str | None = None) -> DataFrame:
    """A table that the loads don't keep (nations, orders): from ``tables``, or the source folder itself."""
    if tables is None and is_load(source):
        raise ValueError(f"a load keeps no {name} table; name the folder that holds it with tables=...")
    return table(spark, tables or source, name)


def gold(spark: SparkSession, folder, columns: list[str] | None = None) -> DataFrame:
    """The dimension after applying the whole change feed to the prior history.

    ``columns`` names the columns that the caller uses; the others are then left out.
    """
    if is_load(folder):
        rows = loads.read_gold(spark, folder)
        return rows if columns is None else rows.select(*[c for c in rows.columns if c in columns])
    return scd2.apply_changes(dim_history(spark, folder), feed(spark, folder), columns=columns, feed_by_key=True)
