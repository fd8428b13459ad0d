"""The order feed and the planned order fact: latest versions and surrogate lookups.

With the layout of a load as source, ``tables`` names the folder that holds ``order_feed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import scd2
from ..operators.asof import asof_lookup
from ..spec import CUSTOMER
from . import layers

ORDER_COLS = ["o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "o_orderpriority",
              "o_totalprice", "updated_at"]
# What the order fact reads of the dimension.
VERSION_COLUMNS = [CUSTOMER.key, CUSTOMER.surrogate_col, "c_mktsegment", "start_date", "end_date"]


def order_feed(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    return layers.side_table(spark, folder, "order_feed", tables)


def order_latest_version(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """One row per order: its latest version, with version and repeat counts.

    Rows equal in (order, updated_at) are copies, so the latest version is
    the row with the greatest ``updated_at``; the per-order aggregate is
    combined map-side, so a busy order never gathers its rows in one task.
    """
    f = order_feed(spark, folder, tables)
    rest = [c for c in ORDER_COLS if c not in ("o_orderkey", "updated_at")]
    per = f.groupBy("o_orderkey").agg(
        F.max(F.struct("updated_at", *rest)).alias("_l"),
        F.count_distinct("updated_at").alias("versions"),
        F.count(F.lit(1)).alias("_rows"))
    return per.select("o_orderkey", *[F.col(f"_l.{c}").alias(c) for c in rest],
                      F.col("_l.updated_at").alias("updated_at"), "versions",
                      (F.col("_rows") - F.col("versions")).alias("repeats"))


def order_feed_duplicates(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Orders with several feed rows: exact repeats and corrections."""
    f = order_feed(spark, folder, tables)
    return (f.groupBy("o_orderkey")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.struct(*ORDER_COLS)).alias("_distinct"),
                  F.count_distinct("updated_at").alias("_versions"))
             .filter(F.col("rows") > 1)
             .select("o_orderkey", "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                     (F.col("_versions") - 1).alias("corrections")))


def fact_lookup(orders: DataFrame, gold: DataFrame) -> DataFrame:
    """Orders with the dimension version of their customer valid at the order date."""
    matched = asof_lookup(
        orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
        gold.select(F.col(CUSTOMER.key).alias("o_custkey"), "start_date", "end_date",
                    CUSTOMER.surrogate_col, "c_mktsegment"),
        key="o_custkey", at="o_orderdate", event_id="o_orderkey",
        version_id=CUSTOMER.surrogate_col, payload=["c_mktsegment"])
    return matched


def write_order_fact(fact: DataFrame, target: str) -> DataFrame:
    """Publish the order fact under ``target``, partitioned by order year; return it.

    Year partitions let date-bounded fact queries skip whole folders.
    """
    from ..streaming import storage
    spark = fact.sparkSession
    staged = fact.withColumn("order_year", F.year("o_orderdate"))
    storage.publish(staged, target, target.rstrip("/") + "_staging", partition_by=["order_year"])
    return spark.read.parquet(target).drop("order_year").select(*fact.columns)


def fact_surrogate_lookup(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Each order's customer version at the order date, written as the order fact table."""
    from ..session import work_folder
    fact = fact_lookup(order_latest_version(spark, folder, tables), layers.gold(spark, folder, VERSION_COLUMNS))
    return write_order_fact(fact, work_folder(spark, "order-fact"))


def late_arriving_dimension_orders(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Orders with no customer version at their order date, and why."""
    gold = layers.gold(spark, folder, VERSION_COLUMNS)
    fact = fact_lookup(order_latest_version(spark, folder, tables), gold)
    first = gold.groupBy(F.col(CUSTOMER.key).alias("o_custkey")).agg(
        F.min("start_date").alias("_first_start"))
    missing = fact.filter(F.col(CUSTOMER.surrogate_col).isNull()).join(first, "o_custkey", "left")
    reason = (F.when(F.col("o_custkey").isNull(), "no_customer")
               .when(F.col("_first_start").isNull(), "unknown_customer")
               .when(F.col("_first_start") > F.col("o_orderdate"), "before_first_version")
               .otherwise("in_gap"))
    return missing.select("o_orderkey", "o_custkey", "o_orderdate", reason.alias("reason"))


def revenue_by_segment_history_vs_current(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Order revenue per segment: as valid at order time versus the customer's current one."""
    gold = layers.gold(spark, folder, [*VERSION_COLUMNS, "is_current"])
    fact = fact_lookup(order_latest_version(spark, folder, tables), gold)
    current = scd2.current_rows(gold).select(
        F.col(CUSTOMER.key).alias("o_custkey"), F.col("c_mktsegment").alias("_cur_seg"))
    f = fact.join(current, "o_custkey", "left")
    hist = f.groupBy(F.col("c_mktsegment").alias("segment")).agg(
        F.sum("o_totalprice").alias("historical_revenue"),
        F.count(F.lit(1)).alias("historical_orders"))
    cur = f.groupBy(F.col("_cur_seg").alias("_seg")).agg(
        F.sum("o_totalprice").alias("current_revenue"),
        F.count(F.lit(1)).alias("current_orders"))
    j = hist.join(cur, hist["segment"].eqNullSafe(cur["_seg"]), "full")
    z = F.lit(0)
    return j.select(
        F.when(F.col("historical_orders").isNotNull(), F.col("segment"))
         .otherwise(F.col("_seg")).alias("segment"),
        F.coalesce("historical_revenue", z.cast("double")).alias("historical_revenue"),
        F.coalesce("historical_orders", z.cast("bigint")).alias("historical_orders"),
        F.coalesce("current_revenue", z.cast("double")).alias("current_revenue"),
        F.coalesce("current_orders", z.cast("bigint")).alias("current_orders"))
