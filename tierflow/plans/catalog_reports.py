"""The layer catalog: namespaces, typed tables, required columns and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..spec import CUSTOMER
from ..streaming import catalog
from . import layers


def layer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the layer tables' columns; tables that don't exist yet are created and loaded first."""
    if catalog.tables_exist(spark):
        return catalog.describe_layers(spark)
    root = work_folder(spark, "layer-tables")
    catalog.create_tables(spark, root)
    catalog.insert_rows(spark, catalog.table_name("bronze"), layers.bronze_table(spark, folder))
    silver, feed = layers.silver_and_feed(spark, folder)
    catalog.insert_rows(spark, catalog.table_name("silver"), silver)
    catalog.insert_rows(spark, catalog.table_name("change_feed"), feed)
    catalog.insert_rows(spark, catalog.table_name("gold"), layers.gold(spark, folder))
    return catalog.describe_layers(spark)


def check_named_tables(spark: SparkSession) -> DataFrame:
    """Faults in the layer tables of the catalog, one row per check; no table is changed.

    Bronze rows need their lineage, silver one hashed row per key, and the
    dimension flags that agree with the end dates and one current row per key.
    """
    def report(layer: str, rows: DataFrame, **checks) -> DataFrame:
        name = catalog.table_name(layer)
        counted = rows.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                           *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in checks.items()])
        long = F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), "rows", F.col(n).alias("faults"))
                                  for n in checks]))
        return counted.select(F.lit(name).alias("table_name"), long).withColumn("passed", F.col("faults") == 0)

    key, end, current = CUSTOMER.key, F.col("end_date"), F.col("is_current")
    count = F.count(F.lit(1)).alias("_rows")
    bronze = spark.table(catalog.table_name("bronze")).agg(
        count, F.count_if(F.col(CUSTOMER.source_col).isNull() | F.col(CUSTOMER.added_col).isNull()).alias("_bare"))
    silver = spark.table(catalog.table_name("silver")).groupBy(key).agg(
        count, F.count_if(F.col(CUSTOMER.hash_col).isNull()).alias("_unhashed"))
    gold = spark.table(catalog.table_name("gold")).groupBy(key).agg(
        count, F.count_if(end.isNull() & ~current).alias("_open"),
        F.count_if(end.isNotNull() & current).alias("_closed"), F.count_if(current).alias("_current"))
    return (report("bronze", bronze, missing_lineage=F.col("_bare"))
            .unionByName(report("silver", silver, repeated_key=(F.col("_rows") > 1).cast("int"),
                                missing_hash=F.col("_unhashed")))
            .unionByName(report("gold", gold, open_not_current=F.col("_open"), closed_but_current=F.col("_closed"),
                                not_one_current=(F.col("_current") != 1).cast("int"))))
