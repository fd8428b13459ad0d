"""Distributed, gap-free surrogate keys.

A global ``row_number()`` over the whole table runs in a single task.
Instead the rows are range-partitioned on the ordering (so a hot value is
split by the later ordering columns), sorted within each partition, and
tagged with ``monotonically_increasing_id``, which encodes (partition, row
within partition).  After one reliable checkpoint the per-partition counts
give each partition its offset (computed on the driver, as ``zipWithIndex``
does: one number per partition), and joining the offsets back is a broadcast
of a proven small size.  Inputs of every size take this path.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, shuffle_partitions

_ROW_BITS = 33


def assign_ids(df: DataFrame, order: list[str | Column], id_col: str,
               start_after: int = 0, partitions: int | None = None, held: bool = False) -> DataFrame:
    """Number rows ``start_after + 1``, ``+ 2``, ... in the total ``order`` given.

    ``order`` must be a total order over the rows for the ids to be
    deterministic.  The rows are range-partitioned and materialized once, so
    the ids do not change when the returned DataFrame is evaluated again.
    ``held`` says that the costly steps of ``df`` are persisted or checkpointed already.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = F.lit(int(start_after)).cast("bigint")
    # Range partitioning samples its input in a job of its own; keep the input
    # so the upstream plan runs once for the sample and the checkpoint.
    source = df if held else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = (source.repartitionByRange(n, *order_cols)
                        .sortWithinPartitions(*order_cols)
                        .withColumn("_rowtag", F.monotonically_increasing_id()))
        tagged = materialize(tagged)
    finally:
        if not held:
            source.unpersist()
    part = F.shiftright(F.col("_rowtag"), _ROW_BITS)
    local = F.col("_rowtag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One count per range partition: collect them, as zipWithIndex does, and
    # turn them into offsets; the table is bounded by the partition count.
    counts = sorted((r["_part"], r["_n"]) for r in
                    tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect())
    running, rows = 0, []
    for p_id, cnt in counts:
        rows.append((int(p_id), running))
        running += int(cnt)
    offsets = spark.createDataFrame(rows, "_part bigint, _offset bigint")
    out = (tagged.withColumn("_part", part)
                 .join(F.broadcast(offsets), "_part")
                 .withColumn(id_col, (base + F.col("_offset") + local + 1).cast("bigint"))
                 .drop("_part", "_offset", "_rowtag"))
    return out
