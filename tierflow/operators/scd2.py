"""Gold: type 2 history from the silver change feed.

Each insert or post-image opens a new version of its key unless its business
columns all equal (NULLs equal) those of the key's current row.  Opening a
version closes every earlier row of the key: ``is_current`` becomes false and
an open ``end_date`` becomes the new ``start_date``.  New rows get surrogate
ids after the highest existing id, in ``(start_date, key)`` order.

Several feed versions for one key are chained in version order in one pass,
so a backlog gives the same history as applying versions one at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.compare import any_differs
from ..session import materialize
from ..spec import CUSTOMER, EntitySpec
from .surrogate import assign_ids

OPENING_TYPES = ("insert", "update_postimage")


def current_rows(gold: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Per key, the row flagged current with the latest start_date, then highest id.

    ``gold`` may lack columns that the caller does not use.
    """
    cols = [c for c in spec.gold_columns() if c in gold.columns]
    rest = [c for c in cols if c not in (spec.key, "start_date", spec.surrogate_col)]
    best = (gold.filter(F.col("is_current"))
                .groupBy(spec.key)
                .agg(F.max(F.struct("start_date", spec.surrogate_col, *rest)).alias("_c")))
    return best.select(spec.key, "_c.*").select(*cols)


def apply_changes(gold: DataFrame, feed: DataFrame, spec: EntitySpec = CUSTOMER,
                  max_id: int | None = None, cache: list | None = None,
                  ids_by_run: bool = False, columns: list[str] | None = None,
                  feed_by_key: bool = False) -> DataFrame:
    """The dimension after applying a batch of change-feed rows.

    ``columns`` names the dimension columns to return, all when not given.
    Every business column is compared in any case, but only the columns asked
    for are kept, numbered and returned, so callers that need few should say so.

    ``feed_by_key`` says that ``feed`` was shuffled by key in the same plan; the
    dimension then joins it there, and the changes are not shuffled again.

    ``feed`` may hold several versions; pre-images are ignored.  ``max_id``
    is the highest surrogate id already used (computed from ``gold`` when not
    given).  New ids follow ``(start_date, key)``, or ``(_commit_version,
    key)`` with ``ids_by_run``; the two differ only where runs share a time.

    The dimension rows (kind 0) and the changes (kind 1) are shuffled once by
    key and ordered by (kind, version).  Windows over that one partitioning
    give each key's current row, which changes open a version, each opened
    version's end and the first opening that closes the earlier rows, so no
    join with the dimension is needed.  Only the opened rows go on to get ids.

    Both the id assignment and the output read the windowed rows.  When
    ``cache`` is a list they are persisted and appended to it, and the caller
    unpersists them once the result is written; otherwise they are
    checkpointed once, so the upstream plan is not evaluated twice.
    """
    key, biz = spec.key, spec.business
    all_cols = spec.gold_columns()
    cols = all_cols if columns is None else [c for c in all_cols if c in columns]
    changes = feed.filter(F.col("_change_type").isin(*OPENING_TYPES))
    rows = gold.select(*all_cols, F.lit(0).alias("_kind"),
                       F.lit(0).cast("bigint").alias("_commit_version"))
    news = changes.select(
        F.lit(None).cast("bigint").alias(spec.surrogate_col), *biz, spec.source_col,
        F.col("_commit_timestamp").alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"),
        F.lit(1).alias("_kind"), F.col("_commit_version").cast("bigint").alias("_commit_version"))
    seq = (rows.repartition(key) if feed_by_key else rows).unionByName(news)
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy("_kind", "_commit_version")
    # The key's current row: flagged current, latest start, then highest id.
    cur = F.max(F.when((F.col("_kind") == 0) & F.col("is_current"),
                       F.struct("start_date", spec.surrogate_col, F.struct(*biz).alias("b"))))
    seq = seq.withColumn("_cur", cur.over(by_key))
    prev_kind = F.lag("_kind").over(ordered)
    prev_biz = F.when(prev_kind.isNull() | (prev_kind == 0), F.col("_cur.b")) \
        .otherwise(F.lag(F.struct(*biz)).over(ordered))
    seq = seq.withColumn("_prev", prev_biz)
    opens = (F.col("_kind") == 1) & (
        F.col("_prev").isNull() | any_differs([(F.col(c), F.col(f"_prev.{c}")) for c in biz]))
    seq = seq.filter((F.col("_kind") == 0) | opens)
    # Among the rows left (dimension rows and openings), per key:
    nxt = F.lead("start_date").over(ordered)
    first_open = F.min(F.when(F.col("_kind") == 1, F.col("start_date"))).over(by_key)
    own = {*cols, key, spec.surrogate_col, "start_date", "end_date", "is_current"}
    # The images compared above are no longer needed; they would treble the rows kept.
    seq = (seq.withColumn("_next", nxt).withColumn("_first_open", first_open)
              .select(*[c for c in all_cols if c in own], "_kind", "_commit_version", "_next", "_first_open"))
    if cache is not None:
        seq = seq.persist(StorageLevel.MEMORY_AND_DISK)
        cache.append(seq)
    else:
        seq = materialize(seq)
    closed_old = (seq.filter(F.col("_kind") == 0)
                     .withColumn("end_date", F.when(F.col("_first_open").isNull(), F.col("end_date"))
                                 .otherwise(F.coalesce("end_date", "_first_open")))
                     .withColumn("is_current", F.when(F.col("_first_open").isNull(),
                                                      F.col("is_current")).otherwise(F.lit(False)))
                     .select(*cols))
    opened = (seq.filter(F.col("_kind") == 1)
                 .withColumn("end_date", F.col("_next"))
                 .withColumn("is_current", F.col("_next").isNull())
                 .drop(spec.surrogate_col))
    if max_id is None:
        max_id = gold.agg(F.max(spec.surrogate_col)).first()[0] or 0
    order = ["_commit_version", key] if ids_by_run else ["start_date", key, "_commit_version"]
    new_rows = assign_ids(opened, order, spec.surrogate_col, start_after=max_id, held=True).select(*cols)
    return closed_old.unionByName(new_rows)


def check_change_types(feed: DataFrame) -> DataFrame:
    """Rows whose change type the dimension cannot apply (e.g. deletes)."""
    return feed.filter(~F.col("_change_type").isin(*OPENING_TYPES, "update_preimage"))
