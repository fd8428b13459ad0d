"""Silver: one current row per key, folded from bronze load runs.

A load run (one delivery) contributes one *winner* per key: the record with
the greatest ``source_filename``, then the greatest ``hash_value``.  The
records are shuffled once, by key, which serves the winners and every later
step per key.  Only keys that hold a large share of the records are reduced to
one record per run beforehand, so no task gathers all their raw records.

Several runs are folded in one pass instead of one job per run: for each key
the current silver row (version 0) and its winners are ordered by run
version.  A winner replaces the row when its hash differs from the row
before it; the replaced rows and the new ones become the change feed
(``insert``, ``update_preimage``, ``update_postimage``).  The result is the
same as applying the runs one by one, which the tests check.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import row_hash, safe_row_hash
from ..session import shuffle_partitions
from ..spec import CUSTOMER, EntitySpec
from .skew import hot_keys

# Content hashes silver can use: the compatible one and the unambiguous one.
HASHES = {"legacy": row_hash, "safe": safe_row_hash}


def with_row_hash(df: DataFrame, spec: EntitySpec = CUSTOMER, hash_mode: str = "legacy") -> DataFrame:
    """Add the silver content hash over the business columns."""
    return df.withColumn(spec.hash_col, HASHES[hash_mode](spec.business))


def _best_per_run(rows: DataFrame, spec: EntitySpec, hash_mode: str) -> DataFrame:
    """The winning record of each (run, key), with its hash and the number of records."""
    payload = [spec.source_col, spec.hash_col] + spec.attributes + [spec.added_col]
    best = (with_row_hash(rows, spec, hash_mode).groupBy("delivery_id", spec.key)
            .agg(F.max(F.struct(*payload)).alias("_w"), F.sum("records").alias("records")))
    return best.select("delivery_id", spec.key, "records", *[F.col(f"_w.{c}").alias(c) for c in payload])


def run_winners(bronze: DataFrame, runs: DataFrame, spec: EntitySpec = CUSTOMER,
                hash_mode: str = "legacy") -> DataFrame:
    """One winner per (run, key) with the run's version and time.

    ``bronze`` holds bronze rows plus ``delivery_id``; rows with a NULL key
    are set aside.  ``runs`` maps ``delivery_id`` to ``_commit_version`` and
    ``delivered_at`` (see :func:`tierflow.sources.landing.deliveries`).
    Output: the silver columns, ``delivery_id``, ``_commit_version``,
    ``_commit_timestamp`` and ``records`` (the key's records in the run).
    """
    rows = bronze.filter(F.col(spec.key).isNotNull()).select(
        "delivery_id", spec.key, spec.source_col, *spec.attributes, spec.added_col, F.lit(1).cast("bigint").alias("records"))
    hot = [r[spec.key] for r in hot_keys(rows, spec.key, shuffle_partitions(rows.sparkSession)).collect()]
    if hot:
        busy = F.col(spec.key).isin(hot)
        rows = rows.filter(~busy).unionByName(_best_per_run(rows.filter(busy), spec, hash_mode).drop(spec.hash_col))
    out = _best_per_run(rows.repartition(spec.key), spec, hash_mode)
    run_meta = runs.select("delivery_id", "_commit_version",
                           F.col("delivered_at").alias("_commit_timestamp"))
    # Three numbers per delivery; sending them to every task leaves the records where they are.
    return out.join(F.broadcast(run_meta), "delivery_id")


def _image(spec: EntitySpec, prefix: str = "") -> list:
    return [F.col(prefix + c).alias(c) for c in spec.silver_columns() if c != spec.key]


def fold_runs(current: DataFrame | None, winners: DataFrame,
              spec: EntitySpec = CUSTOMER, cache: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply run winners in version order to the current silver rows.

    Returns ``(silver, feed)``: the new silver table and the change feed of
    the runs.  ``current`` may be None for an empty table.  A winner
    replaces the key's row only when its ``hash_value`` differs; an equal
    hash leaves the row, lineage included, as it was.  When ``cache`` is a
    list, the windowed rows both outputs read are persisted and appended to
    it for the caller to unpersist after writing.
    """
    key = spec.key
    cols = spec.silver_columns()
    seq = winners.select(*cols, "_commit_version", "_commit_timestamp")
    if current is not None:
        # Every current row enters as version 0; keys without winners pass
        # through the same window untouched, so the current table is shuffled
        # once instead of being semi- and anti-joined with the batch's keys.
        prior = (current.select(*cols)
                        .withColumn("_commit_version", F.lit(0).cast("bigint"))
                        .withColumn("_commit_timestamp", F.lit(None).cast("timestamp")))
        seq = prior.unionByName(seq)
    w = Window.partitionBy(key).orderBy("_commit_version")
    prev_hash = F.lag(spec.hash_col).over(w)
    seq = seq.withColumn(
        "_image",
        (F.col("_commit_version") == 0) | prev_hash.isNull() |
        (prev_hash != F.col(spec.hash_col)))
    images = seq.filter("_image").drop("_image")
    images = (images
              .withColumn("_pre", F.lag(F.struct(*cols)).over(w))
              .withColumn("_last", F.lead("_commit_version").over(w).isNull()))
    if cache is not None:
        images = images.persist(StorageLevel.MEMORY_AND_DISK)
        cache.append(images)

    # The key stays a column of its own, so the feed remains partitioned by it.
    post = F.struct(*_image(spec), F.lit("insert").alias("_change_type"))
    pre_img = F.struct(*_image(spec, "_pre."), F.lit("update_preimage").alias("_change_type"))
    post_img = F.struct(*_image(spec), F.lit("update_postimage").alias("_change_type"))
    entries = F.when(F.col("_pre").isNull(), F.array(post)).otherwise(F.array(pre_img, post_img))
    feed = (images.filter(F.col("_commit_version") > 0)
                  .select(key, F.inline(entries), "_commit_version", "_commit_timestamp"))
    silver = images.filter("_last").select(*cols)
    return silver, feed.select(*spec.feed_columns())


def changed_images(winners: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Run winners that change their key's content, starting from an empty table.

    A winner is kept when its hash differs from the key's previous winner;
    these are exactly the rows silver would insert or replace.
    """
    w = Window.partitionBy(spec.key).orderBy("_commit_version")
    prev_hash = F.lag(spec.hash_col).over(w)
    return (winners.withColumn("_keep", prev_hash.isNull() | (prev_hash != F.col(spec.hash_col)))
                   .filter("_keep").drop("_keep"))


def replace_all(current: DataFrame | None, winners: DataFrame,
                spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Silver variant where every winner replaces its key's row.

    Each key's row becomes its winner from the latest run that had the key,
    lineage refreshed even when the content is unchanged.
    """
    cols = spec.silver_columns()
    last = (winners.groupBy(spec.key)
                   .agg(F.max(F.struct("_commit_version", *[c for c in cols if c != spec.key]))
                        .alias("_w"))
                   .select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in cols if c != spec.key]))
    last = last.select(*cols)
    if current is None:
        return last
    return current.select(*cols).join(last.select(spec.key), spec.key, "left_anti").unionByName(last)


def state_as_of(feed: DataFrame, spec: EntitySpec = CUSTOMER, version: int | None = None,
                at=None) -> DataFrame:
    """Silver as it stood after a commit version or at an instant.

    Keeps the inserts and post-images up to the bound and, per key, the one
    with the highest version (a partially aggregated ``max`` of a struct).
    """
    cols = spec.silver_columns()
    rows = feed.filter(F.col("_change_type").isin("insert", "update_postimage"))
    if version is not None:
        rows = rows.filter(F.col("_commit_version") <= F.lit(version))
    if at is not None:
        rows = rows.filter(F.col("_commit_timestamp") <= F.lit(at).cast("timestamp"))
    rest = [c for c in cols if c != spec.key]
    best = rows.groupBy(spec.key).agg(F.max(F.struct("_commit_version", *rest)).alias("_w"))
    return best.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*cols)
