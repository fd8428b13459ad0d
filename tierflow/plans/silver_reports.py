"""Silver: the current-row table, its change feed, time travel and checks.

Each function takes a Spark session and a source (a folder of landing tables
or the ``Layout`` of an incremental load; see :mod:`tierflow.plans.layers`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.compare import any_differs, changed_names, differs
from ..operators import upsert
from ..spec import CUSTOMER
from . import layers
from .bronze_reports import RESEND_MARK

K = CUSTOMER.key
BIZ = CUSTOMER.business
ATTRS = CUSTOMER.attributes

# Instant of the "silver as of time" report: 2025-04-01 00:00:00 UTC.
SILVER_AS_OF = _dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after every run: one row per key, replaced only on a hash change."""
    return layers.silver(spark, folder)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, pre- and post-images of every run, with run version and time."""
    return layers.feed(spark, folder)


def silver_upsert_safe_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Silver folded with the unambiguous content hash.

    The compatible hash skips NULLs and does not escape its separator, so a
    value moving between columns can leave the hash unchanged and the update
    is lost.  Hashing ``name=length:value`` pairs sorted by column name keeps
    every such change.
    """
    return upsert.fold_runs(None, layers.winners(spark, folder, hash_mode="safe"))[0]


def silver_upsert_replace_all(spark: SparkSession, folder: str) -> DataFrame:
    """Silver where every run winner replaces its key's row, lineage refreshed."""
    return upsert.replace_all(None, layers.winners(spark, folder))


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    Each input is a global aggregate with exactly one row and its own
    columns; stacking them and taking each column's one non-NULL value keeps
    it a plain aggregate, with no join between the inputs.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def silver_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row of silver: rows, keys, files, duplicates, missing hashes, last load."""
    s = layers.silver(spark, folder)
    main = s.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_distinct(K).alias("distinct_keys"),
                 F.count_distinct("source_filename").alias("distinct_files"),
                 F.count_if(F.col("hash_value").isNull()).alias("missing_hashes"))
    dup = s.groupBy(K).agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    last = s.groupBy("date_added").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.max("date_added").alias("last_date_added"),
             F.coalesce(F.max_by("_n", "date_added"), F.lit(0)).alias("rows_last_run"))
    return one_row(main, dup, last).select(
        "total_rows", "distinct_keys", "distinct_files", "duplicate_keys",
        "missing_hashes", "last_date_added", "rows_last_run")


def missing_hash_count(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows and those without a content hash."""
    return layers.silver(spark, folder).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hash_value").isNull()).alias("missing_hashes"))


def latest_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and key, the winning record's file and hash, and the key's records."""
    return layers.winners(spark, folder).select(
        "delivery_id", K, F.col("source_filename").alias("file_name"), "hash_value", "records")


def legacy_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Run winners whose values differ from the key's previous winner under an equal hash."""
    w = layers.winners(spark, folder)
    win = Window.partitionBy(K).orderBy("_commit_version")
    prev = F.lag(F.struct("delivery_id", "hash_value", *BIZ)).over(win)
    pairs = w.withColumn("_p", prev).filter(F.col("_p").isNotNull())
    changed = any_differs([(F.col(c), F.col(f"_p.{c}")) for c in BIZ])
    return (pairs.filter(changed & (F.col("hash_value") == F.col("_p.hash_value")))
                 .select(K, "delivery_id", F.col("_p.delivery_id").alias("previous_delivery_id")))


def _run_count(spark: SparkSession, folder: str) -> int:
    return layers.landing_files(spark, folder).select("delivery_id").distinct().count()


def silver_as_of_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Silver as it stood after a commit version (default: the middle run), from the feed."""
    if version is None:
        version = (_run_count(spark, folder) + 1) // 2
    return upsert.state_as_of(layers.feed(spark, folder), CUSTOMER, version=version)


def silver_as_of_time(spark: SparkSession, folder: str, at=SILVER_AS_OF) -> DataFrame:
    """Silver as it stood at an instant, from the feed."""
    return upsert.state_as_of(layers.feed(spark, folder), CUSTOMER, at=at)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each key at the last version classified against the middle version."""
    runs = _run_count(spark, folder)
    feed = layers.feed(spark, folder)
    old = upsert.state_as_of(feed, CUSTOMER, version=(runs + 1) // 2)
    new = upsert.state_as_of(feed, CUSTOMER, version=runs)
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    j = new.join(o, new[K] == o[f"o_{K}"], "left")
    pairs = [(F.col(c), F.col(f"o_{c}")) for c in BIZ]
    status = (F.when(F.col(f"o_{K}").isNull(), "added")
               .when(differs(F.col("hash_value"), F.col("o_hash_value")), "changed")
               .otherwise("unchanged"))
    cols = F.when(status == "changed", changed_names(BIZ, pairs)) \
        .otherwise(F.array().cast("array<string>"))
    return j.select(K, status.alias("status"), cols.alias("changed_columns"))


def changed_columns_per_update(spark: SparkSession, folder: str) -> DataFrame:
    """Business columns that differ between each update's pre- and post-image."""
    feed = layers.feed(spark, folder)
    pre = feed.filter(F.col("_change_type") == "update_preimage") \
        .select(K, "_commit_version", *[F.col(c).alias(f"p_{c}") for c in ATTRS])
    post = feed.filter(F.col("_change_type") == "update_postimage")
    j = post.join(pre, [K, "_commit_version"])
    names = changed_names(ATTRS, [(F.col(c), F.col(f"p_{c}")) for c in ATTRS])
    return j.select(K, "_commit_version", F.explode(names).alias("column_name"))


def change_counts_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records, keyless records, winners, inserts, updates and unchanged keys."""
    runs = layers.runs(spark, folder)
    t = layers.bronze(spark, folder)
    per = t.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(K).isNull()).alias("rejected"),
        F.count_distinct(K).alias("winners"))
    feed = layers.feed(spark, folder)
    ch = feed.groupBy("_commit_version").agg(
        F.count_if(F.col("_change_type") == "insert").alias("inserts"),
        F.count_if(F.col("_change_type") == "update_postimage").alias("updates"))
    out = runs.join(per, "delivery_id", "left").join(ch, "_commit_version", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("records", "rejected", "winners", "inserts", "updates")]
    out = out.select("delivery_id", "delivered_at", "_commit_version", *counts)
    return out.withColumn("unchanged", F.col("winners") - F.col("inserts") - F.col("updates"))


def reverted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Post-images whose content hash equals an earlier, non-adjacent image of the key.

    Consecutive images of a key always differ in hash, so the latest earlier
    image with the same hash is found with a window over (key, hash): no
    pairs of images are formed.
    """
    feed = layers.feed(spark, folder).filter(
        F.col("_change_type").isin("insert", "update_postimage"))
    w = Window.partitionBy(K, "hash_value").orderBy("_commit_version")
    return (feed.withColumn("reverted_to_version", F.lag("_commit_version").over(w))
                .filter((F.col("_change_type") == "update_postimage") &
                        F.col("reverted_to_version").isNotNull())
                .select(K, "_commit_version", "reverted_to_version", "source_filename"))


def stale_resend_overwrites(spark: SparkSession, folder: str, marker: str = RESEND_MARK) -> DataFrame:
    """Silver updates applied from resent files, per file."""
    feed = layers.feed(spark, folder)
    return (feed.filter((F.col("_change_type") == "update_postimage") &
                        F.col("source_filename").contains(marker))
                .groupBy("source_filename")
                .agg(F.count(F.lit(1)).alias("updates"), F.count_distinct(K).alias("keys")))


def rows_from_run(spark: SparkSession, folder: str, stamp_text: str | None = None) -> DataFrame:
    """Silver rows last changed by one run, selected by its ISO-8601 time with offset.

    By default the run is the latest one: its time is written as
    ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` and read back as a timestamp, as a
    person copying the time into a lookup would.
    """
    s = layers.silver(spark, folder)
    if stamp_text is None:
        zone = spark.conf.get("spark.sql.session.timeZone")
        utc_wall = F.to_utc_timestamp(F.max("date_added"), zone)
        stamp_text = s.agg(F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                                    F.lit("+00:00"))).first()[0]
    return s.filter(F.col("date_added") == F.lit(stamp_text).cast("timestamp"))


def approx_acctbal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of balances per segment of current customers."""
    s = layers.silver(spark, folder).filter(F.col("c_acctbal").isNotNull())
    q = F.percentile_approx("c_acctbal", F.array(F.lit(0.5), F.lit(0.9)), 10000)
    return (s.groupBy("c_mktsegment")
             .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
             .select("c_mktsegment", "rows", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90")))


def export_csv_chunks(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Current customers in key order, split into ``chunk_<n>.csv`` files of ``size`` rows."""
    from ..session import work_folder
    from ..sources.csv_export import export_chunks
    out = work_folder(spark, "csv-chunks")
    return export_chunks(layers.silver(spark, folder), [K], BIZ, out, size)
