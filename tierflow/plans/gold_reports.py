"""Gold: the type 2 customer dimension, its history queries and integrity checks.

Each function takes a Spark session and a source (a folder of landing tables
or the ``Layout`` of an incremental load; see :mod:`tierflow.plans.layers`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.compare import any_differs, differs
from ..operators import scd2, upsert
from ..operators.segmented import running_sums
from ..operators.surrogate import assign_ids
from ..session import work_folder
from ..spec import CUSTOMER
from . import layers
from .silver_reports import one_row

K = CUSTOMER.key
ID = CUSTOMER.surrogate_col
BIZ = CUSTOMER.business
ATTRS = CUSTOMER.attributes
TEXT_COLUMNS = ["c_name", "c_address", "c_phone", "c_mktsegment", "c_comment", "c_email",
                "source_filename"]

# Instant of the "dimension as of time" report: 2025-03-15 12:00:00 UTC.
DIM_AS_OF = _dt.datetime(2025, 3, 15, 12, 0, 0, tzinfo=_dt.timezone.utc)
# Key looked up right after the duplicate check: the busiest customer.
LOOKUP_KEY = 7
# Customers whose history is shown, besides the most-changed other key.
HISTORY_KEYS = (7, 1000, 1001)


def gold_scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension after applying the silver change feed to the prior history."""
    return layers.gold(spark, folder)


def gold_rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension rebuilt in one pass from bronze winners and the prior history.

    Per key, run winners whose hash differs from the key's previous kept
    winner are the versions to apply; no silver table or feed is read.
    """
    winners = layers.winners(spark, folder)
    kept = upsert.changed_images(winners)
    return scd2.apply_changes(layers.dim_history(spark, folder),
                              kept.withColumn("_change_type", F.lit("insert")), feed_by_key=True)


def gold_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row of the dimension: counts, date range, widths and flag mismatches."""
    g = layers.gold(spark, folder, [K, "c_name", "c_address", "source_filename", "start_date", "end_date", "is_current"])
    main = g.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(K).alias("distinct_keys"),
        F.count_distinct("source_filename").alias("distinct_files"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.max(F.char_length("c_name")).cast("int").alias("max_name_length"),
        F.max(F.char_length("c_address")).cast("int").alias("max_address_length"),
        F.count_if(F.col("end_date").isNotNull()).alias("closed_rows"),
        F.count_if(F.col("end_date").isNull() & ~F.col("is_current")).alias("open_not_current"),
        F.count_if(F.col("end_date").isNotNull() & F.col("is_current")).alias("closed_but_current"))
    hist = g.groupBy(K).agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.count_if(F.col("_n") > 1).alias("keys_with_history"))
    return one_row(main, hist).select(
        "total_rows", "distinct_keys", "distinct_files", "keys_with_history", "first_start",
        "last_start", "max_name_length", "max_address_length", "closed_rows",
        "open_not_current", "closed_but_current")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and distinct files of bronze, silver and gold."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows"),
                      F.count_distinct(K).alias("distinct_keys"),
                      F.count_distinct("source_filename").alias("distinct_files"))
    return (counts(layers.bronze_table(spark, folder), "bronze")
            .unionByName(counts(layers.silver(spark, folder), "silver"))
            .unionByName(counts(layers.gold(spark, folder, [K, "source_filename"]), "gold")))


def time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Latest silver load and the span of dimension start and end times."""
    s = layers.silver(spark, folder).agg(F.max("date_added").alias("silver_last_added"))
    g = layers.gold(spark, folder, ["start_date", "end_date"]).agg(F.min("start_date").alias("gold_first_start"),
                                       F.max("start_date").alias("gold_last_start"),
                                       F.max("end_date").alias("gold_last_end"))
    return one_row(s, g)


def column_max_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Widest value of each text column of the dimension and how many rows reach it."""
    g = layers.gold(spark, folder, TEXT_COLUMNS)
    long = g.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("len"))
        for c in TEXT_COLUMNS])))
    per_len = long.filter(F.col("len").isNotNull()).groupBy("column_name", "len") \
        .agg(F.count(F.lit(1)).alias("n"))
    best = per_len.groupBy("column_name").agg(F.max(F.struct("len", "n")).alias("_b"))
    names = g.sparkSession.createDataFrame([(c,) for c in TEXT_COLUMNS], "column_name string")
    return (names.join(best, "column_name", "left")
                 .select("column_name", F.col("_b.len").cast("int").alias("max_length"),
                         F.coalesce(F.col("_b.n"), F.lit(0)).cast("bigint").alias("longest_rows")))


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` dimension rows with the smallest surrogate ids."""
    return layers.gold(spark, folder).orderBy(ID).limit(n)


def new_column_propagation(spark: SparkSession, folder: str, column: str = "c_email") -> DataFrame:
    """Whether a column added by later files reached each layer, and how often it is filled."""
    def stats(df: DataFrame, name: str) -> DataFrame:
        has = column in df.columns
        filled = F.count_if(F.col(column).isNotNull()) if has else F.lit(0).cast("bigint")
        return df.agg(F.lit(name).alias("layer"), F.lit(has).alias("has_column"),
                      filled.alias("filled_rows"), F.count(F.lit(1)).alias("rows"))
    return (stats(layers.bronze_table(spark, folder), "bronze")
            .unionByName(stats(layers.silver(spark, folder), "silver"))
            .unionByName(stats(layers.gold(spark, folder, [column]), "gold")))


def lookup_key(spark: SparkSession, folder: str, key: int = LOOKUP_KEY) -> DataFrame:
    """One key in silver and in the dimension, side by side."""
    cols = [K, "c_name", "c_acctbal", "c_mktsegment", "source_filename"]
    s = (layers.silver(spark, folder).filter(F.col(K) == F.lit(key))
         .select(F.lit("silver").alias("layer"), F.lit(None).cast("bigint").alias(ID), *cols,
                 F.col("date_added").alias("start_date"),
                 F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current")))
    g = (layers.gold(spark, folder).filter(F.col(K) == F.lit(key))
         .select(F.lit("gold").alias("layer"), ID, *cols, "start_date", "end_date", "is_current"))
    return s.unionByName(g)


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Versions opened from the feed with their new surrogate ids."""
    hist_max = layers.dim_history(spark, folder).agg(F.max(ID)).first()[0] or 0
    return (layers.gold(spark, folder, [K, "start_date", ID]).filter(F.col(ID) > F.lit(hist_max))
            .select(K, "start_date", ID))


def _position(df: DataFrame, order: list, col: str = "position") -> DataFrame:
    return df.withColumn(col, F.row_number().over(Window.partitionBy(K).orderBy(*order)))


def customer_history_for_keys(spark: SparkSession, folder: str,
                              keys: tuple[int, ...] = HISTORY_KEYS) -> DataFrame:
    """Full history of chosen keys and of the most-changed other key, in key and time order."""
    g = layers.gold(spark, folder)
    exclude = keys[0] if keys else None
    top = (g.filter(F.col(K) != F.lit(exclude)).groupBy(K).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min_by(K, F.struct(-F.col("_n"), F.col(K))).alias("_k")))
    wanted = g.sparkSession.createDataFrame([(int(k),) for k in keys], f"{K} bigint") \
        .unionByName(top.select(F.col("_k").alias(K))).distinct()
    rows = g.join(F.broadcast(wanted), K).select(*CUSTOMER.gold_columns())
    return _position(rows, ["start_date", ID]).withColumn("position", F.col("position").cast("int"))


def closed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Superseded dimension rows with their rank by (key, end time, id)."""
    closed = layers.gold(spark, folder).filter(F.col("end_date").isNotNull())
    return assign_ids(closed, [K, "end_date", ID], "position")


def versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several versions, most-changed first."""
    per = (layers.gold(spark, folder, [K, "is_current"]).groupBy(K)
           .agg(F.count(F.lit(1)).alias("versions"),
                F.count_if("is_current").alias("current_rows"))
           .filter(F.col("versions") > 1))
    return assign_ids(per, [F.col("versions").desc(), F.col(K).asc()], "rank") \
        .select(K, "versions", "current_rows", "rank")


def dim_as_of_time(spark: SparkSession, folder: str, at=DIM_AS_OF) -> DataFrame:
    """Dimension rows valid at an instant (flags ignored)."""
    t = F.lit(at).cast("timestamp")
    g = layers.gold(spark, folder)
    return g.filter((F.col("start_date") <= t) &
                    (F.col("end_date").isNull() | (F.col("end_date") > t)))


def scd2_flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored dimension whose current flag contradicts their end date."""
    h = layers.checked_dimension(spark, folder)
    return h.agg(
        F.count_if(F.col("end_date").isNull() & ~F.col("is_current")).alias("open_not_current"),
        F.count_if(F.col("end_date").isNotNull() & F.col("is_current")).alias("closed_but_current"))


def scd2_interval_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key history defects of the stored dimension: several current rows, gaps, overlaps."""
    h = layers.checked_dimension(spark, folder)
    w = Window.partitionBy(K).orderBy("start_date", ID)
    h = (h.withColumn("_next", F.lead("start_date").over(w))
          .withColumn("_has_next", F.lead(ID).over(w).isNotNull())
          .withColumn("_currents", F.count_if("is_current").over(Window.partitionBy(K))))
    multi = h.filter(F.col("is_current") & (F.col("_currents") > 1)) \
        .select(K, ID, F.lit("multiple_current").alias("issue"))
    gap = h.filter(F.col("_has_next") & F.col("end_date").isNotNull() &
                   (F.col("end_date") < F.col("_next"))) \
        .select(K, ID, F.lit("gap").alias("issue"))
    overlap = h.filter(F.col("_has_next") & (F.col("end_date").isNull() |
                                             (F.col("end_date") > F.col("_next")))) \
        .select(K, ID, F.lit("overlap").alias("issue"))
    return multi.unionByName(gap).unionByName(overlap)


def silver_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Silver keys without exactly one current dimension row equal on business columns."""
    s = layers.silver(spark, folder)
    cur = (layers.gold(spark, folder, [*BIZ, "is_current"]).filter("is_current").groupBy(K)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.first(F.struct(*ATTRS)).alias("_g")))
    j = s.join(cur, K, "left")
    differ = F.lit(False)
    for c in ATTRS:
        differ = differ | differs(F.col(c), F.col(f"_g.{c}"))
    issue = (F.when(F.col("_n").isNull(), "no_current")
              .when(F.col("_n") > 1, "several_current")
              .when(differ, "differs"))
    return j.select(K, issue.alias("issue")).filter(F.col("issue").isNotNull())


def silver_gold_as_of_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per change-feed version: silver keys then, and how many agreed with the dimension of that moment.

    Groups are those of ``silver_gold_reconciliation``.  A key can only change
    groups when the feed has a change for it, so each change adds to one group
    and takes from another, and running totals over the versions give the rest.
    """
    biz = F.struct(*ATTRS)
    before = (layers.dim_history(spark, folder).filter("is_current").groupBy(K)
              .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("start_date", ID, biz.alias("b")))["b"].alias("_first")))
    changes = (layers.feed(spark, folder).filter(F.col("_change_type").isin(*scd2.OPENING_TYPES))
               .select(K, "_commit_version", "_commit_timestamp", *ATTRS).join(before, K, "left"))
    by_version = Window.partitionBy(K).orderBy("_commit_version")
    previous = F.coalesce(F.lag(biz).over(by_version), F.col("_first"))
    changes = changes.withColumn("_previous", previous)
    opens = F.col("_previous").isNull() | any_differs([(F.col(c), F.col(f"_previous.{c}")) for c in ATTRS])
    changes = changes.withColumn("_opened", F.last(F.when(opens, biz), ignorenulls=True).over(by_version))
    # Once a version was opened it is the key's only current row.
    changes = (changes.withColumn("_current", F.coalesce("_opened", "_first"))
               .withColumn("_n", F.when(F.col("_opened").isNotNull(), 1).otherwise(F.coalesce("_n", F.lit(0)))))
    group = (F.when(F.col("_n") == 0, "no_current").when(F.col("_n") > 1, "several_current")
              .when(any_differs([(F.col(c), F.col(f"_current.{c}")) for c in ATTRS]), "differs").otherwise("matching"))
    moves = changes.withColumn("_to", group).withColumn("_from", F.lag("_to").over(by_version))
    groups = ("matching", "no_current", "several_current", "differs")
    steps = moves.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("_commit_timestamp"), F.count_if(F.col("_from").isNull()).alias("silver_keys"),
        *((F.count_if(F.col("_to") == g) - F.count_if(F.col("_from") == g)).alias(g) for g in groups))
    totals = running_sums(steps.withColumn("_all", F.lit(0)), "_all", ["_commit_version"], ["silver_keys", *groups])
    return totals.drop("_all")


def _consecutive(spark: SparkSession, folder: str, attributes: list[str] = ATTRS) -> DataFrame:
    """Attributes of each dimension row and of the previous row of its key (by start time, then id)."""
    g = layers.gold(spark, folder, [K, ID, "start_date", *attributes])
    w = Window.partitionBy(K).orderBy("start_date", ID)
    return g.withColumn("_prev", F.lag(F.struct(*attributes)).over(w)).filter(F.col("_prev").isNotNull())


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between market segments across consecutive versions."""
    p = _consecutive(spark, folder, ["c_mktsegment"])
    moved = p.filter(differs(F.col("c_mktsegment"), F.col("_prev.c_mktsegment")))
    return (moved.groupBy(F.col("_prev.c_mktsegment").alias("from_segment"),
                          F.col("c_mktsegment").alias("to_segment"))
                 .agg(F.count(F.lit(1)).alias("transitions"),
                      F.count_distinct(K).alias("customers")))


def attribute_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each business column changes between consecutive versions."""
    p = _consecutive(spark, folder)
    long = p.select(K, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 differs(F.col(c), F.col(f"_prev.{c}")).alias("changed"))
        for c in ATTRS])))
    per = long.groupBy("column_name").agg(
        F.count_if("changed").alias("changes"),
        F.count_distinct(F.when(F.col("changed"), F.col(K))).alias("keys"))
    names = spark.createDataFrame([(c,) for c in ATTRS], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"))


def version_lifetime_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest validity, in days, of closed versions per market segment."""
    g = layers.gold(spark, folder, ["c_mktsegment", "start_date", "end_date"]).filter(
        F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    days = (F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(86400.0 * 1e6)
    return (g.groupBy("c_mktsegment")
             .agg(F.count(F.lit(1)).alias("closed_versions"),
                  F.avg(days).alias("avg_days"), F.max(days).alias("max_days")))


def current_customers_by_region(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Current customers and balances per region and nation (those two from ``tables`` for a load)."""
    g = layers.gold(spark, folder, [K, "c_nationkey", "c_acctbal", "is_current"]).filter("is_current")
    nation = layers.side_table(spark, folder, "nation", tables).select(
        F.col("n_nationkey").cast("int").alias("c_nationkey"), "n_name", "n_regionkey")
    region = layers.side_table(spark, folder, "region", tables).select(
        F.col("r_regionkey").alias("n_regionkey"), "r_name")
    j = g.join(nation, "c_nationkey", "left").join(region, "n_regionkey", "left")
    return (j.groupBy(F.coalesce("r_name", F.lit("UNKNOWN")).alias("r_name"),
                      F.coalesce("n_name", F.lit("UNKNOWN")).alias("n_name"))
             .agg(F.count_distinct(K).alias("customers"), F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum("c_acctbal"), F.lit(0.0)).alias("total_acctbal"),
                  F.avg("c_acctbal").alias("avg_acctbal")))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the required columns of silver, gold and the prior dimension."""
    def nulls(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).isNull().alias("_null")) for c in cols]))) \
            .groupBy("table_name", "column_name").agg(F.count_if("_null").alias("null_count"))
    gold_req = CUSTOMER.required("gold")
    return (nulls(layers.silver(spark, folder), "silver", CUSTOMER.required("silver"))
            .unionByName(nulls(layers.gold(spark, folder, gold_req), "gold", gold_req))
            .unionByName(nulls(layers.dim_history(spark, folder), "dim_customer_hist",
                               gold_req)))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, per table."""
    def dupes(df: DataFrame, name: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(key).cast("bigint").alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .filter(F.col("key_value").isNull() | (F.col("rows") > 1))
                  .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    return (dupes(layers.silver(spark, folder), "silver", K)
            .unionByName(dupes(layers.gold(spark, folder, [ID]), "gold", ID))
            .unionByName(dupes(layers.dim_history(spark, folder), "dim_customer_hist", ID)))


def _opened_versions(spark: SparkSession, folder: str, gold: DataFrame) -> DataFrame:
    """The versions of the dimension ``gold`` that load runs opened, each with its run.

    A version's source file belongs to one run, which tells runs apart even
    where they share a time.
    """
    hist_max = layers.dim_history(spark, folder).agg(F.max(ID)).first()[0] or 0
    run_of = (layers.landing_files(spark, folder).join(layers.runs(spark, folder).drop("delivered_at"), "delivery_id")
              .select(F.col("file_name").alias("source_filename"), "delivery_id", "_commit_version"))
    return gold.filter(F.col(ID) > F.lit(hist_max)).join(run_of, "source_filename")


OPENED_COLUMNS = [ID, K, "source_filename", "start_date", "end_date"]


def gold_changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: dimension versions it opened and rows it closed.

    A run closes the rows that end when it opens the customer's next version;
    runs that changed nothing report zeros.
    """
    gold = layers.gold(spark, folder, OPENED_COLUMNS)
    opened = _opened_versions(spark, folder, gold)
    per_run = opened.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("opened"), F.count_distinct(K).alias("keys"))
    # Of the versions that start when a row ends, the first one after the row's own closes it.
    openers = opened.select(F.col(K), F.col("start_date").alias("end_date"), F.col("_commit_version").alias("_closer"), "delivery_id")
    own = opened.select(ID, F.col("_commit_version").alias("_own"))
    closed = (gold.filter(F.col("end_date").isNotNull()).select(ID, K, "end_date")
              .join(own, ID, "left").join(openers, [K, "end_date"])
              .filter(F.col("_closer") > F.coalesce("_own", F.lit(0)))
              .groupBy(ID).agg(F.min(F.struct("_closer", "delivery_id")).alias("_by"))
              .groupBy(F.col("_by.delivery_id").alias("delivery_id")).agg(F.count(F.lit(1)).alias("closed")))
    out = layers.runs(spark, folder).join(per_run, "delivery_id", "left").join(closed, "delivery_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("delivery_id", "_commit_version", "delivered_at",
                      F.coalesce("opened", zero).alias("opened"),
                      F.coalesce("keys", zero).alias("keys"),
                      F.coalesce("closed", zero).alias("closed"))


def dim_as_of_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The dimension as it stood after a change-feed version (default: the middle run).

    The prior history with the feed applied up to that version; it matches
    silver as of the same version, which makes the two layers auditable
    against each other at any point of their history.
    """
    if version is None:
        runs = layers.landing_files(spark, folder).select("delivery_id").distinct().count()
        version = (runs + 1) // 2
    feed = layers.feed(spark, folder).filter(F.col("_commit_version") <= F.lit(version))
    return scd2.apply_changes(layers.dim_history(spark, folder), feed, feed_by_key=not layers.is_load(folder))


def customer_change_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per load run: versions it opened and their delay from source extract to the dimension.

    A version's latency is its start (the delivery time) minus the extract
    stamp in its source file name (``customer_<yyyymmdd>_<hhmmss>_...``, UTC),
    in hours; late resends show up as long delays.
    """
    text = F.regexp_extract("source_filename", r"customer_([0-9]{8}_[0-9]{6})", 1)
    extract_at = F.to_timestamp(F.concat(text, F.lit("+0000")), "yyyyMMdd_HHmmssZ")
    hours = (F.unix_micros("start_date") - F.unix_micros(extract_at)) / F.lit(3.6e9)
    opened = (_opened_versions(spark, folder, layers.gold(spark, folder, OPENED_COLUMNS)).withColumn("_h", hours)
               .groupBy("delivery_id")
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.avg("_h").alias("avg_latency_hours"),
                    F.max("_h").alias("max_latency_hours")))
    return (layers.runs(spark, folder).join(opened, "delivery_id")
                .select("delivery_id", "_commit_version", "delivered_at", "versions",
                        "avg_latency_hours", "max_latency_hours"))


def _utc_date(at) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def _utc_midnight(day) -> Column:
    return F.timestamp_seconds(F.unix_date(day) * 86400)


def monthly_customer_snapshot(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Customers and balances per region and segment at the start of every month of the history.

    A customer counts once per month, with the version that was valid at that
    instant (the latest to start, then the highest id).  Versions are spread
    over the months they cover, and the table is written to the shared folder.
    """
    g = layers.gold(spark, folder, [ID, K, "c_nationkey", "c_mktsegment", "c_acctbal", "start_date", "end_date"])
    month = F.trunc(_utc_date("start_date"), "month")
    span = g.agg(F.min("start_date").alias("_from"), F.max("start_date").alias("_to")).first()
    first = F.when(_utc_midnight(month) == F.col("start_date"), month).otherwise(F.add_months(month, 1))
    # An end date is exclusive: a version that ends as a month starts is not in its snapshot.
    until = F.least(F.coalesce(F.col("end_date") - F.expr("INTERVAL 1 MICROSECOND"), F.lit(span["_to"])), F.lit(span["_to"]))
    valid = g.withColumn("_first", first).withColumn("_until", _utc_date(until)).filter("_first <= _until")
    each = valid.withColumn("_month", F.explode(F.sequence("_first", "_until", F.expr("INTERVAL 1 MONTH")))) \
        .withColumn("snapshot_at", _utc_midnight("_month"))
    chosen = each.groupBy("snapshot_at", K).agg(
        F.max(F.struct("start_date", ID, "c_nationkey", "c_mktsegment", "c_acctbal")).alias("_v"))
    nation = layers.side_table(spark, folder, "nation", tables).select(
        F.col("n_nationkey").cast("int").alias("c_nationkey"), F.col("n_regionkey").alias("r_regionkey"))
    region = layers.side_table(spark, folder, "region", tables).select("r_regionkey", "r_name")
    rows = (chosen.select("snapshot_at", "_v.*").join(nation.join(region, "r_regionkey"), "c_nationkey", "left")
            .groupBy("snapshot_at", F.coalesce("r_name", F.lit("UNKNOWN")).alias("r_name"), "c_mktsegment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("c_acctbal"), F.lit(0.0)).alias("total_acctbal")))
    path = work_folder(spark, "monthly-snapshot")
    rows.write.parquet(path)
    return spark.read.parquet(path)
