"""The incremental layered load as three Structured Streaming queries.

* **bronze** follows the delivery manifest (one small Parquet file per
  delivery, published after its CSV files are in place).  Each micro-batch
  reads the new deliveries' CSV files, binding columns by header name, types
  them, and appends one bronze batch folder.
* **silver** follows bronze.  Each micro-batch splits its rows into runs
  (deliveries, in load order), folds them into the current rows of the keys
  it touches in one pass and publishes the change feed batch.  Silver is that
  feed on top of a base snapshot compacted every few batches.
* **gold** follows the change feed and applies it to the dimension.  Rows
  that are closed and no longer current never change again, so they are
  appended once to ``closed/``; the open rows of the touched keys are written
  as a delta over a base compacted every few batches.

Every batch writes to ``.../batch=N`` or ``.../v=N`` through a staging folder
and a rename, skipping outputs that exist.  With the streaming checkpoint
this gives exactly-once results: a batch replayed after a failure between its
write and the checkpoint commit finds its output and does nothing.

Layout under one root.  Layer data, progress (streaming checkpoints) and
saved schemas live together in one *generation* folder, so a full refresh
switches every layer to a fresh generation at once and can never mix new
progress with old rows::

    landing/                 CSV files (delivered)
    manifest/                one Parquet file per delivery
    gen=G/runs/batch=N/      each delivery's run number and time, given once
    gen=G/bronze/data/batch=N/     gen=G/bronze/_checkpoint  gen=G/bronze/_schemas
    gen=G/silver/base/v=N/         gen=G/silver/_checkpoint
    gen=G/change_feed/data/batch=N/
    gen=G/quarantine/data/batch=N/
    gen=G/gold/open/base/v=N/  gen=G/gold/open/delta/batch=N/
    gen=G/gold/closed/batch=N/  gen=G/gold/closed_seg/seg=N/  gen=G/gold/meta/v=N/
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import scd2, upsert
from ..sources import landing
from ..spec import CUSTOMER, EntitySpec
from . import storage

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
])


# One row per load run: its delivery, its number in order of arrival and its time.
RUN_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("_commit_version", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

# Names that the loads use for themselves beside the layer columns.
OWN_NAMES = ("batch", "delivery_id", "delivered_at", "line_no", "records")


# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


@dataclass(frozen=True)
class Layout:
    """Folders of one load root and generation."""

    root: str
    generation: int = 1
    spec: EntitySpec = CUSTOMER

    def p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), f"gen={self.generation}", *parts])

    @property
    def landing(self) -> str:
        return self.root.rstrip("/") + "/landing"

    @property
    def manifest(self) -> str:
        return self.root.rstrip("/") + "/manifest"

    @property
    def found_files(self) -> str:
        """Manifest entries that this generation wrote itself while following the landing folder."""
        return self.p("manifest")

    def data(self, layer: str) -> str:
        return self.p(layer, "data")

    def checkpoint(self, layer: str) -> str:
        return self.p(layer, "_checkpoint")

    def staging(self, layer: str) -> str:
        return self.p(layer, "_staging")

    @property
    def schemas(self) -> str:
        return self.p("bronze", "_schemas")

    @property
    def runs(self) -> str:
        return self.p("runs")


def _required(df: DataFrame, cols: list[str], table: str) -> DataFrame:
    """Fail the write job on a NULL in a required column, before anything is published."""
    out = []
    for c in df.columns:
        if c in cols:
            msg = f"NULL in required column {table}.{c}"
            out.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(msg)))
                        .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    out = []
    for name in storage.list_names(spark, folder):
        if name.startswith(prefix + "="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def _latest_before(spark: SparkSession, folder: str, prefix: str, bound: int | None) -> int | None:
    vs = [v for v in _versions(spark, folder, prefix) if bound is None or v < bound]
    return vs[-1] if vs else None


# ---------------------------------------------------------------- bronze
def _saved_headers(spark: SparkSession, layout: Layout) -> list[dict]:
    """The header versions seen so far, in order of arrival."""
    docs = [doc for name in storage.list_names(spark, layout.schemas) if name.endswith(".json")
            for doc in storage.read_json(spark, f"{layout.schemas}/{name}")]
    return sorted(docs, key=lambda d: (d["position"], d["header"]))


def _save_headers(spark: SparkSession, layout: Layout, headers: set[str]) -> None:
    """Save the new header versions in one file, so later runs and layers know their columns."""
    storage.mkdirs(spark, layout.schemas)
    known = {d["header"] for d in _saved_headers(spark, layout)}
    types = dict(layout.spec.columns)
    new = [{"header": h, "position": position,
            "columns": [{"name": c, "type": types.get(c, "string")} for c in h.split(",")]}
           for position, h in enumerate(sorted(headers - known), len(known))]
    if new:
        name = hashlib.sha1(new[0]["header"].encode("utf-8")).hexdigest() + ".json"
        storage.write_json(spark, f"{layout.schemas}/{name}", new)


def widened(spark: SparkSession, layout: Layout) -> Layout:
    """The layout with every column that a header has named so far.

    Columns that the spec does not declare are text and follow the declared
    ones in order of arrival.  A name that a layer table cannot take (one it
    uses itself, or one with other characters than letters, digits and
    underscores) gets no column; bronze keeps its values in the rescued data.
    """
    taken = {c.lower() for layer in ("bronze", "silver", "change_feed", "gold")
             for c in layout.spec.schema(layer).fieldNames()} | set(OWN_NAMES)
    extra = []
    for doc in _saved_headers(spark, layout):
        for name in (c["name"] for c in doc["columns"]):
            if name.lower() not in taken and re.fullmatch(r"[A-Za-z]\w*", name):
                taken.add(name.lower())
                extra.append((name, "string"))
    if not extra:
        return layout
    return replace(layout, spec=replace(layout.spec, columns=layout.spec.columns + tuple(extra)))


def _check_columns(df: DataFrame, layout: Layout) -> None:
    """Stop a stream that started before a new column arrived; its next start reads the column."""
    missing = [c for c in layout.spec.business if c not in df.columns]
    if missing:
        raise RuntimeError(f"new columns arrived ({', '.join(missing)}); start the stream again")


def read_runs(spark: SparkSession, layout: Layout) -> DataFrame:
    """The load runs: ``delivery_id``, ``_commit_version`` and the run's time."""
    storage.mkdirs(spark, layout.runs)
    return spark.read.schema(RUN_SCHEMA).parquet(layout.runs).select(*RUN_SCHEMA.fieldNames())


def _number_runs(spark: SparkSession, layout: Layout, entries: list[dict], batch_id: int) -> None:
    """Give a batch's deliveries the next run numbers; they never change afterwards.

    Deliveries that arrive together are taken in ``(delivered_at,
    delivery_id)`` order.  A run's time is the latest delivery time that has
    arrived so far, so a late delivery never dates a change before an earlier run.
    """
    target = f"{layout.runs}/batch={batch_id}"
    if storage.exists(spark, target):
        return
    last = read_runs(spark, layout).agg(F.max("_commit_version").alias("number"),
                                        F.max("delivered_at").alias("time")).first()
    number, time = last["number"] or 0, last["time"]
    starts: dict = {}
    for e in entries:
        starts[e["delivery_id"]] = min(e["delivered_at"], starts.get(e["delivery_id"], e["delivered_at"]))
    rows = []
    for delivery_id, at in sorted(starts.items(), key=lambda d: (d[1], d[0])):
        number, time = number + 1, at if time is None else max(time, at)
        rows.append((delivery_id, number, time))
    storage.publish(spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1), target, layout.staging("runs"))


def _load_files(spark: SparkSession, layout: Layout, entries: list[dict], batch_id: int) -> None:
    """Number the runs of some delivered files and publish their bronze rows."""
    if not entries:
        return
    _save_headers(spark, layout, {e["header"] for e in entries})
    _number_runs(spark, layout, entries, batch_id)
    spec = widened(spark, layout).spec
    seen = {c["name"] for d in _saved_headers(spark, layout) for c in d["columns"]}
    typed = landing.type_records(landing.read_csv_files(spark, layout.landing, entries, spec), spec)
    keep = [c for c in spec.bronze_columns() if c not in spec.business or c in seen]
    storage.publish(typed.select(*keep), f"{layout.data('bronze')}/batch={batch_id}", layout.staging("bronze"))


def bronze_batch(layout: Layout):
    """The ``foreachBatch`` function of the bronze load."""
    def run(manifest_df: DataFrame, batch_id: int) -> None:
        spark = manifest_df.sparkSession
        if not storage.exists(spark, f"{layout.data('bronze')}/batch={batch_id}"):
            _load_files(spark, layout, [r.asDict() for r in manifest_df.collect()], batch_id)

    return run


def _utc_now():
    import datetime as _dt
    return _dt.datetime.now(_dt.timezone.utc)


def bronze_files_batch(layout: Layout, clock=None):
    """The ``foreachBatch`` function of the bronze load that follows the landing folder.

    Without a delivery manifest, each micro-batch of new files is one load
    run (``delivery_id`` = batch id + 1), stamped with one clock reading for
    the whole batch.  The batch first publishes its own manifest entry (the
    files, the run, the time and each file's header), so a replay reuses the
    same time, and silver and gold run unchanged on top.
    """
    now = clock or _utc_now

    def run(files_df: DataFrame, batch_id: int) -> None:
        spark = files_df.sparkSession
        target = f"{layout.data('bronze')}/batch={batch_id}"
        entry = f"{layout.found_files}/run_{batch_id:010d}.parquet"
        if not storage.exists(spark, entry):
            paths = [r["path"] for r in files_df.select("path").collect()]
            if not paths:
                return
            stamp = now()
            heads = landing.file_headers(spark, paths).select(
                "file_name", F.lit(batch_id + 1).cast("bigint").alias("delivery_id"),
                F.lit(stamp).cast("timestamp").alias("delivered_at"), "header")
            storage.publish_file(heads.select(*MANIFEST_SCHEMA.fieldNames()), entry,
                                 layout.staging("manifest"))
        if storage.exists(spark, target):
            return
        entries = [r.asDict() for r in spark.read.schema(MANIFEST_SCHEMA).parquet(entry).collect()]
        _load_files(spark, layout, entries, batch_id)

    return run


# ---------------------------------------------------------------- silver
def read_manifest(spark: SparkSession, layout: Layout) -> DataFrame:
    """The delivered files that this generation loads: listed by the sender, or found by itself."""
    found = storage.exists(spark, layout.found_files)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(layout.found_files if found else layout.manifest)


# Silver is log-structured: a compacted base (``silver/base/v=N`` holds the
# table after batch N) plus the change feed of the batches after it.  A batch
# reads only the current rows of the keys it touches and writes only its feed,
# so its cost follows the changes, not the table; every ``COMPACT_EVERY``
# batches the base is rewritten so reads stay short.
COMPACT_EVERY = 8


def _feed_batches(spark: SparkSession, layout: Layout, after: int,
                  before: int | None) -> DataFrame | None:
    """Change-feed rows of the batches b with ``after < b < before``."""
    folder = layout.data("change_feed")
    batches = [b for b in _versions(spark, folder, "batch")
               if b > after and (before is None or b < before)]
    if not batches:
        return None
    return spark.read.schema(layout.spec.schema("change_feed")).parquet(
        *[f"{folder}/batch={b}" for b in batches])


def silver_state(spark: SparkSession, layout: Layout, before: int | None = None,
                 keys: DataFrame | None = None) -> DataFrame | None:
    """Silver as left by the batches before ``before`` (all when None), or None.

    The latest row per key over the base and the newer feed images; with
    ``keys`` only those keys are read (a semi-join applied before the
    per-key reduction, so untouched rows are scanned but never shuffled).
    """
    spec = layout.spec
    cols = spec.silver_columns()
    base_v = _latest_before(spark, layout.p("silver", "base"), "v", before)
    parts = []
    if base_v is not None:
        base = spark.read.schema(spec.schema("silver")).parquet(
            layout.p("silver", "base", f"v={base_v}"))
        parts.append(base.withColumn("_rank", F.lit(0).cast("bigint")))
    recent = _feed_batches(spark, layout, -1 if base_v is None else base_v, before)
    if recent is not None:
        images = recent.filter(F.col("_change_type").isin("insert", "update_postimage"))
        parts.append(images.select(*cols, F.col("_commit_version").alias("_rank")))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if keys is not None:
        rows = rows.join(keys, spec.key, "left_semi")
    rest = [c for c in cols if c != spec.key]
    latest = rows.groupBy(spec.key).agg(F.max(F.struct("_rank", *rest)).alias("_w"))
    return latest.select(spec.key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def compact_silver(spark: SparkSession, layout: Layout, batch_id: int,
                   every: int = COMPACT_EVERY) -> bool:
    """Write ``silver/base/v=batch_id`` when ``every`` batches passed since the last base."""
    last = _latest_before(spark, layout.p("silver", "base"), "v", None)
    due = (batch_id + 1 >= every) if last is None else (batch_id - last >= every)
    if not due:
        return False
    state = silver_state(spark, layout, before=batch_id + 1)
    if state is None:
        return False
    return storage.publish(_required(state, layout.spec.required("silver"), "silver"),
                           layout.p("silver", "base", f"v={batch_id}"), layout.staging("silver"))


def silver_batch(layout: Layout, compact_every: int = COMPACT_EVERY, hash_mode: str = "legacy"):
    """The ``foreachBatch`` function of the silver load (with its change feed).

    ``hash_mode`` "legacy" keeps the hash compatible with existing silver
    tables; "safe" uses the unambiguous hash, which sees a value moving
    between columns.  Keep one mode for the life of a table.
    """
    load = layout

    def run(bronze_df: DataFrame, batch_id: int) -> None:
        spark = bronze_df.sparkSession
        layout = widened(spark, load)
        spec = layout.spec
        _check_columns(bronze_df, layout)
        feed_target = f"{layout.data('change_feed')}/batch={batch_id}"
        if not storage.exists(spark, feed_target):
            manifest = read_manifest(spark, layout)
            runs = read_runs(spark, layout)
            # The rows are read again for each step, which needs few of their columns; only the list of files is kept.
            files = manifest.select(F.col("file_name").alias(spec.source_col), "delivery_id") \
                .persist(StorageLevel.MEMORY_AND_DISK)
            rows = bronze_df.drop("batch").join(files, spec.source_col)
            try:
                keyless = rows.filter(F.col(spec.key).isNull())
                storage.publish(keyless, f"{layout.data('quarantine')}/batch={batch_id}",
                                layout.staging("quarantine"))
                winners = upsert.run_winners(rows, runs, spec, hash_mode=hash_mode)
                touched = rows.filter(F.col(spec.key).isNotNull()).select(spec.key).distinct()
                current = silver_state(spark, layout, before=batch_id, keys=touched)
                _, feed = upsert.fold_runs(current, winners, spec)
                storage.publish(_required(feed, spec.required("silver"), "change_feed"),
                                feed_target, layout.staging("change_feed"))
            finally:
                files.unpersist()
        compact_silver(spark, layout, batch_id, compact_every)

    return run


# ---------------------------------------------------------------- gold
# Gold is split by mutability.  Rows that are closed and no longer current
# never change again: each batch appends them to ``closed/batch=N``.  The open
# rows (about one per key) are log-structured like silver: a compacted base
# ``open/base/v=N`` plus, per batch, ``open/delta/batch=N`` holding every open
# row of the keys that batch touched; for each key the newest delta (else the
# base) holds its open rows.  ``meta/v=N`` (the highest id) commits batch N.
def _open_rows(spark: SparkSession, layout: Layout, before: int | None,
               keys: DataFrame | None = None) -> DataFrame:
    """The open dimension rows after the batches before ``before``."""
    schema = layout.spec.schema("gold")
    key = layout.spec.key
    base_v = _latest_before(spark, layout.p("gold", "open", "base"), "v", before)
    if base_v is None:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(layout.p("gold", "open", "base", f"v={base_v}"))
             .withColumn("_rank", F.lit(base_v).cast("bigint"))]
    folder = layout.p("gold", "open", "delta")
    for b in _versions(spark, folder, "batch"):
        if b > base_v and (before is None or b < before):
            parts.append(spark.read.schema(schema).parquet(f"{folder}/batch={b}")
                         .withColumn("_rank", F.lit(b).cast("bigint")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if keys is not None:
        rows = rows.join(keys, key, "left_semi")
    if len(parts) == 1:
        return rows.drop("_rank")
    newest = F.max("_rank").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).filter(F.col("_rank") == F.col("_newest")) \
        .drop("_rank", "_newest")


def gold_state(spark: SparkSession, layout: Layout,
               before: int | None = None) -> tuple[DataFrame, int, int] | None:
    """(open rows, highest id, version) of the latest gold batch before ``before``."""
    v = _latest_before(spark, layout.p("gold", "meta"), "v", before)
    if v is None:
        return None
    max_id = spark.read.parquet(layout.p("gold", "meta", f"v={v}")).first()["max_id"]
    return _open_rows(spark, layout, v + 1), int(max_id), v


def _frozen():
    """Rows that can never change again: closed and not current."""
    return F.col("end_date").isNotNull() & ~F.col("is_current")


def _publish_gold(layout: Layout, rows: DataFrame, version: int, max_id: int,
                  open_target: str) -> None:
    """Append frozen rows, write the open rows to ``open_target``, then commit the batch.

    ``max_id`` is the highest id before the batch.  ``rows`` are read three
    times, so their costly steps should be held by the caller.
    """
    spark, spec = rows.sparkSession, layout.spec
    required = spec.required("gold")
    # Counting the required columns finds a NULL in any row before the first one is published.
    top = _required(rows, required, "gold").agg(F.max(spec.surrogate_col), *[F.count(c) for c in required]).first()[0]
    storage.publish(rows.filter(_frozen()), layout.p("gold", "closed", f"batch={version}"),
                    layout.staging("gold"))
    storage.publish(rows.filter(~_frozen()), open_target, layout.staging("gold"))
    meta = spark.createDataFrame([(max(int(max_id), top or 0),)], "max_id bigint")
    storage.publish(meta.coalesce(1), layout.p("gold", "meta", f"v={version}"),
                    layout.staging("gold"))


def seed_gold(spark: SparkSession, layout: Layout, history: DataFrame) -> None:
    """Start the dimension from its prior history (version 0), once."""
    if storage.exists(spark, layout.p("gold", "meta", "v=0")):
        return
    spec = layout.spec
    hist = history.select(*[
        (F.col(f.name) if f.name in history.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema("gold").fields])
    _publish_gold(layout, hist, 0, 0, layout.p("gold", "open", "base", "v=0"))


def _closed_dirs(spark: SparkSession, layout: Layout, version: int) -> list[str]:
    """Folders of the closed rows up to gold ``version``: merged segments, then newer batches.

    Segment ``seg=S`` holds the closed batches after the previous segment up
    to S, so the segments at or below ``version`` cover a prefix of batches.
    """
    segs = [v for v in _versions(spark, layout.p("gold", "closed_seg"), "seg") if v <= version]
    last = segs[-1] if segs else -1
    dirs = [layout.p("gold", "closed_seg", f"seg={v}") for v in segs]
    dirs += [layout.p("gold", "closed", f"batch={b}")
             for b in _versions(spark, layout.p("gold", "closed"), "batch") if last < b <= version]
    return dirs


def compact_gold(spark: SparkSession, layout: Layout, version: int,
                 every: int = COMPACT_EVERY) -> bool:
    """Every ``every`` batches: merge the newer closed batches into one segment and
    rewrite the open rows as ``open/base/v=version``.

    Each closed row is rewritten once, when its batch joins a segment, so the
    merging costs in proportion to the changes while reads list few folders.
    """
    last = _latest_before(spark, layout.p("gold", "open", "base"), "v", None)
    if last is None or version - last < every:
        return False
    schema = layout.spec.schema("gold")
    segs = _versions(spark, layout.p("gold", "closed_seg"), "seg")
    prev = segs[-1] if segs else -1
    batches = [b for b in _versions(spark, layout.p("gold", "closed"), "batch")
               if prev < b <= version]
    if batches:
        merged = spark.read.schema(schema).parquet(
            *[layout.p("gold", "closed", f"batch={b}") for b in batches])
        storage.publish(merged, layout.p("gold", "closed_seg", f"seg={version}"),
                        layout.staging("gold"))
    rows = _open_rows(spark, layout, version + 1)
    return storage.publish(rows, layout.p("gold", "open", "base", f"v={version}"),
                           layout.staging("gold"))


def gold_batch(layout: Layout, compact_every: int = COMPACT_EVERY, ids_by_run: bool = False):
    """The ``foreachBatch`` function of the gold load (``ids_by_run``: see :func:`scd2.apply_changes`)."""
    load = layout

    def run(feed_df: DataFrame, batch_id: int) -> None:
        spark = feed_df.sparkSession
        layout = widened(spark, load)
        spec = layout.spec
        _check_columns(feed_df, layout)
        version = batch_id + 1
        if not storage.exists(spark, layout.p("gold", "meta", f"v={version}")):
            state = gold_state(spark, layout, before=version)
            if state is None:
                raise RuntimeError("the dimension has no seed; create the layer tables first")
            _, max_id, _ = state
            batch = feed_df.drop("batch")
            held: list = []
            try:
                if scd2.check_change_types(batch).limit(1).count():
                    raise ValueError("the change feed holds change types the dimension "
                                     "cannot apply")
                touched = batch.filter(F.col("_change_type").isin(*scd2.OPENING_TYPES)) \
                    .select(spec.key).distinct()
                open_rows = _open_rows(spark, layout, version, keys=touched)
                new_rows = scd2.apply_changes(open_rows, batch, spec, max_id=max_id, cache=held,
                                              ids_by_run=ids_by_run)
                _publish_gold(layout, new_rows, version, max_id,
                              layout.p("gold", "open", "delta", f"batch={version}"))
            finally:
                for df in held:
                    df.unpersist()
        compact_gold(spark, layout, version, compact_every)

    return run


# ---------------------------------------------------------------- queries
def _start(df: DataFrame, fn, checkpoint: str, trigger: dict, name: str,
           output_mode: str = "append"):
    """Start ``fn`` on each micro-batch.  No layer aggregates its stream, so
    ``append`` and ``update`` behave alike; ``append`` is the default."""
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
                .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(**trigger) if trigger else writer
    with landing.listed_in_few_tasks(df.sparkSession):  # a stream keeps the settings that it starts with
        return writer.start()


# Deliveries per bronze micro-batch: bounds the file list each batch plans on
# the driver when a large backlog is pending.
DELIVERIES_PER_BATCH = 200


def bronze_stream(spark: SparkSession, layout: Layout, trigger: dict | None = None,
                  deliveries_per_batch: int | None = DELIVERIES_PER_BATCH, batch_fn=None):
    """Start the bronze load over new manifest entries (whole deliveries per batch)."""
    if storage.exists(spark, layout.found_files):
        raise ValueError("this generation follows the landing folder; refresh the load to follow a manifest")
    storage.mkdirs(spark, layout.manifest)
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if deliveries_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(deliveries_per_batch))
    src = reader.parquet(layout.manifest)
    return _start(src, batch_fn or bronze_batch(layout), layout.checkpoint("bronze"), trigger,
                  "bronze_" + _tag(layout))


def bronze_files_stream(spark: SparkSession, layout: Layout, trigger: dict | None = None,
                        clock=None, batch_fn=None):
    """Start the bronze load over new CSV files in the landing folder (no manifest).

    Only file paths are streamed (the binary-file source reads no content
    when only ``path`` is selected).  Files must appear atomically: write
    them under a name starting with ``.`` and rename them.  All files that
    have arrived form one run, however many they are.
    """
    if storage.exists(spark, layout.checkpoint("bronze")) and not storage.exists(spark, layout.found_files):
        raise ValueError("this generation follows a manifest; refresh the load to follow the landing folder")
    storage.mkdirs(spark, layout.landing)
    storage.mkdirs(spark, layout.found_files)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv"))
    src = reader.load(layout.landing).select("path")
    return _start(src, batch_fn or bronze_files_batch(layout, clock),
                  layout.checkpoint("bronze"), trigger, "bronze_files_" + _tag(layout))


def silver_stream(spark: SparkSession, layout: Layout, trigger: dict | None = None,
                  batch_fn=None, compact_every: int = COMPACT_EVERY, hash_mode: str = "legacy"):
    """Start the silver load over new bronze batches."""
    storage.mkdirs(spark, layout.data("bronze"))
    layout = widened(spark, layout)
    schema = layout.spec.schema("bronze").add("batch", T.LongType())
    src = spark.readStream.schema(schema).parquet(layout.data("bronze"))
    return _start(src, batch_fn or silver_batch(layout, compact_every, hash_mode),
                  layout.checkpoint("silver"), trigger,
                  "silver_" + _tag(layout))


def gold_stream(spark: SparkSession, layout: Layout, trigger: dict | None = None,
                batch_fn=None, compact_every: int = COMPACT_EVERY):
    """Start the gold load over new change-feed batches."""
    storage.mkdirs(spark, layout.data("change_feed"))
    layout = widened(spark, layout)
    schema = layout.spec.schema("change_feed").add("batch", T.LongType())
    src = spark.readStream.schema(schema).parquet(layout.data("change_feed"))
    return _start(src, batch_fn or gold_batch(layout, compact_every),
                  layout.checkpoint("gold"), trigger,
                  "gold_" + _tag(layout))


def _tag(layout: Layout) -> str:
    return hashlib.sha1(layout.p().encode("utf-8")).hexdigest()[:10]


AVAILABLE_NOW = {"availableNow": True}


def run_layer(spark: SparkSession, layout: Layout, layer: str,
              follow_manifest: bool = True) -> None:
    """Run one layer over all pending input and stop (a scheduled run).

    With ``follow_manifest=False`` bronze follows the landing folder itself.
    """
    bronze = bronze_stream if follow_manifest else bronze_files_stream
    start = {"bronze": bronze, "silver": silver_stream, "gold": gold_stream}[layer]
    q = start(spark, layout, AVAILABLE_NOW)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"{layer} load failed: {q.exception()}")


def run_all(spark: SparkSession, layout: Layout, history: DataFrame | None = None,
            follow_manifest: bool = True, register_tables: bool = True) -> None:
    """Load bronze, then silver and its feed, then gold, each finishing its backlog.

    Stops at the first failing layer; runs already committed stay.  Afterwards
    the catalog's layer tables show the load (``register_tables``).
    """
    if history is not None:
        seed_gold(spark, layout, history)
    for layer in ("bronze", "silver", "gold"):
        run_layer(spark, layout, layer, follow_manifest)
    if register_tables:
        from . import catalog
        catalog.publish_load(spark, layout)


# ---------------------------------------------------------------- tables
def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    layout = widened(spark, layout)
    return spark.read.schema(layout.spec.schema("bronze").add("batch", T.LongType())) \
        .parquet(layout.data("bronze")).drop("batch")


def read_feed(spark: SparkSession, layout: Layout) -> DataFrame:
    layout = widened(spark, layout)
    return spark.read.schema(layout.spec.schema("change_feed").add("batch", T.LongType())) \
        .parquet(layout.data("change_feed")).drop("batch")


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    layout = widened(spark, layout)
    s = silver_state(spark, layout)
    if s is None:
        return spark.createDataFrame([], layout.spec.schema("silver"))
    return s


def read_gold(spark: SparkSession, layout: Layout, version: int | None = None) -> DataFrame:
    """The dimension as of its latest gold batch (or as of ``version``; 0 is the seed)."""
    layout = widened(spark, layout)
    state = gold_state(spark, layout, before=None if version is None else version + 1)
    schema = layout.spec.schema("gold")
    if state is None:
        return spark.createDataFrame([], schema)
    open_rows, _, v = state
    closed_dirs = _closed_dirs(spark, layout, v)
    if not closed_dirs:
        return open_rows
    closed = spark.read.schema(schema).parquet(*closed_dirs)
    return closed.unionByName(open_rows)


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    layout = widened(spark, layout)
    schema = layout.spec.schema("bronze").add("delivery_id", T.LongType()).add("batch", T.LongType())
    return spark.read.schema(schema).parquet(layout.data("quarantine")).drop("batch")


# ---------------------------------------------------------------- generations
def _generation_file(root: str) -> str:
    return root.rstrip("/") + "/_generation.json"


def current_layout(spark: SparkSession, root: str, spec: EntitySpec = CUSTOMER) -> Layout:
    """The active generation of a load root (1 when none was recorded)."""
    path = _generation_file(root)
    gen = storage.read_json(spark, path)["generation"] if storage.exists(spark, path) else 1
    return Layout(root, gen, spec)


def new_generation(spark: SparkSession, layout: Layout) -> Layout:
    """Switch a root to a fresh, empty generation: no rows, progress or saved schemas.

    The previous generation's folders are left in place for the operator to
    remove; nothing of them is read again.
    """
    nxt = Layout(layout.root, layout.generation + 1, layout.spec)
    while storage.exists(spark, nxt.p()):
        nxt = Layout(layout.root, nxt.generation + 1, layout.spec)
    storage.mkdirs(spark, nxt.p())
    storage.write_json(spark, _generation_file(layout.root), {"generation": nxt.generation})
    return nxt


def full_refresh(spark: SparkSession, layout: Layout, history: DataFrame | None = None,
                 register_tables: bool = True) -> Layout:
    """Reset a load: a fresh generation, recreated layer tables, the dimension reseeded.

    The next :func:`run_all` on the returned layout reloads every delivery
    from the start; nothing of the previous generation's rows, progress or
    saved schemas is read again.
    """
    from . import catalog
    fresh = new_generation(spark, layout)
    if history is not None:
        seed_gold(spark, fresh, history)
    if register_tables:
        catalog.publish_load(spark, fresh)
    return fresh
