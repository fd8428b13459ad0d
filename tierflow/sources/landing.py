"""The landing zone: delivered CSV records, their files and deliveries.

Landing records are text.  This module turns them into bronze rows: every
business column typed strictly (see :mod:`tierflow.functions.parse`), values
that did not fit kept in ``_rescued_data``, and per-row lineage
(``source_filename`` and ``date_added``, the delivery time of the file).

Two readers produce the same raw rows:

* :func:`records_from_table` for records already held as a table of text
  fields with ``file_name`` and ``line_no``;
* :func:`read_csv_files` for the CSV files themselves, binding columns by
  each file's header name, so reordered headers and added columns load
  correctly.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import parse_number, rescued_json
from ..session import shuffle_partitions
from ..spec import CUSTOMER, EntitySpec

# Text of a record that found no column: the whole record when it has too many
# or too few fields, else the fields of unknown columns.
UNPLACED = "_unplaced"

# Options for the landing CSV dialect: header line, fields quoted with double
# quotes and doubled inside quotes, records that may span lines, no trimming.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": UNPLACED,
    # Without pruning every field is parsed, so a wrong number of them is always seen.
    "columnPruning": "false",
}


def deliveries(files: DataFrame) -> DataFrame:
    """One row per delivery with its load-run version.

    ``_commit_version`` is the delivery's 1-based position in
    ``(delivered_at, delivery_id)`` order, numbered by the distributed id
    operator, so even a long delivery history is never gathered in one task.
    """
    from ..operators.surrogate import assign_ids
    per = files.groupBy("delivery_id").agg(F.min("delivered_at").alias("delivered_at"))
    return assign_ids(per, ["delivered_at", "delivery_id"], "_commit_version")


def records_from_table(records: DataFrame, files: DataFrame,
                       spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Raw landing records with lineage, from a table of text fields.

    Columns: the business columns as text (missing ones NULL), ``line_no``,
    ``source_filename``, ``date_added`` and ``delivery_id``.
    """
    meta = files.select(F.col("file_name"), "delivery_id",
                        F.col("delivered_at").alias(spec.added_col))
    cols = [F.col(c).cast("string").alias(c) if c in records.columns
            else F.lit(None).cast("string").alias(c) for c in spec.business]
    return (records.join(meta, "file_name")
                   .select(*cols, "line_no",
                           F.col("file_name").alias(spec.source_col),
                           spec.added_col, "delivery_id"))


def read_csv_files(spark: SparkSession, folder: str, manifest: list[dict],
                   spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Raw records of the listed CSV files, columns bound by header name.

    ``manifest`` holds one dict per file with ``file_name``, ``delivery_id``,
    ``delivered_at`` and ``header`` (the file's header line).  Files with
    equally many columns are read together, by position, and each file's
    header says where its columns are, so the number of scans does not grow
    with the number of column orders.  Each file's first line is compared with
    the header given, so a wrong manifest fails the load instead of misbinding
    columns.  Text that has no column in ``spec`` (surplus fields, unknown
    columns) is kept in ``_unplaced``.
    """
    by_width: dict[int, list[dict]] = defaultdict(list)
    for entry in manifest:
        by_width[entry["header"].count(",") + 1].append(entry)
    _check_headers(spark, folder, manifest)
    parts = []
    for width, entries in sorted(by_width.items()):
        # Spark warns of files whose header differs from the schema's names: take the usual ones.
        usual = Counter(e["header"] for e in entries).most_common(1)[0][0].split(",")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*usual, UNPLACED]])
        reader = spark.read.options(**{**CSV_READ_OPTIONS, "enforceSchema": "true"}).schema(schema)
        with listed_in_few_tasks(spark):
            files = reader.csv([os.path.join(folder, e["file_name"]) for e in entries])
        df = (files.select(F.array(*(F.col(f"`{n}`") for n in usual)).alias("_values"), UNPLACED,
                           F.col("_metadata.file_name").alias("_file")))
        parts.append(df)
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    raw = raw.withColumn(spec.source_col, file_base_name("_file"))
    # The manifest entries of one micro-batch: bounded by the deliveries per batch.
    rows, any_loose = [], False
    for m in manifest:
        names = m["header"].split(",")
        at = {n: i for i, n in enumerate(names)}
        loose = [n for n in names if n not in spec.business]
        any_loose |= bool(loose)
        rows.append((m["file_name"], int(m["delivery_id"]), m["delivered_at"],
                     [at.get(c) for c in spec.business], loose, [at[n] for n in loose]))
    meta = spark.createDataFrame(
        rows, f"{spec.source_col} string, delivery_id bigint, {spec.added_col} timestamp, "
              "_at array<int>, _loose array<string>, _loose_at array<int>")
    joined = raw.join(F.broadcast(meta), spec.source_col, "left")
    unplaced = F.col(UNPLACED)
    if any_loose:
        texts = F.map_from_arrays("_loose", F.transform("_loose_at", lambda i: F.get("_values", i)))
        text = F.to_json(F.map_filter(texts, lambda _, value: value.isNotNull()))
        unplaced = F.coalesce(unplaced, F.when(text != "{}", text))
    missing = F.concat(F.lit("file not in the delivery manifest: "), F.col(spec.source_col))
    return joined.select(
        *(F.get("_values", F.get("_at", F.lit(i))).alias(c) for i, c in enumerate(spec.business)),
        spec.source_col, unplaced.alias(UNPLACED),
        F.when(F.col("delivery_id").isNull(), F.raise_error(missing)).otherwise(F.col("delivery_id")).alias("delivery_id"),
        spec.added_col)


@contextmanager
def listed_in_few_tasks(spark: SparkSession):
    """Spark looks up many given paths in a job with a task for each; let a task look up several."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), shuffle_partitions(spark))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _check_headers(spark: SparkSession, folder: str, manifest: list[dict]) -> None:
    """Fail unless every listed file starts with its header (in any case, quoted or not)."""
    listed = {m["file_name"]: m["header"] for m in manifest}
    for name, header in listed.items():
        names = header.lower().split(",")
        if len(set(names)) < len(names):
            raise ValueError(f"the header of {name} names a column twice: {header}")
    for found in file_headers(spark, [os.path.join(folder, name) for name in listed]).collect():
        if found["header"].replace('"', "").lower() != listed[found["file_name"]].lower():
            raise ValueError(f"{found['file_name']} has the header {found['header']}, "
                             f"not {listed[found['file_name']]} as listed")


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_name, header) of each non-empty file: its first line, read by Spark.

    Lines keep file order within a task, and a file's first split comes
    first, so the row with the smallest monotonically increasing id of a
    file is its header line.
    """
    with listed_in_few_tasks(spark):
        texts = spark.read.text(paths)
    lines = texts.select(
        F.col("_metadata.file_name").alias("_file"), "value", F.monotonically_increasing_id().alias("_i"))
    first = lines.where("value != ''").groupBy("_file").agg(F.min_by("value", "_i").alias("header"))
    return first.select(file_base_name("_file").alias("file_name"), F.regexp_replace("header", r"\r$", "").alias("header"))


def file_base_name(column: str = "_metadata.file_name"):
    """Base name of the file a row was read from, as it is named on storage.

    ``_metadata.file_name`` is percent-encoded (a space reads ``%20``);
    decoding it after protecting literal ``+`` signs gives the name back.
    """
    return F.url_decode(F.regexp_replace(F.col(column), r"\+", "%2B"))


def type_records(raw: DataFrame, spec: EntitySpec = CUSTOMER,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows: typed business columns, rescued values and lineage.

    ``keep`` names extra raw columns to carry along (e.g. ``line_no``).
    """
    typed = []
    rescue = []
    for name, sql_type in spec.columns:
        raw_col = F.col(name)
        if name in spec.numeric:
            value = parse_number(raw_col, sql_type)
            rescue.append((name, raw_col, value))
        else:
            value = raw_col
        typed.append(value.cast(sql_type).alias(name))
    if UNPLACED in raw.columns:
        rescue.append((UNPLACED, F.col(UNPLACED), F.lit(None)))
    return raw.select(*typed, rescued_json(rescue).alias(spec.rescued_col),
                      spec.source_col, spec.added_col, *keep)


def bronze_from_table(records: DataFrame, files: DataFrame, spec: EntitySpec = CUSTOMER,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows computed directly from a landing-records table."""
    return type_records(records_from_table(records, files, spec), spec, keep=keep)
