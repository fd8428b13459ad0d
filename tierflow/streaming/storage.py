"""Folder operations through Hadoop's FileSystem, so they work on any cluster store.

Layer outputs are written to a unique staging folder and then renamed into
place, so readers see a batch completely or not at all, and a retried batch
finds its output already there.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging leftovers of a failed write)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def publish(df: DataFrame, target: str, staging_root: str,
            partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet to ``target`` atomically; skip if it already exists.

    Returns True when this call wrote the folder.  The staging folder is
    unique to the call, and only that folder is ever removed.
    """
    spark = df.sparkSession
    if exists(spark, target):
        return False
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    parent = target.rsplit("/", 1)[0]
    mkdirs(spark, parent)
    if not rename(spark, staging, target):
        delete_own(spark, staging)
        if not exists(spark, target):
            raise RuntimeError(f"could not publish {target}")
        return False
    return True


def publish_file(df: DataFrame, target: str, staging_root: str) -> bool:
    """Write ``df`` as one Parquet file named ``target``; skip if it already exists."""
    spark = df.sparkSession
    if exists(spark, target):
        return False
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    parts = [n for n in list_names(spark, staging) if n.endswith(".parquet")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one Parquet file in {staging}, found {len(parts)}")
    mkdirs(spark, target.rsplit("/", 1)[0])
    moved = rename(spark, f"{staging}/{parts[0]}", target)
    delete_own(spark, staging)
    if not moved and not exists(spark, target):
        raise RuntimeError(f"could not publish {target}")
    return moved
