"""Prepares a document collection for training a language model, stage by stage.

Each stage works on everything its predecessor kept.  The first four return the
columns of ``documents``; the last adds token ids.  Rows with null or empty
texts pass through; other columns, whatever their names, are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import decontamination, near_duplicates, quality_classifier, secret_scan, sentencepiece_codec
from tierflow.session import table, work_folder


def _carried(docs: DataFrame) -> DataFrame:
    """The columns that the operators read by name; all others as one, out of reach of clashing names."""
    own = [c for c in docs.columns if c in ("doc_id", "text", *quality_classifier.METADATA)]
    return docs.select(*own, F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in own)).alias("_rest"))


def _restored(carried: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` again, in order, and the added ones that don't clash with them."""
    rest = carried.schema["_rest"].dataType.names
    return carried.select(*(F.col("_rest")[c].alias(c) if c in rest else F.col(c) for c in docs.columns),
                          *(c for c in added if c not in docs.columns))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the co-trained classifier finds neither poor nor toxic."""
    scored = quality_classifier.classify(_carried(docs), quality_classifier.acceptable(table(spark, sf_dir, "labels")))
    return _restored(scored.where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which no window of a benchmark item occurs."""
    found = decontamination.find_items(_carried(docs), table(spark, sf_dir, "benchmark"))
    return _restored(found.where("n_hit = 0"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secret_scan.mask(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, their number, and whether they decode to the text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_and_check(_carried(docs), model).withColumn("n_tokens", F.size("ids"))
    return _restored(encoded, docs, "ids", "n_tokens", "round_trip")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
