"""Removes passages of words that an earlier document already has.

A window of ``WINDOW`` consecutive words is removed wherever the same words
also start in a document with a smaller id.  Merged count-min sketches of all
partitions overestimate how often windows occur; a second pass groups only
the windows estimated to repeat, by their whole word sequence.

Windows are judged on the input, not on what is left.  Null, empty and short
texts lose nothing.  Rows with the same id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import U64, add_columns, binary_array, column_bytes, ranges, span_hashes, word_hashes, word_spans
from tierflow.llm.repeats import RANGES, Method, Runs, covered, repeated_ranges
from tierflow.session import table

WINDOW = 50


def _words(data, bounds):
    starts, ends, rows = word_spans(data, bounds)
    return word_hashes(data, starts, ends), rows


def _window_hashes(data, values, start, count):
    at = ranges(start, count)
    return span_hashes(values, at, at + WINDOW, base=1), count


def _also_earlier(runs: Runs) -> np.ndarray:
    """Which windows also start in a row with a smaller id."""
    ids = np.repeat(runs.id, runs.count)
    order = np.lexsort((ids, runs.data))
    windows = runs.data[order]
    new = np.ones(len(windows), bool)
    new[1:] = windows[1:] != windows[:-1]
    out = np.empty(len(windows), bool)
    out[order] = ids[order][new][np.cumsum(new) - 1] < ids[order]
    return out


_METHOD = Method(window=WINDOW, gram=10, units=_words, payload=_window_hashes, near=_also_earlier, far=_also_earlier, kind=U64)


def _keep(batch, column: str) -> list[pa.Array]:
    data, bounds = column_bytes(batch.column(column))
    starts, ends, rows = word_spans(data, bounds)
    gone = covered(batch.column(RANGES), rows, len(starts))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(rows))[~gone]
    starts, ends = starts[~gone], ends[~gone]
    more = np.zeros(len(row), np.int64)  # a space follows each word but a row's last
    more[:-1] = row[1:] == row[:-1]
    data = np.append(data, np.uint8(0))
    data[ends[more == 1]] = 0x20
    size = ends - starts + more
    offsets = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(row, np.arange(len(bounds)))]
    removed = np.bincount(np.repeat(np.arange(len(bounds) - 1), np.diff(rows))[gone], minlength=len(bounds) - 1)
    return [pa.array(np.diff(rows)), pa.array(removed), binary_array(data[ranges(starts, size)], offsets, pa.string())]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``: the words that stay, joined by one space."""
    found = repeated_ranges(docs.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("text")), _METHOD)
    joined = docs.join(found.toDF(id_column, RANGES), id_column, "left")
    return add_columns(joined, column, "n_words long, n_removed long, kept string",
                       lambda: lambda batch: _keep(batch, column)).drop(RANGES)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document's passages, and a digest of the rest."""
    kept = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
