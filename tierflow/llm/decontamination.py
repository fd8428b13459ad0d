"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Test items are cut into windows of consecutive words.  A table of two-word
blocks says how far a search may jump from each place without missing a
window; where it may not jump, a bucket of windows with the same last and first
blocks is compared with the text itself.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  Null and empty texts have no words and match nothing; an item without
words never occurs; repeated items are all reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import (U64, add_columns, byte_table, column_bytes, mix, ranges, word_hashes,
                                  word_spans)
from tierflow.session import table

WINDOW = 10
BLOCK_BYTES = 32 << 20  # test items searched for in one pass
LANE = 256
TABLE_BITS = 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ALNUM = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _blocks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * U64(0x9E3779B97F4A7C15) + second)


class _Tables:
    """Shift table and suffix buckets of the windows that have the same number of words."""

    def __init__(self, width: int, hashes: np.ndarray, texts: list[bytes], items: list[list[str]]):
        self.width, self.texts, self.items = width, texts, items
        wide = min(2, width) - 1  # a one-word window is its own block
        blocks = _blocks(hashes[:, :width - wide], hashes[:, wide:])
        self.wide = wide
        self.shift = np.full(1 << TABLE_BITS, blocks.shape[1], np.int64)
        for at in range(blocks.shape[1]):
            places = blocks[:, at] >> U64(64 - TABLE_BITS)
            self.shift[places] = np.minimum(self.shift[places], blocks.shape[1] - 1 - at)
        keys = _blocks(blocks[:, -1], blocks[:, 0])
        order = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[order], order

    def search(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(Index of the last word, window) wherever a window may occur; words of row r start at rows[r]."""
        first, last = rows[:-1] + self.width - 1, rows[1:]
        lanes = np.maximum(0, -((first - last) // LANE))
        at = np.repeat(first, lanes) + LANE * ranges(np.zeros(len(lanes), np.int64), lanes)
        stop = np.minimum(at + LANE, np.repeat(last, lanes))
        hits = []
        while len(at):
            jump = self.shift[_blocks(words[at - self.wide], words[at]) >> U64(64 - TABLE_BITS)]
            hits.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        ends = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        begins = ends - self.width + 1
        keys = _blocks(_blocks(words[ends - self.wide], words[ends]), _blocks(words[begins], words[begins + self.wide]))
        low, high = (np.searchsorted(self.keys, keys, side=s) for s in ("left", "right"))
        return np.repeat(ends, high - low), self.order[ranges(low, high - low)]


class Searcher:
    """Finds the windows of a block of test items in batches of documents."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            data, bounds = column_bytes(pa.array([text], pa.string()))
            low = LOWER[data]
            words = [low[s:e].tobytes() for s, e in zip(*word_spans(low, bounds, ALNUM)[:2])]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                windows[tuple(words[at:at + window])].add(item)
        by_width = defaultdict(list)
        for words in windows:
            by_width[len(words)].append(words)
        self.tables = []
        for width, group in by_width.items():
            data = np.frombuffer(b"".join(w for words in group for w in words), np.uint8)
            ends = np.cumsum([len(w) for words in group for w in words])
            hashes = word_hashes(data, np.concatenate([[0], ends[:-1]]), ends).reshape(len(group), width)
            self.tables.append(_Tables(width, hashes, [b" ".join(w) for w in group],
                                       [sorted(windows[w]) for w in group]))

    def find(self, column: pa.Array):
        """Words per row, and (row, first word, word after the last, items) of each occurrence."""
        data, bounds = column_bytes(column)
        low = LOWER[data]
        starts, ends, rows = word_spans(low, bounds, ALNUM)
        words, found = word_hashes(low, starts, ends), []
        for tables in self.tables:
            for last, window in zip(*(x.tolist() for x in tables.search(words, rows))):
                first = last - tables.width + 1
                if b" ".join(low[s:e].tobytes() for s, e in zip(starts[first:last + 1].tolist(), ends[first:last + 1].tolist())) == tables.texts[window]:
                    found.append((first, last + 1, tables.items[window]))
        row = np.searchsorted(rows, [f[0] for f in found], side="right") - 1
        return np.diff(rows), [(r, a - int(rows[r]), b - int(rows[r]), items) for r, (a, b, items) in zip(row.tolist(), found)]


def _merged(runs: list[tuple[int, int]]) -> list[int]:
    """Sorted disjoint runs as start, end, start, end, ..."""
    out: list[int] = []
    for first, last in sorted(runs):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], last)
        else:
            out += [first, last]
    return out


def _item_blocks(benchmark: DataFrame, item: str, column: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for name, text in benchmark.select(F.col(item).cast("string"), column).toLocalIterator():
        if name is not None and text:
            block.append((name, text))
            size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_items(docs: DataFrame, benchmark: DataFrame, column: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``hit_runs`` to each document.

    ``items`` are the ids (as text, sorted) of the test items of which some
    window of ``window`` words occurs in the document; ``hit_runs`` are the
    word positions inside occurrences, as start, end, start, end, ...

    The test items are a stated query set: they are broadcast in blocks of at
    most ``BLOCK_BYTES`` of text (or one item), and each block scans all documents.
    """
    sc = docs.sparkSession.sparkContext
    out = docs
    for k, items in enumerate(_item_blocks(benchmark, item, item_text)):
        block = sc.broadcast(items)

        def worker(block=block, follows=k > 0):
            searcher = Searcher(block.value, window)

            def compute(batch):
                counts, found = searcher.find(batch.column(column))
                runs: list[list] = [[] for _ in range(len(batch))]
                items: list[set] = [set() for _ in range(len(batch))]
                if follows:
                    for row, (old, known) in enumerate(zip(batch.column("hit_runs").to_pylist(), batch.column("items").to_pylist())):
                        runs[row] += zip(old[::2], old[1::2])
                        items[row].update(known)
                for row, first, last, names in found:
                    runs[row].append((first, last))
                    items[row].update(names)
                merged = [_merged(r) for r in runs]
                return [pa.array(counts, pa.int64()), pa.array([sum(r[1::2]) - sum(r[::2]) for r in merged], pa.int64()),
                        pa.array([sorted(i) for i in items], pa.list_(pa.string())), pa.array(merged, pa.list_(pa.int32()))]

            return compute

        out = add_columns(out, column, "n_words long, n_hit long, items array<string>, hit_runs array<int>", worker)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside test items' windows, and which items occur in it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items")
