"""Document quality by co-training two views: the text, and what is known about the page.

Each view has a logistic model.  In every round a view labels the pool
documents that it is sure of, and the other view learns from them.  Both views
are then calibrated on held-out labels and combined to score all documents.

Only the fitting works on samples, picked by hash: at most ``LABELLED_ROWS``
labelled and ``POOL_ROWS`` other documents.  Every document is scored on its
whole text.  A null or empty text is judged by its metadata; null metadata is a
value like any other.  Without labels of both kinds every document scores 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import _BYTES, U64, add_columns, chunks, mix, word_hashes, word_spans
from tierflow.llm.decontamination import LOWER
from tierflow.session import table

LABELLED_ROWS, POOL_ROWS = 3000, 1500
TEXT_CELLS, META_CELLS = 1 << 15, 1 << 10
ROUNDS, SURE = 3, 0.97
STEPS, SCALE = 60, 8.0
PROOF = 30.0  # how much a feature must tell good from bad (as chi-squared) to count half
LEAST_SCORE = 0.5
METADATA = ("lang", "source", "n_chars")


Features = tuple[np.ndarray, np.ndarray, np.ndarray]  # cells, their shares, and where each document's begin


def text_cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four features of each word, and the rows' offsets.

    They are its hash, those of its last three and first four bytes, which
    inflected forms share, and whether it only repeats the word before it.
    """
    starts, ends, rows = word_spans(data, bounds)
    padded = np.concatenate([_BYTES[LOWER[data]], np.zeros(4, U64)])
    tail = sum((np.where(ends - k > starts, padded[ends - k - 1], U64(k)) * U64(2 * k + 3) for k in range(3)), U64(0))
    head = sum((np.where(starts + k < ends, padded[starts + k], U64(k)) * U64(2 * k + 9) for k in range(4)), U64(0))
    words = word_hashes(data, starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[rows[:-1][rows[:-1] < len(words)]] = False
    cells = np.stack([words, mix(tail + U64(1)), mix(head + U64(2)), again.astype(U64)], 1).ravel() % U64(TEXT_CELLS)
    return cells.astype(np.int64), 4 * rows


def shared_out(cells: np.ndarray, offsets: np.ndarray) -> Features:
    """Features with equal shares; long documents have more weight in all, but less for each feature."""
    sizes = np.diff(offsets)
    return cells, np.repeat(SCALE / np.sqrt(np.maximum(sizes, 1)), sizes), offsets


def metadata_cells(docs: DataFrame, names: tuple[str, ...]) -> Column:
    """One feature for each metadata column; numbers are grouped by magnitude."""
    numbers = {f.name for f in docs.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float", "short")}
    values = [F.floor(F.log2(F.greatest(F.col(n), F.lit(0)) + 1)) if n in numbers else F.col(n).cast("string")
              for n in names if n in docs.columns]
    return F.array(*(F.pmod(F.xxhash64(F.lit(k), v), F.lit(META_CELLS)).cast("int") for k, v in enumerate(values))).cast("array<int>")


def _sums(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(weights)])[offsets])


@dataclass
class View:
    """A logistic model over hashed features."""

    cells: int
    weights: np.ndarray | None = None
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: Features) -> np.ndarray:
        cells, shares, offsets = features
        return _sums(self.weights[cells] * shares, offsets) + self.weights[-1]

    def logit(self, features: Features) -> np.ndarray:
        return self.slope * self.raw(features) + self.shift

    def fit(self, features: Features, labels: np.ndarray) -> None:
        """Adam steps over all rows whose label isn't NaN; features that tell little apart are damped."""
        cells, shares, offsets = features
        used = ~np.isnan(labels)
        good, count = np.where(used, labels, 0), used.sum()
        row = np.repeat(np.arange(len(labels)), np.diff(offsets))
        seen, rate = np.bincount(cells, used[row], self.cells), good.sum() / count
        proof = (np.bincount(cells, good[row], self.cells) - rate * seen) ** 2 / (rate * (1 - rate) * seen + 1)
        trust = np.append(proof / (proof + PROOF), 1.0)
        steered = np.zeros(self.cells + 1)
        self.weights = steered * trust
        mean, square = np.zeros((2, self.cells + 1))
        for step in range(1, STEPS + 1):
            error = np.where(used, _sigmoid(self.raw(features)) - good, 0) / count
            slope = trust * np.append(np.bincount(cells, error[row] * shares, self.cells), error.sum()) + 1e-5 * steered
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            steered = steered - 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights = steered * trust

    def calibrate(self, features: Features, labels: np.ndarray) -> None:
        """Fit slope and shift of the log odds to held-out labels, with a weak pull to the base rate."""
        raw, rate = self.raw(features)[~np.isnan(labels)], labels[~np.isnan(labels)]
        inputs = np.stack([raw, np.ones(len(raw))], 1)
        pull, at = np.diag([1.0, 1e-3]), np.array([0.0, _logit(rate.mean())])
        for _ in range(25):
            guess = _sigmoid(inputs @ at)
            bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + pull
            at = at - np.clip(np.linalg.solve(bend, inputs.T @ (guess - rate) + pull @ [at[0], 0]), -2, 2)
        self.slope, self.shift = max(float(at[0]), 0.0), float(at[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(rate: float) -> float:
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    return float(np.log(rate / (1 - rate)))


def co_train(views: list[Features], labels: np.ndarray) -> tuple[View, View, float] | None:
    """Fit both views; labels are 1, 0 or NaN (pool).  Returns them with the base rate's log odds."""
    known = np.flatnonzero(~np.isnan(labels))
    held = np.full(len(labels), np.nan)
    held[known[::4]] = labels[known[::4]]
    taught = np.where(np.isnan(held), labels, np.nan)
    if len(np.unique(taught[~np.isnan(taught)])) < 2 or len(np.unique(held[~np.isnan(held)])) < 2:
        return None
    models, own = [View(TEXT_CELLS), View(META_CELLS)], [taught.copy(), taught.copy()]
    for round_ in range(ROUNDS):
        for model, features, wanted in zip(models, views, own):
            model.fit(features, wanted)
            model.calibrate(features, held)
        if round_ < ROUNDS - 1:
            for model, features, other in zip(models, views, own[::-1]):
                odds = _sigmoid(model.logit(features))
                sure = np.isnan(labels) & np.isnan(other) & (np.maximum(odds, 1 - odds) >= SURE)
                other[sure] = odds[sure] > 0.5
    return *models, _logit(held[~np.isnan(held)].mean())


def _sample(docs: DataFrame, labels: DataFrame, id_column: str) -> DataFrame:
    """Ids to fit on, with their label or null; a bounded table."""
    def first(ids, n):
        return ids.orderBy(F.xxhash64(id_column), id_column).limit(n)

    known = first(labels.where("quality in (0, 1)").groupBy(id_column).agg(F.max("quality").cast("int").alias("quality")), LABELLED_ROWS)
    pool = first(docs.select(id_column), POOL_ROWS).withColumn("quality", F.lit(None).cast("int"))
    return known.union(pool).groupBy(id_column).agg(F.max("quality").alias("quality"))


def _packed(cells: np.ndarray) -> bytes:
    """A document's distinct cells and their shares: at most one entry for each cell, however long the text."""
    found, counts = np.unique(cells, return_counts=True)
    return np.stack([found.astype(np.float32), (counts * SCALE / np.sqrt(max(len(cells), 1))).astype(np.float32)]).tobytes()


def _unpacked(documents: list[bytes]) -> Features:
    parts = [np.frombuffer(d, np.float32).reshape(2, -1) for d in documents]
    cells, shares = np.concatenate([np.zeros((2, 0), np.float32), *parts], 1)
    return cells.astype(np.int64), shares.astype(float), np.cumsum([0, *(p.shape[1] for p in parts)])


def acceptable(labels: DataFrame) -> DataFrame:
    """Labels for ``classify`` in which toxic documents count as bad, where a column ``toxic`` says so."""
    if "toxic" not in labels.columns:
        return labels
    return labels.withColumn("quality", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")))


def classify(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", column: str = "text",
             metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """Add ``text_score``, ``metadata_score``, ``score`` (all 0 to 1) and ``kept`` to every document.

    ``labels`` has the ids and ``quality``: 1 good, 0 bad; other values don't count.
    """
    spark = docs.sparkSession

    def featured(batches):
        for batch in batches:
            for first, last, data, bounds in chunks(batch.column(2)):
                cells, rows = text_cells(data, bounds)
                metas = batch.column(1).slice(first, last - first).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first),
                     pa.array([_packed(cells[a:b]) for a, b in zip(rows, rows[1:])], pa.binary()),
                     pa.array([_packed(np.array(m, np.int64)) for m in metas], pa.binary())], ["quality", "words", "meta"])

    with_meta = docs.withColumn("_meta", metadata_cells(docs, metadata))
    rows = (with_meta.select(id_column, "_meta", column).join(F.broadcast(_sample(docs, labels, id_column)), id_column)
            .select("quality", "_meta", column).mapInArrow(featured, "quality int, words binary, meta binary").collect())
    rows.sort(key=lambda r: (r.words, r.meta))  # the same models however the rows arrive
    wanted = np.array([np.nan if r.quality is None else r.quality for r in rows], float)
    fitted = spark.sparkContext.broadcast(co_train([_unpacked([r[k] for r in rows]) for k in (1, 2)], wanted))

    def worker():
        def compute(batch):
            if fitted.value is None:
                return [pa.array(np.ones(len(batch)))] * 3 + [pa.array([True] * len(batch))]
            words, meta, base = fitted.value
            (_, _, data, bounds), = chunks(batch.column(column), 1 << 62)
            metas = batch.column("_meta")
            cells, rows = text_cells(data, bounds)
            by_text = np.where(np.diff(rows) > 0, words.logit(shared_out(cells, rows)), base)
            by_meta = meta.logit(shared_out(metas.flatten().to_numpy(), np.concatenate([[0], np.cumsum(np.asarray(metas.value_lengths()))])))
            score = _sigmoid(by_text + by_meta - base)
            return [pa.array(_sigmoid(by_text)), pa.array(_sigmoid(by_meta)), pa.array(score), pa.array(score >= LEAST_SCORE)]

        return compute

    return add_columns(with_meta, column, "text_score double, metadata_score double, score double, kept boolean", worker).drop("_meta")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by text, by metadata and together, and whether it is kept: neither poor nor toxic."""
    scored = classify(table(spark, folder, "documents"), acceptable(table(spark, folder, "labels")))
    return scored.select("doc_id", "text_score", "metadata_score", "score", "kept")
