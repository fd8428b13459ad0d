"""Toxicity of documents by comparing two Kneser-Ney language models of words.

One model counts the words of toxic documents, the other those of ordinary
ones.  A word is spelled as the path of its beginnings (one letter, two, up to
``STEM`` letters, then the whole word), so an inflected form of a rude word is
recognised by its stem.  Each step's probability is the class's own count less
``DISCOUNT``; the mass that this frees is spread as the next letters are in the
whole collection, whose counts both classes share.  A step that a class hardly
saw therefore has nearly the same probability in both, and one that neither
class knows tells nothing.

A document's ``excess`` is the sum over its words of how far the log ratio of
toxic to ordinary likelihood exceeds ``CLEAR``, divided by the number of words:
smaller ratios come from topic and language.  A quarter of the labelled
documents stays out of the counts and turns the excess into a probability.

Counts cover all labelled documents, the shared ones all documents.  Models go
to the tasks ``PIECES_AT_ONCE`` beginnings at a time, so no broadcast grows with
the data.  Null, empty and wordless texts have an excess of 0.  Without labels
of both kinds every score is 0.  Labels other than 0 and 1 don't count; of
several for one document the highest does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.batches import U64, add_columns, binary_array, chunks, column_bytes, mix, ranges, word_hashes, word_spans
from tierflow.llm.decontamination import ALNUM, LOWER
from tierflow.session import materialize, table

STEM = 8
DISCOUNT = 2
CLEAR = 2.0
FLOOR = 0.003  # excess that counts as none
PIECES_AT_ONCE = 4_000_000
WORDS_HELD = 1_000_000  # distinct words that a task gathers before it passes them on
CHUNK = 4 << 20
SLICE = 1 << 14  # pieces whose counts travel together
ID_BITS = 1 << 27  # places of the bitmap of labelled ids
_FAMILY = U64(0xFFFF)  # low bits of a key: from the word's first three letters, or 0 for shorter beginnings


def beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of each word's path from the root on: one row for each step, 0 where a word has no such step."""
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(letters, starts)
    letters = np.concatenate([letters, [len(data)], np.full(STEM, len(data) + 1)])
    upto = letters[first + np.arange(1, STEM + 1)[:, None]]
    has = np.vstack([np.ones(len(starts), bool), upto <= ends, np.ones(len(starts), bool)])
    cuts = np.vstack([starts, np.minimum(upto, ends), ends])
    hashes = word_hashes(data, np.tile(starts, STEM + 2), cuts.ravel()).reshape(STEM + 2, -1)
    keys = mix(hashes + np.arange(1, STEM + 3, dtype=U64)[:, None])
    family = np.where(has[3], keys[3] | U64(1), 0) & _FAMILY
    keys = keys & ~_FAMILY
    keys[3:] |= family
    return np.where(has, keys, 0)


def _distinct_words(data, bounds):
    """The text in lower case, spans of its distinct words, each word's number, and the rows' offsets."""
    low = LOWER[data]
    starts, ends, rows = word_spans(low, bounds, ALNUM)
    _, one, word = np.unique(word_hashes(low, starts, ends), return_index=True, return_inverse=True)
    return low, starts[one], ends[one], word, rows


def _class_words(batches):
    """(word, toxic, ordinary): occurrences of words in labelled documents (toxic, text)."""
    held, size = [], 0

    def merged():
        return pa.concat_tables(held).group_by("word").aggregate([("toxic", "sum"), ("ordinary", "sum")]) \
            .select(["word", "toxic_sum", "ordinary_sum"]).rename_columns(["word", "toxic", "ordinary"])

    for batch in batches:
        for first, last, data, bounds in chunks(batch.column(1), CHUNK):
            low, starts, ends, word, rows = _distinct_words(data, bounds)
            toxic = np.repeat(batch.column(0).slice(first, last - first).to_numpy(), np.diff(rows))
            counts = np.bincount(word, toxic, len(starts)).astype(np.int64)
            every = np.bincount(word, minlength=len(starts))
            names = binary_array(low[ranges(starts, ends - starts)], np.concatenate([[0], np.cumsum(ends - starts)]))
            held.append(pa.table({"word": names, "toxic": counts, "ordinary": every - counts}))
            size += len(starts)
            if size > WORDS_HELD:
                held = [merged()]
                size = len(held[0])
                if size > WORDS_HELD // 2:
                    yield from held[0].to_batches()
                    held, size = [], 0
    if held:
        yield from merged().to_batches()


def _class_pieces(batches):
    """(parent, piece, toxic, ordinary) for the beginnings of counted words."""
    for batch in batches:
        if not len(batch):
            continue
        data, bounds = column_bytes(batch.column(0))
        keys = beginnings(data, bounds[:-1], bounds[1:])
        parents = keys.copy()
        parents[0] = 0
        parents[1:-1] = keys[:-2]
        longest = np.argmax(keys[-2::-1] != 0, axis=0)  # steps back to a word's last beginning
        parents[-1] = keys[len(keys) - 2 - longest, np.arange(keys.shape[1])]
        step, word = np.nonzero(keys)
        found, one, piece = np.unique(keys[step, word], return_index=True, return_inverse=True)
        counts = [np.bincount(piece, batch.column(k).to_numpy()[word], len(found)).astype(np.int64) for k in (1, 2)]
        yield pa.RecordBatch.from_arrays([pa.array(parents[step[one], word[one]].view(np.int64)), pa.array(found.view(np.int64)),
                                          *map(pa.array, counts)], ["parent", "piece", "toxic", "ordinary"])


class _Share:
    """Pieces of one share of the model, sorted, with their values if there are any."""

    def __init__(self, rows: DataFrame, number: int, shares: int, value: str | None):
        family = F.col("piece").bitwiseAND(int(_FAMILY))
        found = rows.where((family == 0) | (family % shares == number)).select("piece", *([value] if value else [])).toArrow()
        keys = found.column(0).to_numpy().view(U64)
        order = np.argsort(keys)
        self.keys, self.number, self.shares = keys[order], number, shares
        self.values = found.column(1).to_numpy()[order] if value else None

    def walk(self, keys: np.ndarray):
        """Follow all words' paths as far as they are known: (words, places of their pieces) for each step.

        Words of other shares are left out; the first share has those of less than three letters.
        """
        family = keys[-1] & _FAMILY
        alive = np.where(family == 0, self.number == 0, family % U64(self.shares) == self.number)
        for step in keys if len(self.keys) else ():
            words = np.flatnonzero(alive & (step != 0))
            at = np.minimum(np.searchsorted(self.keys, step[words]), len(self.keys) - 1)
            known = self.keys[at] == step[words]
            alive[words[~known]] = False
            yield words[known], at[known]


def _shares(rows: DataFrame, value: str | None = None):
    """Shares of the model, and whether each is the last."""
    shares = max(1, -(-rows.count() // PIECES_AT_ONCE))
    for number in range(shares):
        yield _Share(rows, number, shares, value), number == shares - 1


def _shared_counts(docs: DataFrame, column: str, pieces: DataFrame) -> DataFrame:
    """(piece, seen): occurrences of the pieces in all documents."""
    counted = None
    for share, _ in _shares(pieces):
        sent = docs.sparkSession.sparkContext.broadcast(share)

        def count(batches, sent=sent):
            seen = np.zeros(len(sent.value.keys), np.int64)
            for batch in batches:
                for _, _, data, bounds in chunks(batch.column(0), CHUNK):
                    low, starts, ends, word, _ = _distinct_words(data, bounds)
                    times = np.bincount(word, minlength=len(starts))
                    for words, at in sent.value.walk(beginnings(low, starts, ends)):
                        seen += np.bincount(at, times[words], len(seen)).astype(np.int64)
            parts = [seen[k:k + SLICE].tobytes() for k in range(0, len(seen), SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

        def add_up(batches, sent=sent):
            sums = {}
            for batch in batches:
                for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
            for k, seen in sums.items():
                keys = sent.value.keys[k * SLICE:(k + 1) * SLICE].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], ["piece", "seen"])

        part = (docs.select(column).mapInArrow(count, "slice int, counts binary").repartition("slice")
                .mapInArrow(add_up, "piece long, seen long"))
        counted = part if counted is None else counted.union(part)
    return counted.groupBy("piece").agg(F.sum("seen").alias("seen"))


def fit(docs: DataFrame, labelled: DataFrame, column: str) -> DataFrame:
    """The model: (piece, step), with the log ratio of taking the step to each piece."""
    words = (labelled.select("toxic", column).mapInArrow(_class_words, "word binary, toxic long, ordinary long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    pieces = (words.mapInArrow(_class_pieces, "parent long, piece long, toxic long, ordinary long")
              .repartition("parent").groupBy("parent", "piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    siblings = Window.partitionBy("parent")
    for c in ("toxic", "ordinary"):
        pieces = (pieces.withColumn(f"{c}_above", F.sum(c).over(siblings))
                  .withColumn(f"{c}_freed", F.sum(F.least(c, F.lit(DISCOUNT))).over(siblings)))
    # Steps that neither class saw more often than the discount count as unseen: they tell nothing.
    known = materialize(pieces.where(F.greatest("toxic", "ordinary") > DISCOUNT))
    seen = materialize(_shared_counts(docs, column, known))
    known = known.join(seen, "piece").join(seen.toDF("parent", "seen_above"), "parent", "left")
    shared = F.col("seen") / F.col("seen_above")

    def taken(c):
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0)) + F.col(f"{c}_freed") * shared
        return F.when(F.col(f"{c}_above") > 0, own / F.col(f"{c}_above")).otherwise(shared)

    return materialize(known.select("piece", F.coalesce(F.log(taken("toxic") / taken("ordinary")), F.lit(0.0)).alias("step")))


def add_excess(docs: DataFrame, column: str, model: DataFrame) -> DataFrame:
    """Add ``excess``: how far the words' log ratios exceed ``CLEAR``, per word of the text."""
    docs = docs.withColumn("excess", F.lit(0.0))
    for share, last in _shares(model, "step"):
        sent = docs.sparkSession.sparkContext.broadcast(share)

        def worker(sent=sent):
            def compute(batch):
                (_, _, data, bounds), = chunks(batch.column(column), 1 << 62)
                low, starts, ends, word, rows = _distinct_words(data, bounds)
                ratios = np.zeros(len(starts))
                for words, at in sent.value.walk(beginnings(low, starts, ends)):
                    ratios[words] += sent.value.values[at]
                over = np.maximum(ratios - CLEAR, 0)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(over[word])])[rows]) / np.maximum(np.diff(rows), 1)
                return [pa.array(batch.column("excess").to_numpy() + np.maximum(sums, 0))]

            return compute

        docs = add_columns(docs, column, "excess double", worker, CHUNK)
        docs = docs if last else materialize(docs)
    return docs


def _odds(counts: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and shift of the log odds over (evidence, toxic documents, all documents), by Newton steps."""
    evidence, toxic, every = np.array(counts, float).T
    inputs = np.stack([evidence, np.ones(len(evidence))], 1)
    pull, at = np.diag([0.1, 1e-3]), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        bend = (inputs * (every * guess * (1 - guess))[:, None]).T @ inputs + pull
        at = at - np.clip(np.linalg.solve(bend, inputs.T @ (every * guess - toxic) + pull @ at), -1, 1)
    return max(float(at[0]), 0.0), float(at[1])


def _probably_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Leave out documents whose ``_id`` is surely not in ``known``, so that the join doesn't shuffle their texts.

    A bitmap of fixed size holds the hashed ids; some documents without a label pass.
    """
    place = F.pmod(F.xxhash64("_id"), F.lit(ID_BITS))
    bitmaps = (known.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Add ``excess`` and ``score`` (0 to 1, higher for likelier toxic) to every document.

    ``labels`` has the ids and ``toxic``: 1 or 0.  Existing columns of these two names are replaced.
    """
    known = (labels.where("toxic in (0, 1)").groupBy(F.col(id_column).alias("_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    texts = _probably_labelled(docs.select(F.col(id_column).alias("_id"), column), known).join(known, "_id")
    aside = F.pmod(F.xxhash64("_id"), F.lit(4)) == 0
    docs = docs.drop("excess", "score")
    if texts.where(~aside).agg(F.count_distinct("toxic")).first()[0] < 2:
        return docs.withColumns({"excess": F.lit(0.0), "score": F.lit(0.0)})
    model = fit(docs, texts.where(~aside), column)
    evidence = F.log(F.greatest("excess", F.lit(FLOOR)) / FLOOR)
    counts = (add_excess(texts.where(aside), column, model).groupBy(F.round(evidence, 1).alias("evidence"))
              .agg(F.sum("toxic"), F.count("*")).collect())
    slope, shift = _odds([tuple(r) for r in counts] or [(0.0, 0, 1)])
    return add_excess(docs, column, model).withColumn("score", 1 / (1 + F.exp(-(slope * evidence + shift))))


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "excess")
