"""Fill-in-the-middle training texts, cut with indexable skip lists.

A text is cut into units: runs of ASCII letters, and every other character by
itself.  Its units form a skip list whose links tell how many units and how
many code points they pass, so a descent from the highest lane reaches any rank
exactly and knows its place in the text.  The lists of many texts are built and
descended together.

Two random ranks cut a text into prefix, middle and suffix, which are written in
the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``),
each after its marker.  Some texts stay as they are (``plain``): a share of all
by chance, empty ones (null counts as empty) and those that hold a marker.  The
same id and seed always give the same cuts; a null id counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import U64, add_columns, binary_array, byte_table, column_bytes, mix
from tierflow.session import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
LANE_BITS = 3  # each lane has an eighth of the places of the one below
_LETTERS = byte_table([*range(65, 91), *range(97, 123)])


class SkipLists:
    """One skip list of units for each text of a chunk.

    Place ``k`` of a list lies before unit ``k``; the last place is the end.
    ``lanes`` hold, from the bottom up, the places on them (numbered over all
    texts) with the units and code points that the link to the next one passes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        letter = _LETTERS[data]
        begins = (data & 0xC0) != 0x80
        unit = begins.copy()
        unit[1:] &= ~(letter[1:] & letter[:-1])
        unit[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(unit)
        before = np.searchsorted(starts, bounds)
        self.sizes = np.diff(before)
        texts = len(self.sizes)
        points = np.concatenate([[0], np.cumsum(begins)])
        # Every text has one place more than it has units: its end.
        self.heads = before[:-1] + np.arange(texts)
        ends = before[1:] + np.arange(texts)
        self.offsets = np.empty(len(starts) + texts, np.int64)
        is_end = np.zeros(len(self.offsets), bool)
        is_end[ends] = True
        self.offsets[~is_end], self.offsets[ends] = starts, bounds[1:]
        places, code_points = np.arange(len(self.offsets)), points[self.offsets]
        heights = mix(places.astype(U64) + U64(1))
        heights[self.heads] = 0  # heads are on every lane
        self.lanes, on = [], places
        while True:
            units, width = (np.diff(np.append(x[on], x[on][-1:])) for x in (places, code_points))
            last = np.isin(on, self.heads, assume_unique=True)
            stop = np.append(last[1:], True)  # the next place is another text's head
            units[stop], width[stop] = np.iinfo(np.int32).max, 0
            self.lanes.append((on, units, width))
            if len(on) == texts:
                break
            on = on[heights[on] & U64((1 << LANE_BITS * len(self.lanes)) - 1) == 0]

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte offset in the chunk, and code points passed, of one rank in each text."""
        at, left, passed = self.heads.copy(), ranks.copy(), np.zeros(len(ranks), np.int64)
        for on, units, width in reversed(self.lanes):
            link = np.searchsorted(on, at)
            going = np.flatnonzero(units[link] <= left)
            while len(going):
                left[going] -= units[link[going]]
                passed[going] += width[link[going]]
                link[going] += 1
                going = going[units[link[going]] <= left[going]]
            at = on[link]
        return self.offsets[at], passed


def draws(id_column: str, seed: int) -> Column:
    """Four random numbers below 2**32 for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", column: str = "text", seed: int = 1,
                   share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every document.

    ``share`` percent of the texts are cut, ``suffix_first`` percent of those as
    ``spm``.  Existing columns of these names are replaced.
    """
    def worker():
        def compute(batch):
            data, bounds = column_bytes(batch.column(column))
            lists = SkipLists(data, bounds)
            drawn = batch.column("_draws").flatten().to_numpy().reshape(-1, 4)
            ranks = np.sort(drawn[:, :2] % (lists.sizes[:, None] + 1), axis=1)
            (one, prefix), (two, upto) = lists.find(ranks[:, 0]), lists.find(ranks[:, 1])
            forms, parts, whole = [], [], data.tobytes()
            for start, end, a, b, kind, order in zip(bounds[:-1].tolist(), bounds[1:].tolist(), one.tolist(), two.tolist(),
                                                     (drawn[:, 2] % 100).tolist(), (drawn[:, 3] % 100).tolist()):
                text = whole[start:end]
                if kind >= share or not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    forms.append("plain")
                    parts.append(text)
                    continue
                first, middle, last = whole[start:a], whole[a:b], whole[b:end]
                forms.append("spm" if order < suffix_first else "psm")
                parts.append(b"".join((SUFFIX, last, PREFIX, first, MIDDLE, middle) if order < suffix_first
                                      else (PREFIX, first, SUFFIX, last, MIDDLE, middle)))
            plain = np.array([f == "plain" for f in forms])
            output = binary_array(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), pa.string())
            return [pa.array(lists.sizes), pa.array(forms), pa.array(prefix, mask=plain), pa.array(upto - prefix, mask=plain), output]

        return compute

    drawn = docs.withColumn("_draws", draws(id_column, seed))
    return add_columns(drawn, column, "n_units long, form string, prefix_chars long, middle_chars long, output string", worker).drop("_draws")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output and its form."""
    part = F.split(output, "<[PSM]>")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cut, with checksums of the training text and of the text rebuilt from it."""
    cut = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
