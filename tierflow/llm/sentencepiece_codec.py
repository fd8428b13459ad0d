"""Offset-preserving SentencePiece encoding and decoding of whole documents.

Text is normalised by longest-prefix matches in the model's compiled character
map, and every normalised byte remembers the original byte it came from.  That
alignment projects each piece back to a byte span of the original text.

Merges never join text across the start of a run of spaces (checked on the
vocabulary when the model is loaded), so each distinct stretch ``<spaces><word>``
is encoded once per few megabytes of text and its pieces are reused wherever it occurs.

Null and empty texts give no pieces but the requested end id.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.batches import add_columns, binary_array, chunks, ranges
from tierflow.session import table

SPACE = "▁"  # how vocabularies write a space
CHUNK = 3 << 19


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rule that matches at ``at``, and its replacement."""
        if not self.units:
            return None
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


def normalize(text: bytes, rules: CharacterMap, dummy_prefix: bool = True,
              squeeze: bool = False) -> tuple[bytes, np.ndarray]:
    """Normalised bytes with plain spaces, and the original offset of each byte and of the end."""
    out, origin, at, mark = bytearray(), [], 0, SPACE.encode()
    end = len(text)
    while at < len(text):
        rule = rules.longest(text, at)
        if rule is None:
            lead = text[at]
            step = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            new = text[at:at + step]
        else:
            step, new = rule
        for byte in new.replace(mark, b" "):
            if squeeze and byte == 0x20 and (not out or out[-1] == 0x20):
                continue
            out.append(byte)
            origin.append(at)
        at += step
    while squeeze and out and out[-1] == 0x20:
        out.pop()
        end = origin.pop()
    if out and dummy_prefix:
        out.insert(0, 0x20)
        origin.insert(0, origin[0])
    return bytes(out), np.array([*origin, end], np.int64)


class Codec:
    """One loaded model."""

    def __init__(self, model: str | bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        blob = model if isinstance(model, bytes) else open(model, "rb").read()
        self.lib = sentencepiece.SentencePieceProcessor(model_proto=blob)
        spec = sentencepiece_model_pb2.ModelProto.FromString(blob).normalizer_spec
        self.rules = CharacterMap(spec.precompiled_charsmap)
        self.dummy, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        pieces = [self.lib.id_to_piece(i) for i in range(self.lib.get_piece_size())]
        self.lengths = np.array([1 if self.lib.is_byte(i) else len(p.replace(SPACE, " ").encode())
                                 for i, p in enumerate(pieces)], np.int64)
        self.splits = self.dummy and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.plain = self.dummy and not self.squeeze and not self.rules.units
        self.lone_space = self.lib.piece_to_id(SPACE)
        self.unknown = self.lib.unk_id()

    def _pieces(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of distinct normalised stretches: number of ids each, all ids, and the ids' byte lengths."""
        texts = [s[self.dummy:].decode("utf-8", "replace") for s in stretches]  # the library adds the first space
        found = self.lib.encode(texts, num_threads=1)
        if self.dummy:
            found = [ids or [self.lone_space] for ids in found]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum()))
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as the text that it stands for
            names = chain.from_iterable(x or [SPACE] for x in self.lib.encode(texts, out_type=str, num_threads=1))
            lengths = np.where(ids == self.unknown, [len(p.replace(SPACE, " ").encode()) for p in names], lengths)
        return counts, ids, lengths

    def _normalized(self, column: pa.Array):
        """All rows' normalised bytes and row offsets; alignments where they aren't a plain shift."""
        marked = pc.match_substring(column, SPACE) if self.plain else pa.array([True] * len(column))
        special = np.flatnonzero(np.asarray(marked))
        if not len(special):
            empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
            return pc.if_else(pc.equal(column, empty), empty,
                              pc.binary_join_element_wise(empty, column, space)), {}
        texts, origins = column.to_pylist(), {}
        for i, text in enumerate(texts):
            if marked[i].as_py():
                new, origins[i] = normalize(text.encode(), self.rules, self.dummy, self.squeeze)
                texts[i] = new.decode("utf-8", "replace")
            elif text:
                texts[i] = " " + text
        return pa.array(texts, pa.large_string()), origins

    def encode(self, column: pa.Array, end_id: bool) -> list[pa.Array]:
        """Ids and, for each piece, the original byte offset where it ends."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        joined, origins = self._normalized(column)
        (_, _, data, bounds), = chunks(joined, 1 << 62)
        rows = len(bounds) - 1
        if self.splits and len(data):
            start = data == 0x20
            start[1:] &= data[:-1] != 0x20
            start[bounds[:-1][bounds[:-1] < len(data)]] = True
            cuts = np.append(np.flatnonzero(start), len(data))
        else:
            cuts = np.unique(bounds)
        stretches = binary_array(data, cuts).dictionary_encode()
        which = stretches.indices.to_numpy()
        sizes, pool, pool_lengths = self._pieces(stretches.dictionary.to_pylist())
        counts = sizes[which]
        taken = ranges((np.cumsum(sizes) - sizes)[which], counts)
        ids, ends = pool[taken], np.cumsum(pool_lengths[taken], dtype=np.int64)
        upto = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(cuts, bounds)]
        n_pieces = np.diff(upto)
        row = np.repeat(np.arange(rows), n_pieces)
        ends = ends - bounds[row]
        if not origins:
            ends -= 1
        else:
            shifted = np.ones(rows, np.int64)
            shifted[list(origins)] = 0
            ends -= shifted[row]
            for i, origin in origins.items():
                ends[upto[i]:upto[i + 1]] = origin[ends[upto[i]:upto[i + 1]]]
        if end_id:
            lengths = np.diff(np.asarray(pc.fill_null(pc.binary_length(column), 0)), prepend=0)
            lengths = np.cumsum(lengths)
            ids = np.insert(ids, upto[1:], self.lib.eos_id())
            ends = np.insert(ends, upto[1:], lengths)
            upto = upto + np.arange(rows + 1)
        offsets = pa.array(upto.astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, ends)]


def encode(df: DataFrame, model: str, column: str = "text", end_id: bool = True) -> DataFrame:
    """Add ``ids`` and ``ends``: the pieces of each text and the original byte offset where each ends.

    Piece k covers the original bytes from the end of piece k - 1 (0 for the
    first) to its own end.  ``model`` is the path of a model file on the
    submitting machine; its bytes travel with the tasks.
    """
    with open(model, "rb") as file:
        blob = df.sparkSession.sparkContext.broadcast(file.read())

    def worker():
        codec = Codec(blob.value)
        return lambda batch: codec.encode(batch.column(column), end_id)

    return add_columns(df, column, "ids array<int>, ends array<int>", worker, CHUNK)


def encode_and_check(df: DataFrame, model: str, column: str = "text", end_id: bool = True) -> DataFrame:
    """Add ``ids`` and ``round_trip``: whether they decode to the text again (a null text counts as empty).

    Both happen in one step, so each task holds one model.
    """
    with open(model, "rb") as file:
        blob = df.sparkSession.sparkContext.broadcast(file.read())

    def worker():
        codec = Codec(blob.value)

        def compute(batch):
            ids, _ = codec.encode(batch.column(column), end_id)
            texts = batch.column(column).to_pylist()
            same = [codec.lib.decode(own.values.to_numpy().tolist()) == (text or "") for own, text in zip(ids, texts)]
            return [ids, pa.array(same, pa.bool_())]

        return compute

    return add_columns(df, column, "ids array<int>, round_trip boolean", worker, CHUNK)


def decode(df: DataFrame, model: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the ids in ``column`` stand for; null ids give an empty text."""
    from pyspark.sql.types import StringType, StructField, StructType

    with open(model, "rb") as file:
        blob = df.sparkSession.sparkContext.broadcast(file.read())
    passed = [f for f in df.schema.fields if f.name != into]

    def run(batches):
        import sentencepiece
        lib = sentencepiece.SentencePieceProcessor(model_proto=blob.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [lib.decode(ids) if ids else "" for ids in
                         ([] if x is None else x.values.to_numpy().tolist() for x in part.column(column))]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in passed] + [pa.array(texts, pa.string())],
                                                 [f.name for f in passed] + [into])

    return df.mapInArrow(run, StructType([*passed, StructField(into, StringType())]))


def token_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of its ids and of the text they decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    encoded = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids", F.coalesce(F.element_at("ends", -1), F.lit(0)).cast("long").alias("n_bytes"))
    return decode(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "n_bytes")
