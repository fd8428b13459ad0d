"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into leaves at places where pre-tokens always end
(a visible ASCII character before an ASCII space), so leaves encode on their
own.  A segment tree over the leaves holds characters and tokens; an edit
re-encodes the leaves that it touches, and a neighbour where the cut beside it
no longer holds, and updates the sums above them.

Positions are code points.  Null and empty texts have one empty leaf and no
tokens.  Edits beyond the end of a text work at its end; a null edit changes nothing.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierflow.llm.batches import add_columns, binary_array, column_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 512
TREE = "struct<chars:array<int>,tokens:array<int>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a byte-level vocabulary file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoding(ranks: dict[bytes, int]):
    import tiktoken
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def sum_tree(leaves: list[int]) -> list[int]:
    """Sums over pairs of leaves, pairs of pairs, ...: the root is at 1, the leaves fill the second half."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def _set(tree: list[int], leaf: int, value: int) -> None:
    at = leaf + len(tree) // 2
    change = value - tree[at]
    while at and change:
        tree[at] += change
        at //= 2


def _leaf_at(tree: list[int], position: int) -> tuple[int, int]:
    """The leaf that holds a position (the last with text for the end), and where the leaf starts."""
    at, start = 1, 0
    position = max(min(position, tree[1] - 1), 0)
    while at < len(tree) // 2:
        at *= 2
        if position - start >= tree[at]:
            start += tree[at]
            at += 1
    return at - len(tree) // 2, start


def _cut_holds(text: str, at: int) -> bool:
    return at in (0, len(text)) or "!" <= text[at - 1] <= "~" and text[at] in " \t\n\r"


def edit(text: str, chars: list[int], tokens: list[int], start: int, removed: int, inserted: str, count) -> tuple[str, int]:
    """Apply one edit to a text and, in place, to its trees; returns the text and how much was re-encoded."""
    start = max(min(start, len(text)), 0)
    stop = min(start + max(removed, 0), len(text))
    first, begin = _leaf_at(chars, start)
    if begin == start > 0:  # the cut before this leaf may have lost its space
        first, begin = _leaf_at(chars, start - 1)
    last, end = _leaf_at(chars, max(stop - 1, start))
    end += chars[last + len(chars) // 2]
    new, shift = text[:start] + inserted + text[stop:], len(inserted) - (stop - start)
    while not _cut_holds(new, end + shift):
        last, end = _leaf_at(chars, end)
        end += chars[last + len(chars) // 2]
    region = new[begin:end + shift]
    for leaf in range(first, last + 1):
        _set(chars, leaf, len(region) if leaf == first else 0)
        _set(tokens, leaf, count(region) if leaf == first else 0)
    return new, len(region)


def _leaves(column: pa.Array, encoder) -> tuple[list[list[int]], list[list[int]]]:
    """Characters and tokens of each row's leaves; each distinct stretch of text is encoded once."""
    data, bounds = column_bytes(column)
    if not len(data):
        return [[0] for _ in column], [[0] for _ in column]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & np.isin(data[1:], [0x20, 0x09, 0x0A, 0x0D])
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    stretches = binary_array(data, cuts, pa.large_binary()).dictionary_encode()
    texts = [s.decode("utf-8", "replace") for s in stretches.dictionary.to_pylist()]
    counts = np.array([len(x) for x in map(encoder.encode_ordinary, texts)])[stretches.indices.to_numpy()]
    tokens = np.concatenate([[0], np.cumsum(counts)])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[cuts]
    row = np.searchsorted(bounds, cuts[:-1], side="right") - 1
    leaf = (cuts[:-1] - bounds[row]) // LEAF_BYTES
    new = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(leaf, prepend=-1))
    ends = np.append(new[1:], len(cuts) - 1)
    sizes, sums = (chars[ends] - chars[new]).tolist(), (tokens[ends] - tokens[new]).tolist()
    at = np.searchsorted(row[new], np.arange(len(bounds))).tolist()
    return [sizes[a:b] or [0] for a, b in zip(at, at[1:])], [sums[a:b] or [0] for a, b in zip(at, at[1:])]


def _tree_array(chars: list[list[int]], tokens: list[list[int]]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x, pa.list_(pa.int32())) for x in (chars, tokens)], ["chars", "tokens"])


def count_tokens(df: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """Add ``tree`` and ``n_tokens`` for each text; ``ranks`` is the path of a vocabulary file."""
    known = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def worker():
        encoder = encoding(known.value)

        def compute(batch):
            chars, tokens = _leaves(batch.column(column), encoder)
            return [_tree_array([*map(sum_tree, chars)], [*map(sum_tree, tokens)]), pa.array(map(sum, tokens), pa.int64())]

        return compute

    return add_columns(df, column, f"tree {TREE}, n_tokens long", worker)


def apply_edits(df: DataFrame, ranks: str, edits: str = "edits", column: str = "text") -> DataFrame:
    """Apply each row's ``edits`` (array of start, removed, inserted; in order) to its text and ``tree``.

    ``n_tokens`` follows, and ``n_encoded`` tells how many characters were encoded again.
    """
    known = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def worker():
        encoder = encoding(known.value)

        def compute(batch):
            texts, chars, tokens, encoded = [], [], [], []
            for text, tree, changes in zip(pc.fill_null(batch.column(column), "").to_pylist(), batch.column("tree").to_pylist(), batch.column(edits).to_pylist()):
                done = 0
                for change in changes or []:
                    if change is not None:
                        text, size = edit(text, tree["chars"], tree["tokens"], change["start"] or 0, change["removed"] or 0, change["inserted"] or "",
                                          lambda t: len(encoder.encode_ordinary(t)))
                        done += size
                texts.append(text)
                chars.append(tree["chars"])
                tokens.append(tree["tokens"])
                encoded.append(done)
            return [pa.array(texts, pa.string()), _tree_array(chars, tokens), pa.array([t[1] for t in tokens], pa.int64()), pa.array(encoded, pa.int64())]

        return compute

    return add_columns(df, column, f"`{column}` string, tree {TREE}, n_tokens long, n_encoded long", worker)
