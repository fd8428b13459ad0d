"""Cuts against a plain version, with odd rows."""

import hashlib
import random
import re

import numpy as np

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm.fill_in_middle import SkipLists, cut_documents, fill_in_middle, restored


def plain_cut(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    first, middle, last = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


def made_up_texts():
    rng = random.Random(3)
    texts = [*ODD, "has a <S> marker", "<P", "P>", "a<", "<", "12é", "word " * 9000]
    return texts + [sentence(rng, rng.randrange(60)) for _ in range(40)] + \
        ["".join(rng.choices("ab <PSM>é日🙂\n", k=rng.randrange(40))) for _ in range(200)]


def test_cuts_and_round_trip(spark):
    texts = made_up_texts()
    cut = fill_in_middle(documents(spark, texts)).withColumn("back", restored()).orderBy("doc_id")
    rows = cut.collect()
    assert {"items", "bucket"} <= set(cut.columns)
    assert [(r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows] == [plain_cut(i, t) for i, t in enumerate(texts)]
    assert [r.back for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_clashing_names_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text", 1), (None, "some text", 2), (3, None, 3)], "doc_id long, text string, output int")
    rows = fill_in_middle(docs).orderBy("doc_id").collect()
    assert rows[0].output == rows[1].output and "some" in rows[0].output and rows[2].output == ""
    assert fill_in_middle(docs.where("false")).count() == 0


def test_every_rank_is_reached():
    texts = ["", "ab c", "é" * 500 + "word" * 3 + "!" * 300, "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    lists = SkipLists(data, bounds)
    units = [re.findall(r"[A-Za-z]+|[^A-Za-z]", t) for t in texts]
    for k in range(max(map(len, units)) + 1):
        ranks = np.array([min(k, len(u)) for u in units])
        offsets, points = lists.find(ranks)
        passed = ["".join(u[:r]) for u, r in zip(units, ranks)]
        assert points.tolist() == [len(p) for p in passed]
        assert (offsets - bounds[:-1]).tolist() == [len(p.encode()) for p in passed]
    assert len(lists.lanes) > 2


def test_documents_of_a_folder(spark, tmp_path):
    texts = made_up_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = cut_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    want = [plain_cut(i, t) for i, t in enumerate(texts)]
    assert [r.output_sha256 for r in rows] == [hashlib.sha256(w[-1].encode()).hexdigest() for w in want]
    assert [r.restored_sha256 for r in rows] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]
    assert [(r.n, r.form) for r in rows] == [w[:2] for w in want]
