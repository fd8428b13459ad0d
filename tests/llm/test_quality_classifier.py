"""Held-out accuracy on made-up good and bad documents, and odd rows."""

import random

from tests.llm.rows import ODD, sentence
from tierflow.llm.quality_classifier import acceptable, classify


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        good = rng.random() < 0.7
        text = sentence(rng, rng.randrange(20, 90))
        if not good:
            text = " ".join(w + rng.choice(["%%%", "!!"]) for w in text.split())
        rows.append((i, text, rng.choice(["en", "de"] if good else ["de", "xx"]), f"s{rng.randrange(4)}", len(text), int(good)))
    rows += [(1000 + i, t, None, None, None, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, truth int")
    scored = classify(docs, docs.where("doc_id % 3 = 0").selectExpr("doc_id", "truth quality")).collect()
    assert len(scored) == len(rows)
    unseen = [r for r in scored if r.doc_id % 3 and r.doc_id < 1000]
    assert sum(r.kept == bool(r.truth) for r in unseen) >= 0.98 * len(unseen)
    assert sum(not r.kept for r in unseen if r.truth) <= 0.01 * len(unseen)
    assert all(r.kept and r.score == 1 for r in classify(docs, docs.selectExpr("doc_id", "1 quality")).collect())
    assert classify(docs.where("false"), docs.selectExpr("doc_id", "truth quality")).count() == 0


def test_rude_and_stuttering_documents_go(spark):
    """Made-up documents: some with a few inflected rude words, some that only repeat words."""
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        kind, words = rng.choice(["good", "good", "rude", "stutter"]), sentence(rng, rng.randrange(60, 120)).split()
        if kind == "rude":
            for _ in range(4):
                words[rng.randrange(len(words))] = "grumbl" + rng.choice(["e", "ed", "ing", "er", "iest"]) + str(rng.randrange(9))
        if kind == "stutter":
            words = [w for w in words[:12] for _ in range(8)]
        rows.append((i, " ".join(words), int(kind != "stutter"), int(kind == "rude")))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    scored = classify(docs, acceptable(docs.where("doc_id % 2 = 0"))).collect()
    unseen = {r.doc_id: r.kept for r in scored if r.doc_id % 2}
    assert sum(unseen[i] == bool(good and not rude) for i, _, good, rude in rows if i % 2) >= 0.97 * len(unseen)
    odd = spark.createDataFrame([(1, None, None), (2, 1, None), (3, None, 1), (4, 0, 0)], "doc_id long, quality int, toxic int")
    assert [r.quality for r in acceptable(odd).orderBy("doc_id").collect()] == [None, 1, 0, 0]
