"""Held-out accuracy on made-up rude documents, odd rows, and shares of a model too large for one broadcast."""

import random

from tests.llm.rows import ODD, sentence
from tierflow.llm import toxicity
from tierflow.llm.toxicity import score_toxicity


def made_up(spark, n=1500):
    """Documents in which a tenth hold a few inflected rude words; all words here are invented."""
    rng, rows = random.Random(4), []
    for i in range(n):
        words, rude = sentence(rng, rng.randrange(30, 150)).split(), rng.random() < 0.15
        for _ in range(len(words) // 10 if rude else 0):
            words[rng.randrange(len(words))] = rng.choice(["Ambrumbl", "cednarzü"]) + rng.choice(["e", "ed", "ing", "er", "iest", "é"]) + str(rng.randrange(9))
        rows.append((i, " ".join(words), int(rude)))
    rows += [(n + i, t, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, truth int")


def test_held_out_accuracy(spark):
    docs = made_up(spark)
    labels = docs.where("doc_id % 3 = 0").selectExpr("doc_id", "truth toxic")
    rows = score_toxicity(docs.selectExpr("*", "'x' excess"), labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.truth is not None and r.doc_id % 3]
    assert sum((r.score >= 0.3) == bool(r.truth) for r in unseen) >= 0.98 * len(unseen)
    assert all(r.score < 0.3 for r in rows if r.truth is None)


def test_a_model_in_shares_scores_alike(spark, monkeypatch):
    docs = made_up(spark, 300)
    labels = docs.selectExpr("doc_id", "truth toxic")
    whole = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    monkeypatch.setattr(toxicity, "PIECES_AT_ONCE", 200)
    assert all(abs(whole[r.doc_id] - r.score) < 1e-9 for r in score_toxicity(docs, labels).collect())


def test_missing_labels_and_empty_tables(spark):
    docs = made_up(spark, 20)
    assert {r.score for r in score_toxicity(docs, docs.selectExpr("doc_id", "0 toxic")).collect()} == {0.0}
    odd = spark.createDataFrame([(1, None), (1, 1), (None, 1), (2, 7)], "doc_id long, toxic int")
    assert score_toxicity(docs, odd).count() == docs.count()
    assert score_toxicity(docs.where("false"), docs.selectExpr("doc_id", "truth toxic")).count() == 0


def test_few_texts_without_a_label_reach_the_join(spark):
    docs = spark.range(-5000, 5000).selectExpr("id _id", "'x' text")
    known = docs.where("_id % 10 = 0").select("_id")
    kept = {r._id for r in toxicity._probably_labelled(docs, known).collect()}
    assert kept >= set(range(-5000, 5000, 10)) and len(kept) < 1010
