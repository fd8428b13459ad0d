"""Repeated passages against a scan over every window."""

import random
import re

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm.passage_dedup import remove_repeated_passages


def brute_force(texts, window=50):
    first, split = {}, [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), i)
    out = []
    for i, words in enumerate(split):
        gone = {k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < i for k in range(at, at + window)}
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def shared_texts(seed, passages=(49, 50, 51, 90, 300)):
    rng = random.Random(seed)
    shared = [sentence(rng, n) for n in passages] + ["same " * 130]
    texts = [*ODD, *shared]
    for _ in range(60):
        parts = [sentence(rng, rng.randrange(40))]
        for passage in rng.choices(shared, k=rng.randrange(4)):
            words = passage.split()
            cut = rng.randrange(len(words) // 3)
            parts += [" ".join(words[cut:len(words) - rng.randrange(3)]), sentence(rng, rng.randrange(30))]
        texts.append("\n".join(parts))
    texts += texts[-3:] + [texts[-1]] * 20
    rng.shuffle(texts)
    return texts


def test_equals_brute_force(spark):
    for seed in (1, 2):
        texts = shared_texts(seed)
        rows = remove_repeated_passages(documents(spark, texts).repartition(6)).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_removed, r.kept) for r in rows] == brute_force(texts)
        assert rows[3]["items"] == "n3" and rows[3].bucket == rows[3].ranges == 3


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, ["x"]).where("false")).count() == 0
