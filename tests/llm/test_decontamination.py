"""Occurrences of test items against a scan over every word window."""

import random
import re

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm import decontamination
from tierflow.llm.decontamination import find_items


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    have, hit, found = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        for at in range(max(1, len(parts) - window + 1) if parts else 0):
            part = parts[at:at + window]
            for i in range(len(have) - len(part) + 1):
                if have[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(name)
    return len(have), len(hit), sorted(found)


def cases():
    rng = random.Random(5)
    items = [(str(i), sentence(rng, rng.choice([1, 2, 3, 9, 10, 11, 30]))) for i in range(25)]
    items += [("copy", items[0][1]), ("none", "?!"), ("null", None), ("same", "a a a a a a a a a a a a")]
    texts = [*ODD, *(t for _, t in items[:12]), "a " * 700]
    for _ in range(40):
        parts = [sentence(rng, rng.randrange(300))]
        for _, text in rng.sample(items[:25], 2):
            have = text.split()
            parts += [" ".join(have[rng.randrange(3):]).upper(), sentence(rng, 5)]
        texts.append(", ".join(parts))
    return items, texts


def test_equals_brute_force(spark, monkeypatch):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = [brute_force(t, items, 10) for t in texts]
    for block in (1 << 20, 300):  # one pass, and several blocks of items
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        rows = find_items(documents(spark, texts), bench).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == want


def test_no_items(spark):
    rows = find_items(documents(spark, ["a b"]), spark.createDataFrame([], "item_id string, text string")).collect()
    assert [(r.n_words, r.n_hit) for r in rows] == [(2, 0)]
