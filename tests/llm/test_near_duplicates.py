"""Groups of similar documents against all pairs."""

import random
import re

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets, name = [shingles(t, size) for t in texts], list(range(len(texts)))

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                name[max(top(i), top(j))] = min(top(i), top(j))
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [*ODD, "one", "two words", "Two WORDS", "words two"]
    for _ in range(12):
        text = sentence(rng, rng.randrange(20, 200))
        texts.append(text)
        for _ in range(rng.randrange(6)):  # chains: each copy is an edit of the one before
            text = edited(rng, text, rng.choice([0, 1, 1, 2]))
            texts.append(text)
    texts += [texts[20]] * 30
    rng.shuffle(texts)
    for size in (2, 5):
        rows = near_duplicates(documents(spark, texts).repartition(5), shingle=size).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component) for r in rows] == brute_force(texts, size, 80)


def test_pairs_among_many_half_similar_documents(spark):
    rng = random.Random(5)
    common = [sentence(rng, 6) for _ in range(60)]
    chosen = [sorted(rng.sample(range(60), 42)) for _ in range(3000)]
    chosen += [sorted(rng.sample(lines, 39)) for lines in chosen[::30]]  # copies without three of the lines
    texts = [" ".join(common[k] for k in lines) for lines in chosen]
    found = dict(near_duplicates(documents(spark, texts).repartition(5), shingle=2).select("doc_id", "component").collect())
    assert [k for k in range(100) if found[3000 + k] != found[30 * k]] == []


def test_without_documents(spark):
    assert near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
