"""Rule counts and log ratios against plain Python."""

import random
import re
from collections import Counter

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm import quality_rules
from tierflow.llm.quality_rules import LEAST_RATIO, apply_rules


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {k for i, t in enumerate(triples) if often[t] > 1 for k in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_equal_plain_python_and_junk_goes(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "PRIOR", 100)  # a few dozen documents can't outweigh the usual one
    rng = random.Random(8)
    texts = [*ODD, "a b c a b c", "x y\nx y\n\n \nx y\n#<>|&", "a\x85b\xa0c d"]
    texts += [sentence(rng, rng.randrange(40, 300)) + "\nsame line here\nsame line here" * rng.randrange(3) for _ in range(60)]
    junk = [" ".join(f"q{rng.randrange(10 ** 9)}%%%" for _ in range(200)) for _ in range(8)]
    docs = documents(spark, texts + junk)
    trusted = docs.where(f"doc_id between {len(ODD) + 3} and {len(ODD) + 50}").select("doc_id")
    rows = apply_rules(docs, trusted).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows] == [brute_force(t) for t in texts + junk]
    assert all(r.kept == (not r.base_failed and r.ratio >= LEAST_RATIO) for r in rows)
    assert not any(r.kept for r in rows[-8:])
    assert all(r.kept or r.base_failed for r in rows[len(ODD) + 3:len(ODD) + 51])
    assert all(r.kept != r.base_failed for r in apply_rules(docs, trusted.where("false")).collect())


def test_documents_meet_trusted_ids_without_a_list_held_in_memory(spark, capsys):
    docs = documents(spark, ["a b c", "d e"])
    quality_rules.ratio_table(docs, docs.select("doc_id")).explain()
    assert re.search(r"SortMergeJoin \[doc_id", capsys.readouterr().out)


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert apply_rules(docs, docs.select("doc_id")).count() == 0
