"""Counts after edits against encoding the edited text from scratch."""

import os
import random

from tests.llm.rows import ODD, documents, sentence
from tierflow.llm.token_trees import apply_edits, count_tokens, encoding, read_ranks


def edited(text, edits):
    for start, removed, inserted in edits:
        start = min(start, len(text))
        text = text[:start] + inserted + text[start + removed:]
    return text


def test_counts_follow_edits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder, rng = encoding(read_ranks(path)), random.Random(2)
    texts = [*ODD, " lead", "a  b　  c \n\n d  "] + ["".join(rng.choices(["word", " ", "  ", "\n", "é", "12", "'s", " ", "!?"], k=900)) for _ in range(20)]
    texts += [sentence(rng, 900) for _ in range(10)]
    edits = [[(rng.randrange(len(t or "") + 2), rng.choice([0, 1, 5, 700]), rng.choice(["", " ", "x", "new words ", " \n"])) for _ in range(6)] for t in texts]
    docs = spark.createDataFrame([(i, t, e) for i, (t, e) in enumerate(zip(texts, edits))],
                                 "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    counted = count_tokens(docs, path)
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [len(encoder.encode_ordinary(t or "")) for t in texts]
    rows = apply_edits(counted, path).orderBy("doc_id").collect()
    want = [edited(t or "", e) for t, e in zip(texts, edits)]
    assert [r.text for r in rows] == want
    assert [r.n_tokens for r in rows] == [len(encoder.encode_ordinary(t)) for t in want]
    assert sum(r.n_encoded for r in rows[-10:]) < 3 * sum(len(t) for t in want[-10:])
    assert count_tokens(documents(spark, ["x"]).where("false"), path).count() == 0
