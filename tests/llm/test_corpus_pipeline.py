"""The whole pipeline on a small made-up collection with odd rows and clashing column names."""

import random

import corpus_pipeline
from tests.llm.rows import ODD, sentence


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    clean = [sentence(rng, rng.randrange(60, 200)) for _ in range(60)]
    item = sentence(rng, 25)
    junk = [" ".join(w + "%%%" for w in sentence(rng, 80).split()) for _ in range(30)]
    texts = clean + ODD + [clean[3] + " end", clean[10] + " " + item, clean[11] + " token = abcdef12345"] + junk
    rows = [(i, t, "en", "s", None if t is None else len(t), f"own{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 60)) for i in [*range(0, 60, 2), *range(len(texts) - 30, len(texts), 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    first = len(clean) + len(ODD)
    assert set(range(len(clean))) <= set(out) and not set(range(first + 3, len(texts))) & set(out)
    assert first not in out and first + 1 not in out
    assert out[0].kept == "own0" and out[0].round_trip and out[0].n_tokens == len(out[0].ids)
    assert len(corpus_pipeline.STAGES) == 5
