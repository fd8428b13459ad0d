"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, f"n{i}", i, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, items string, bucket long, ranges long")


ODD = [None, "", " ", "\n\t \r\n", "one", "two words", "ÀÉ ñ 日本語 🙂", "a\x00b c", "x" * 3000, "same same " * 400]
