"""Quality rules in DataFrame functions only: repetition counts and a log-likelihood ratio.

Each word, and each word with the next (the last with nothing), is hashed into
one of ``BUCKETS`` cells.  Their frequencies in trusted documents and in the
whole corpus give each cell a log ratio, and a document's score is the mean over
its n-grams, so length doesn't matter.  ``PRIOR`` n-grams spread like the corpus
are added to the trusted ones, which keeps ratios from few documents near 0.
Documents that score under ``LEAST_RATIO`` are not kept; neither are those that
fail the base rules (too short, or mostly repeated phrases).

Words are split at spaces and control characters.  Null and empty texts have
no words and fail the base rules.  Without trusted documents all ratios are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.session import table

BUCKETS = 32768
PRIOR = 10 * BUCKETS
LEAST_RATIO = -0.1
LEAST_WORDS = 50
BLANKS, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), lambda w: w != "")


def _hashes(column: str) -> Column:
    return F.transform(_words(F.coalesce(F.col(column), F.lit(""))), lambda w: F.xxhash64(w))


def _pairs(hashes: Column) -> Column:
    """Each word hash with the next one, null after the last."""
    return F.arrays_zip(hashes.alias("one"), F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))).alias("next"))


def _cell(*hashes) -> Column:
    return F.pmod(F.xxhash64(*hashes), F.lit(BUCKETS)).cast("int")


def ratio_table(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """One row with ``ratios``: each cell's log ratio of smoothed frequencies, trusted over all.

    All documents count; those whose ids ``trusted`` holds are the trusted text.
    Documents and ids meet by a merge join at any size, so no list of ids is held
    in memory.  The texts travel as they are: they compress, hashes of words don't.
    """
    ids = trusted.select(id_column).distinct().withColumn("trusted", F.lit(True))
    counts = (docs.select(id_column, column).join(ids.hint("merge"), id_column, "left")
              .select("trusted", _hashes(column).alias("hashes"))
              .select("trusted", F.inline(_pairs(F.col("hashes"))).alias("one", "next"))
              .select("trusted", F.explode(F.array(_cell("one"), _cell("one", "next", F.lit(2)))).alias("cell"))
              .groupBy("cell").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted")))
    cells = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("cell")).join(counts, "cell", "left").na.fill(0)
    rows = F.sort_array(F.collect_list(F.struct("cell", "n", "n_trusted")))
    totals = cells.agg(rows.alias("rows"), F.sum("n").alias("all_n"), F.sum("n_trusted").alias("all_trusted"))
    share = lambda r: (r.n + 1) / (F.col("all_n") + BUCKETS)
    ratio = F.transform("rows", lambda r: F.log((r.n_trusted + PRIOR * share(r)) / (F.col("all_trusted") + PRIOR) / share(r)))
    return totals.select(F.when(F.col("all_trusted") > 0, ratio)
                         .otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("ratios"))


def apply_rules(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, base_failed, kept) per document."""
    text = F.coalesce(F.col(column), F.lit(""))
    # BUCKETS numbers, whatever the corpus: they fold into one constant array of the plan.
    known = ratio_table(docs, trusted, id_column, column).first().ratios
    ratios = F.split(F.lit(",".join(f"{r:.6f}" for r in known)), ",").cast("array<double>")

    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANKS, "") != "")
    base = docs.select(
        id_column, _hashes(column).alias("hashes"), lines.alias("lines"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    hashes, n = F.col("hashes"), F.size("hashes")
    keys = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    base = base.select(
        id_column, "word_chars", "n_symbols", n.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(keys, 1, F.greatest(n - 2, F.lit(0))).alias("keys"),
        F.aggregate(_pairs(hashes), F.lit(0.0), lambda total, p: total + F.get(ratios, _cell(p.one))
                    + F.get(ratios, _cell(p.one, p["next"], F.lit(2)))).alias("total"))
    at = F.sequence(F.lit(0), F.size("keys"))
    repeats = F.size(F.array_distinct("keys")) < F.size("keys")  # else there is nothing to sort
    base = base.withColumn("triples", F.sort_array(F.slice(F.arrays_zip(F.col("keys").alias("key"), at.alias("at")), 1,
                                                           F.when(repeats, F.size("keys")).otherwise(0))))
    triples = F.col("triples")
    again = F.filter(triples, lambda t, i: (F.get(triples, i + 1).key == t.key).eqNullSafe(True)
                     | (F.get(triples, F.greatest(i - 1, F.lit(0))).key == t.key) & (i > 0))
    base = base.withColumn("places", F.sort_array(F.transform(again, lambda t: t["at"])))
    places = F.col("places")
    covered = F.aggregate(F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    n = F.col("n_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * n)
    return (base.withColumn("n_repeat_words", covered.cast("long"))
            .withColumn("ratio", F.when(n > 0, F.col("total") / (2 * n)).otherwise(0.0))
            .select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio",
                    failed.alias("base_failed"), (~failed & (F.col("ratio") >= LEAST_RATIO)).alias("kept")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and verdict; documents labelled as good are the trusted text."""
    return apply_rules(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))
