"""An inner equi-join that spreads hot keys over many tasks.

A key holding a large share of the rows makes one join task do most of the
work.  Here the keys of ``big`` with more than ``N / (2P)`` rows are found
first (N rows, P partitions): fewer than ``2P`` keys can pass that bar, so
the hot-key list has a proven size bound and is broadcast.  Rows of hot keys
in ``big`` get a salt from a hash of their content; rows of hot keys in
``small`` are repeated once per salt; all other keys keep salt 0.  The join
on ``(key, salt)`` then gives each hot key up to ``salts`` tasks and returns
exactly the rows of the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

SALT = "_salt"


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys with more than ``rows / (2 * partitions)`` rows: fewer than ``2 * partitions``."""
    total = df.count()
    bar = max(1, total // (2 * partitions))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > bar).select(key, F.lit(True).alias("_hot")))


def salted_join(small: DataFrame, big: DataFrame, key: str, salts: int | None = None,
                partitions: int | None = None) -> DataFrame:
    """``small.join(big, key)`` with hot keys of ``big`` split over ``salts`` tasks."""
    p = partitions or shuffle_partitions(big.sparkSession)
    s = salts or max(2, min(p, 64))
    hot = F.broadcast(hot_keys(big, key, p))
    big_cols = [c for c in big.columns if c != key]
    b = (big.join(hot, key, "left")
            .withColumn(SALT, F.when(F.col("_hot"),
                                     F.pmod(F.xxhash64(*[F.col(c) for c in big_cols]), F.lit(s)))
                        .otherwise(F.lit(0)))
            .drop("_hot"))
    a = (small.join(hot, key, "left")
              .withColumn(SALT, F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(s - 1)))
                                          .otherwise(F.array(F.lit(0)))))
              .drop("_hot"))
    return a.join(b, [key, SALT]).drop(SALT)
