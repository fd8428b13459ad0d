"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each step takes the smallest name among a node's neighbours and then the
    name that this node goes by, so long chains shrink quickly.  Labels are
    checkpointed between steps; nothing but a changed-row count reaches the driver.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                         .select("id", F.least("id", "low").alias("component")))
    while True:
        nearest = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                   .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        moved = labels.join(nearest, "id").select("id", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("via"))
        names = labels.select(F.col("id").alias("via"), F.col("component").alias("name"))
        stepped = materialize(moved.join(names, "via").select("id", "old", F.least("via", "name").alias("component")))
        labels = stepped.select("id", "component")
        if stepped.where("component != old").isEmpty():
            return labels
