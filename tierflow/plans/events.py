"""Type 2 history for a second keyed entity: each user's event type over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.segmented import change_versions
from ..session import table


def events_type2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each user's event type, ordered by (ts, event_id, event_type).

    Repeated rows count once.  The per-user scan runs in range segments, so
    a user holding a large share of the events is split across tasks.
    """
    ev = (table(spark, folder, "events")
          .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
          .select("user_id", "ts", "event_id", "event_type")
          .dropDuplicates(["user_id", "ts", "event_id", "event_type"]))
    v = change_versions(ev, "user_id", ["ts", "event_id", "event_type"], "event_type", "ts")
    return v.select("user_id", "version_no", "event_type",
                    F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), "is_current")
