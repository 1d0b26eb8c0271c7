"""Sessions: runs of one key's events with no gap longer than a limit.

Events are first gathered in time slots as wide as the gap. All events of one slot
belong to one session, so only the first and last time of each slot are put in order
per key: however busy a key is, its ordered rows are bounded by the time it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_session_start(events: DataFrame, key: str, gap_s: int, time_col: str = "event_time") -> DataFrame:
    """``events`` with ``session_start``, the time of the first event of their session.

    A gap of exactly ``gap_s`` seconds continues a session. ``key`` and the time must not be null.
    """
    time, gap = F.unix_micros(time_col), gap_s * 1_000_000
    placed = events.withColumn("_slot", time - F.pmod(time, F.lit(gap)))
    slots = placed.groupBy(key, "_slot").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    order = Window.partitionBy(key).orderBy("_slot")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    begins = slots.withColumn("_begin", F.when(quiet.isNull() | (quiet > gap), F.col("_first")))
    starts = begins.select(key, "_slot", F.last("_begin", ignorenulls=True).over(order).alias("session_start"))
    return placed.join(starts, [key, "_slot"]).drop("_slot")
