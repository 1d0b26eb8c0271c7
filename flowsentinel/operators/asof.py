"""As-of lookups: the latest value of a key at or before each row's time.

A plain ``last(...) over (partition by key order by time)`` puts every row of
one key into one task, and a proxy address can carry a large share of all
traffic. Here the time line of each key is cut into buckets:

1. a small table of the last value of every ``(key, bucket)`` gives, for each
   bucket, the value carried in from earlier buckets;
2. inside each ``(key, bucket)``, where the carried value comes first, a window
   finds the latest value so far.

Step 1 holds one row per key and bucket, not per event. Step 2 is partitioned by
``(key, bucket)``, so a hot key spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Long enough that most addresses have several flows in a bucket, so buckets are far fewer than flows.
DEFAULT_BUCKET_SECONDS = 6 * 3600


def _bucket(ts: Column, bucket_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)).cast("bigint")


def asof_latest(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    value: str,
    out: str,
    row_time: str = "event_time",
    bucket_s: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the ``value`` of the latest ``values`` row with the same ``key`` at or before ``row_time``.

    ``values`` has columns ``key``, ``v_time``, ``v_rank`` (ties at one time are
    ordered by ``v_rank``, a sortable column whose nulls sort first) and
    ``value``. A values row at the same instant as a row counts. Null values
    are never the answer.
    """
    cols = rows.columns
    vals = values.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col("v_time").alias("_t"),
        F.lit(0).alias("_side"),
        F.col("v_rank").alias("_r"),
        F.col(value).alias("_v"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols],
    )
    data = rows.select(
        F.col(key).alias("_k"),
        F.col(row_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(values.schema["v_rank"].dataType).alias("_r"),
        F.lit(None).cast(values.schema[value].dataType).alias("_v"),
        *cols,
    )
    # Last value of each (key, bucket), and the buckets that need a carried value.
    last_in_bucket = (
        vals.withColumn("_b", _bucket(F.col("_t"), bucket_s))
        .groupBy("_k", "_b")
        .agg(F.max(F.struct("_t", F.col("_r"), "_v")).alias("_m"))
        .select("_k", "_b", F.lit(1).alias("_o"), F.col("_m._v").alias("_v"))
    )
    needed = (
        data.filter(F.col("_k").isNotNull())
        .select("_k", _bucket(F.col("_t"), bucket_s).alias("_b"))
        .distinct()
        .select("_k", "_b", F.lit(0).alias("_o"), F.lit(None).cast(values.schema[value].dataType).alias("_v"))
    )
    before = Window.partitionBy("_k").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (
        needed.unionByName(last_in_bucket)
        .withColumn("_carried", F.last("_v", ignorenulls=True).over(before))
        .filter((F.col("_o") == 0) & F.col("_b").isNotNull() & F.col("_carried").isNotNull())
        .select("_k", "_b", F.lit(0).alias("_side"), F.col("_carried").alias("_v"))
    )

    # Without a time, a carried value is sorted before all others of its bucket.
    timed = vals.unionByName(data).withColumn("_b", _bucket(F.col("_t"), bucket_s))
    running = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side", F.col("_r").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = timed.unionByName(carried, allowMissingColumns=True).withColumn(
        "_latest", F.last("_v", ignorenulls=True).over(running)
    )
    return latest.filter(F.col("_side") == 1).select(*cols, F.col("_latest").alias(out))


def previous_value(
    rows: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str,
    time_col: str = "event_time",
    bucket_s: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order`` (null for the first).

    ``order`` must start with ``time_col``. Rows are cut into ``(key, time
    bucket)`` parts so that one busy key is spread over many tasks; the first
    row of a part takes the last value of the key's latest earlier part.
    """
    b = _bucket(F.col(time_col), bucket_s)
    part = rows.withColumn("_b", b)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    local = part.withColumn("_prev", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    last_of_part = part.groupBy(key, "_b").agg(F.max(F.struct(*order, value)).alias("_m"))
    earlier = Window.partitionBy(key).orderBy("_b")
    carried = last_of_part.select(key, "_b", F.lag(F.col("_m")[value]).over(earlier).alias("_carried"))
    joined = local.join(carried, [key, "_b"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    return joined.select(*rows.columns, prev.alias(out))


def running_sum(
    rows: DataFrame,
    key: str,
    order: list[str],
    sums: dict[str, str],
    time_col: str = "event_time",
    bucket_s: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add, for each ``out: column`` of ``sums``, the column's sum over the key's rows up to and including this one.

    ``order`` must start with ``time_col`` and leave no ties that matter. As above, a key's
    time line is cut into buckets, and only one total per bucket is summed across buckets.
    """
    part = rows.withColumn("_b", _bucket(F.col(time_col), bucket_s))
    within = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = part.select("*", *(F.sum(c).over(within).alias(f"_in_{out}") for out, c in sums.items()))
    totals = part.groupBy(key, "_b").agg(*(F.sum(c).alias(f"_all_{out}") for out, c in sums.items()))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_b", *(F.sum(f"_all_{out}").over(earlier).alias(f"_before_{out}") for out in sums))
    return local.join(carried, [key, "_b"]).select(
        *rows.columns, *((F.col(f"_in_{out}") + F.coalesce(f"_before_{out}", F.lit(0))).alias(out) for out in sums)
    )
