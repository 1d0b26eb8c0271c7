"""Bounded-error summaries that avoid an exact count per key.

* :func:`heavy_hitters` - Misra-Gries frequent items. Each partition keeps at
  most ``k`` counters while it streams through its Arrow batches; partition
  summaries are merged with a Spark aggregation and pruned once more. Every
  estimate undercounts by at most ``n / (k + 1)``.
* :func:`relative_quantiles` - a log-bucketed histogram (the DDSketch idea):
  values are counted per bucket ``ceil(log_gamma |x|)``, so any value in a
  bucket is within relative error ``alpha`` of the bucket's representative.
  The histogram is an ordinary partial/final aggregation with few rows per
  group, and the quantile is read from cumulative bucket counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def _partition_summary(column: str, k: int):
    # Runs on the executors; it refers to nothing but pandas, so executors
    # need no copy of this package to run it.
    def prune(counts: pd.Series) -> pd.Series:
        """Subtract the (k+1)-th largest count and drop counters that reach zero."""
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        return counts[counts > cut] - cut

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for b in batches:
            seen += len(b)
            vc = b[column].value_counts(dropna=False)
            summary = prune(summary.add(vc, fill_value=0).astype("int64"))
        yield pd.DataFrame({"item": summary.index.astype(object), "cnt": summary.values.astype("int64"), "seen": 0})
        yield pd.DataFrame({"item": [None], "cnt": [0], "seen": [seen]})

    return run


def heavy_hitters(df: DataFrame, column: str, k: int = 2000) -> DataFrame:
    """Misra-Gries counters for ``column``: ``item``, ``est`` (never above the true count) and ``n``.

    ``est >= f - n / (k + 1)`` for every item; items absent from the result
    have ``f <= n / (k + 1)``.
    """
    schema = T.StructType(
        [
            T.StructField("item", df.schema[column].dataType),
            T.StructField("cnt", T.LongType()),
            T.StructField("seen", T.LongType()),
        ]
    )
    parts = df.select(column).mapInPandas(_partition_summary(column, k), schema)
    n = parts.agg(F.sum("seen").alias("n"))
    merged = parts.filter(F.col("cnt") > 0).groupBy("item").agg(F.sum("cnt").alias("cnt"))
    # Merged summaries keep Misra-Gries' bound after one more prune at the
    # (k+1)-th largest count; a top-(k+1) is taken per partition, then merged.
    top = merged.select("cnt").orderBy(F.col("cnt").desc()).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) == k + 1, F.min("cnt")).otherwise(F.lit(0)).alias("cut"))
    stats = F.broadcast(
        n.withColumn("_one", F.lit(1)).join(cut.withColumn("_one", F.lit(1)), "_one")
    )
    return (
        merged.withColumn("_one", F.lit(1))
        .join(stats, "_one")
        .select(F.col("item"), (F.col("cnt") - F.col("cut")).alias("est"), "n")
        .filter(F.col("est") > 0)
    )


def _bucket(x: Column, gamma: float) -> Column:
    """Signed log bucket: 0 for zero, +/- ceil(log_gamma |x|) otherwise (offset keeps small values apart)."""
    mag = F.ceil(F.log(float(gamma), F.abs(x)))
    return F.when(x == 0, F.lit(0)).when(x > 0, mag + F.lit(100000)).otherwise(-(mag + F.lit(100000)))


def _representative(b: Column, gamma: float) -> Column:
    mag = F.abs(b) - F.lit(100000)
    value = F.lit(2.0) * F.pow(F.lit(gamma), mag) / F.lit(gamma + 1.0)
    return F.when(b == 0, F.lit(0.0)).when(b > 0, value).otherwise(-value)


def relative_quantiles(
    df: DataFrame, group_cols: list[str], value: str, quantiles: dict[str, float], alpha: float = 0.01
) -> DataFrame:
    """Per group, each named quantile within relative error ``alpha`` of the exact one.

    The exact q-quantile is the smallest value with at least a fraction ``q``
    of the group's values at or below it.
    """
    gamma = (1.0 + alpha) / (1.0 - alpha)
    hist = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, _bucket(F.col(value), gamma).alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group_cols)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(total))
    aggs = []
    for name, q in quantiles.items():
        need = F.ceil(F.lit(q) * F.col("_n") - F.lit(1e-9))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("_b"))).alias(f"_q_{name}"))
    picked = cum.groupBy(*group_cols).agg(*aggs)
    return picked.select(
        *group_cols, *[_representative(F.col(f"_q_{name}"), gamma).alias(name) for name in quantiles]
    )
