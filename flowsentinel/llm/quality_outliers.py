"""Text quality statistics, and documents whose statistics stand far from their kind.

Only SQL functions are used. Every document gets a vector of transformed
statistics. Per language and source, the minimum-covariance-determinant method
fits centre and covariance to the most compact ``SUBSET`` of the documents: from
medians and quartiles on, the nearest documents are fitted again until the
determinants stop falling. The same is done per language and for all documents, and
each fit is blended with the wider one: the fewer documents a group has, the more it
is judged as its language is. Documents with a far Mahalanobis distance are outliers.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.session import cut_lineage

#: Documents with fewer words, or a larger share of repeated words, fail at once.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Share of a group's documents that is fitted. Half withstands the most junk: anything under half of the group.
SUBSET = 0.5
#: How many documents of a group's own the fit of the wider group counts for.
WIDER_WEIGHT = 20
#: Spread that each statistic is taken to have at least, in its transformed unit. A group
#: of very uniform texts would else reject ordinary ones for a single odd mark.
LEAST_SPREAD = (0.12, 0.5, 0.4, 0.6)
#: Squared distance beyond which a document is an outlier: under a normal law one in 10 million.
FAR = 38.2

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = r"[ \t-\r]+"


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by three-word windows that stand in the text twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(sorted_: Column, k: Column, other: Column) -> Column:
        return F.coalesce(F.get(sorted_, k)["h"] == F.get(sorted_, other)["h"], F.lit(False))

    # the lambda variable keeps the sorted array from being built again for each element
    twice = F.flatten(
        F.transform(
            F.array(placed),
            lambda s: F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(s, k, k - 1) | same(s, k, k + 1)), lambda k: F.get(s, k)["i"]
            ),
        )
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.array_sort(twice),
        start,
        lambda d, i: F.struct((d["n"] + i + 3 - F.greatest(i, d["end"])).alias("n"), (i + 3).alias("end")),
        lambda d: d["n"],
    )
    return F.when(F.size(windows) > F.size(F.array_distinct(windows)), covered).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``row`` (``columns`` of ``docs``, all if not given) with the :data:`STATISTICS` and ``n_capitals`` of its whole text; all 0 for a null text."""
    text = F.col("text")
    words = F.array_remove(F.split("text", _SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    at = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(at, lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(3))))
    found = docs.select(F.struct(*(columns or "*")).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = found.select("row", "text", words.alias("words"), lines.alias("lines")).select("*", windows.alias("windows"))
    counts = (
        F.size("words"),
        F.length(F.array_join("words", "")),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _repeated_words(F.col("words"), F.col("windows")),
        F.regexp_count(text, F.lit(r"\p{Lu}")),
    )
    return found.select("row", *(c.cast("bigint").alias(name) for c, name in zip(counts, (*STATISTICS, "n_capitals"), strict=True)))


def _vector() -> list[Column]:
    """Word length and the frequencies of symbols, capital letters and repeated words, on log scales."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(100 * F.col("n_capitals") / (F.col("word_chars") + 1)),
        F.log1p(100 * F.col("n_repeat_words") / words),
    ]


def _chi2_cdf(x: float, dof: int) -> float:
    """For an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _subset_factor(dims: int) -> float:
    """By how much the covariance of the nearest :data:`SUBSET` of normal data must grow to be that of all."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        low, high = ((low + high) / 2, high) if _chi2_cdf((low + high) / 2, dims) < SUBSET else (low, (low + high) / 2)
    return SUBSET / _chi2_cdf(low, dims + 2)


def _with_root(fits: DataFrame, dims: int) -> DataFrame:
    """The triangular root of each covariance ``c_i_j`` as ``l_i_j``, and ``log_det``."""
    for i in range(dims):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{j}_{i}"))
            fits = fits.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return fits.withColumn("log_det", reduce(lambda a, i: a + 2 * F.log(f"l_{i}_{i}"), range(dims), F.lit(0.0)))


def _matched(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with what ``groups`` has for their values of ``by``. Languages are few and go to every task; sources may be many."""
    if not by:
        return rows.crossJoin(F.broadcast(groups))
    return rows.join(groups if "source" in by else F.broadcast(groups), by)


def _distances(vectors: DataFrame, fits: DataFrame, dims: int, by: list[str]) -> DataFrame:
    """``vectors`` with ``distance``, the squared Mahalanobis distance from their group's fit."""
    near = _matched(vectors, fits, by)
    for i in range(dims):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(f"x_{i}") - F.col(f"m_{i}"))
        near = near.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return near.select(*vectors.columns, reduce(lambda a, i: a + F.col(f"z_{i}") ** 2, range(dims), F.lit(0.0)).alias("distance"))


def robust_fits(vectors: DataFrame, dims: int, by: list[str]) -> DataFrame:
    """Centre ``m_i``, covariance ``c_i_j`` and its root ``l_i_j`` of the most compact subset per group, and its ``n`` documents."""
    spark, factor = vectors.sparkSession, _subset_factor(dims)
    pairs = [(i, j) for j in range(dims) for i in range(j + 1)]

    def fitted(groups: DataFrame, centre: list[Column], covariance: dict) -> DataFrame:
        floor = {(i, i): LEAST_SPREAD[i] ** 2 for i in range(dims)}
        both = [c.alias(f"m_{i}") for i, c in enumerate(centre)] + [
            (factor * F.coalesce(covariance.get(p, F.lit(0.0)), F.lit(0.0)) + floor.get(p, 0.0)).alias(f"c_{p[0]}_{p[1]}") for p in pairs
        ]
        return cut_lineage(spark, _with_root(groups.select(*by, "n", *both), dims))

    quarters = vectors.groupBy(*by).agg(F.count("*").alias("n"), *(F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in range(dims)))
    q = [F.col(f"q_{i}") for i in range(dims)]
    fits = fitted(quarters, [x[1] for x in q], {(i, i): ((x[2] - x[0]) / 1.349) ** 2 for i, x in enumerate(q)})
    before = None
    while True:
        near = _distances(vectors, fits, dims, by)
        limits = near.groupBy(*by).agg(F.count("*").alias("n"), F.percentile_approx("distance", SUBSET, 1000).alias("limit"))
        moments = [F.first("n").alias("n")] + [F.avg(f"x_{i}").alias(f"a_{i}") for i in range(dims)] + [F.covar_pop(f"x_{i}", f"x_{j}").alias(f"v_{i}_{j}") for i, j in pairs]
        compact = _matched(near, limits, by).filter("distance <= limit").groupBy(*by).agg(*moments)
        after = fitted(compact, [F.col(f"a_{i}") for i in range(dims)], {(i, j): F.col(f"v_{i}_{j}") for i, j in pairs})
        size = after.agg(F.sum("log_det")).first()[0]
        if size is None or before is not None and not size < before - 1e-3:
            return fits
        fits, before = after, size


def blended_fits(vectors: DataFrame, dims: int) -> DataFrame:
    """The fit of each ``lang`` and ``source``, drawn to that of its language, and this to that of all, the more the smaller the group."""
    values = [f"m_{i}" for i in range(dims)] + [f"c_{i}_{j}" for j in range(dims) for i in range(j + 1)]
    own = F.col("n") / (F.col("n") + WIDER_WEIGHT)
    levels = [], ["lang"], ["lang", "source"]
    with ThreadPoolExecutor(len(levels)) as pool:  # many short jobs, which wait less side by side
        runs = [pool.submit(inheritable_thread_target(vectors.sparkSession)(robust_fits), vectors, dims, by) for by in levels]
        wider, *fits = (run.result() for run in runs)
    shared = []
    for by, fit in zip(levels[1:], fits, strict=True):
        wide = wider.select(*shared, *(F.col(v).alias(f"wide_{v}") for v in values))
        both = _matched(fit, wide, shared)
        wider, shared = both.select(*by, *((own * F.col(v) + (1 - own) * F.col(f"wide_{v}")).alias(v) for v in values)), by
    return cut_lineage(vectors.sparkSession, _with_root(wider, dims))


def judge(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", columns: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: ``row`` (its ``columns``, all if not given), the :data:`STATISTICS`, ``base_failed``, ``distance`` and ``kept``.

    A document is kept unless it has too few or too many repeated words, or is an
    outlier of its language and source, in small groups of its language. Null languages and sources count as empty
    ones. Only documents that pass the first rules are fitted and measured; the
    others have a null ``distance``. ``columns`` must include language and source;
    without the text, little is stored between the steps.
    """
    spark = docs.sparkSession
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n < LEAST_WORDS) | (repeated > MOST_REPEATED * n)
    group = [F.coalesce(F.col(f"row.{c}").cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))]
    axes = _vector()
    stats = text_statistics(docs, text_col, columns).select("*", failed.alias("base_failed"), *group, *(x.alias(f"x_{i}") for i, x in enumerate(axes)))
    stats = cut_lineage(spark, stats)
    good = stats.filter("not base_failed")
    fits = blended_fits(good.select("lang", "source", *(f"x_{i}" for i in range(len(axes)))), len(axes))
    measured = _distances(good, fits, len(axes), ["lang", "source"]).unionByName(stats.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return measured.select("row", *STATISTICS, "base_failed", "distance", F.coalesce(F.col("distance") <= FAR, F.lit(False)).alias("kept"))
