"""URLs judged by rules, and the others by two character models.

The rules' own verdicts teach the models: one learns accepted URLs, one rejected
ones. Each predicts a character from up to ``ORDER`` characters before it, mixing
all context lengths by how much they have seen and how varied it was. A URL is
accepted if the difference of its log-likelihoods per character reaches the limit
that separates URLs the models did not learn from best.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: URLs taken to learn and calibrate from, of each verdict: those with the lowest hashes.
SAMPLE = 10_000
#: Verdict, host and path of every rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


class CharacterModel:
    """Chances of the next character after every context of up to ``order`` characters."""

    def __init__(self, texts: list[str], order: int = ORDER):
        self.order = order
        follow: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            padded = "\x02" * order + text + "\x03"
            for at in range(order, len(padded)):
                for length in range(order + 1):
                    follow[padded[at - length : at]][padded[at]] += 1
        self.follow = {context: (dict(c), sum(c.values()), len(c)) for context, c in follow.items()}

    def log_chance(self, text: str) -> float:
        """Mean natural log-likelihood of the text's characters and its end."""
        padded, total = "\x02" * self.order + text + "\x03", 0.0
        for at in range(self.order, len(padded)):
            chance = 1 / 0x110000
            for length in range(self.order + 1):
                seen = self.follow.get(padded[at - length : at])
                if seen is None:
                    break
                counts, n, kinds = seen
                chance = (counts.get(padded[at], 0) + kinds * chance) / (n + kinds)
            total += math.log(chance)
        return total / (len(text) + 1)


def best_limit(accepted: list[float], rejected: list[float]) -> float:
    """The score from which to accept, for the fewest errors with both sides weighing the same."""
    if not accepted or not rejected:
        return -math.inf if not rejected else math.inf
    sides = sorted([(s, 1 / len(accepted)) for s in accepted] + [(s, -1 / len(rejected)) for s in rejected])
    best, limit, missed = 0.0, sides[0][0], 0.0
    for (score, weight), (after, _) in zip(sides, [*sides[1:], (math.inf, 0)], strict=True):
        missed += weight
        if missed < best and after > score:
            best, limit = missed, (score + after) / 2 if after < math.inf else math.inf
    return limit


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages``.

    The longest fitting rule decides; ``score`` is the models' difference per
    character where none fits, else null. A null URL counts as empty. With no URL
    to learn rejection from, all others are accepted; with none to learn
    acceptance from, they are blocked.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.coalesce(F.col(url_col), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the longest is asked first
        fits = ((F.col("host") == of) | F.endswith("host", F.lit(f".{of}"))) & F.startswith("path", F.lit(start))
        rule, ruled = F.when(fits, of + start).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    rows = rows.select("*", rule.alias("rule"), ruled.alias("ruled"))

    def sample(verdict: str) -> list[str]:
        urls = rows.filter(F.col("ruled") == verdict).select("url").distinct().orderBy(F.xxhash64("url"), "url").limit(SAMPLE)
        return [r.url for r in urls.collect()]

    accepted, rejected = sample("allow"), sample("block")
    models = CharacterModel(accepted[::2]), CharacterModel(rejected[::2])

    def difference(url: str) -> float:
        allow, block = shared.value
        return allow.log_chance(url) - block.log_chance(url)

    shared = spark.sparkContext.broadcast(models)
    limit = best_limit([difference(u) for u in accepted[1::2]], [difference(u) for u in rejected[1::2]])

    @F.pandas_udf("double")
    def score(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in urls:
            yield some.map(difference, na_action="ignore").astype("float64")

    found = rows.withColumn("score", score(F.when(F.col("rule").isNull(), F.col("url"))))
    own = F.when(F.col("score") >= F.lit(limit), "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
