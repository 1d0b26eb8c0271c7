"""Spelling variants of a corpus's words: one-edit neighbours, each word's usual form and its root.

Letters are hashed to a few symbols, so many words share one reduced word. Every
reduced word's full one-edit neighbourhood is generated and joined with the reduced
vocabulary. Words of neighbouring reduced words are then compared as written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.llm.words import text_chunks
from flowsentinel.session import cut_lineage

#: A word: letters of the Latin alphabet and its accented ones up to U+00FF.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols that letters are hashed to. Fewer make smaller neighbourhoods but more words to compare.
SYMBOLS = 5
CHUNK_BYTES = 4 << 20

# A reduced word's key is a polynomial of its symbols, so an edit changes it by a few terms.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all texts, with A-Z lower-cased and other letters as they are."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, end in text_chunks(b.column(0), CHUNK_BYTES):
                found = Counter()
                for text in b.column(0).slice(start, end - start).cast(pa.binary()):
                    found.update(RUN.findall((text.as_py() or b"").lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(batch, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(word: str) -> np.ndarray:
    codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (codes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(SYMBOLS) + np.uint64(1)


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power = np.full(len(symbols) + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    return power, np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * power[:-1], dtype=np.uint64)])


def reduced_key(word: str) -> int:
    """The key of the word's reduced form."""
    return int(_sums(_symbols(word))[1][-1].astype(np.int64))


def neighbour_keys(word: str) -> np.ndarray:
    """Distinct keys of all reduced words within one edit of the word's reduced form, itself included."""
    symbols = _symbols(word)
    power, sums = _sums(symbols)
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)[:, None]
    rest = sums[-1] - sums
    without = sums[:-1] + rest[1:] * _INVERSE
    replaced = sums[-1] + (every - symbols) * power[:-1]
    grown = sums + every * power + rest * np.uint64(_BASE)
    return np.unique(np.concatenate([without, replaced.reshape(-1), grown.reshape(-1)])).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for every two words (distinct, with counts ``n``) one edit apart, both ways round."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = pa.array([reduced_key(w) for w in b.column(0).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns, keys], ["word", "n", "key"])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                keys, words = (c.slice(at, 1000) for c in b.columns)
                found = [neighbour_keys(w) for w in words.to_pylist()]
                own = np.repeat(keys.to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.concatenate(found))], ["key", "other_key"])

    words = cut_lineage(words.sparkSession, words.select("word", "n").mapInArrow(keyed, "word string, n bigint, key bigint"))
    reduced = words.groupBy("key").agg(F.min("word").alias("word"))
    present = reduced.select(F.col("key").alias("other_key"))
    met = reduced.mapInArrow(around, "key bigint, other_key bigint").join(present, "other_key", "left_semi")
    others = words.select(F.col("key").alias("other_key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = words.join(met, "key").join(others, "other_key")
    return pairs.filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word of ``forms`` (word, form): where its forms lead. Forms must not run in circles."""
    spark = forms.sparkSession
    now = cut_lineage(spark, forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(spark, now.join(onward, "root", "left").select("word", "root", "next"))
        now = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.filter("next is not null").isEmpty():
            return now


def variant_groups(docs: DataFrame, least_length: int = 6, least_n: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """Every word of the corpus with its usual form: ``(word, form, root, n, n_near, form_n)``.

    Words have at least ``least_length`` letters and ``least_n`` occurrences. ``n_near``
    counts words one edit away; the most frequent of them (of equals the first in
    code-point order) is the ``form`` if it is at least ``times`` (over 1) as frequent, else
    ``form`` is null. ``root`` is the last word that forms lead to, or the word itself.

    Null, empty and wordless texts have no words. Repeated rows count as often as given.
    Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    words = word_counts(docs, text_col).filter((F.length("word") >= least_length) & (F.col("n") >= least_n))
    words = cut_lineage(spark, words)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    usual = -F.col("best.less") >= times * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = cut_lineage(spark, found)
    led = found.join(roots(found.filter("form is not null")), "word", "left")
    return led.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
