"""Benchmark passages in documents, found by an FM-index of each shard of texts.

A phrase is ``window`` consecutive words of a benchmark item, or all words of a
shorter item. Each shard (a few megabytes of whole documents) is indexed, every
phrase is looked up in it by backward search, and the words under occurrences
merge into spans to remove.

Only words of the benchmark can match, so the indexed sequence holds one number
for each of those and one separator for any others between them; stretches
shorter than the shortest phrase hold no match and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.llm.fm_index import FMIndex
from flowsentinel.llm.words import ALNUM, text_bytes, text_chunks, word_bounds, word_hashes, words_per_text

#: Text indexed at once.
SHARD_BYTES = 4 << 20
#: Benchmark text looked up in one pass over the documents; more takes more passes.
PASS_BYTES = 64 << 20

SPAN = "struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>"


class Phrases:
    """Distinct phrases of benchmark items as rows of word numbers (from 2), with the items of each."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        data, begins = text_bytes(pa.array(texts, pa.string()))
        starts, ends = word_bounds(data, begins, ALNUM)
        hashes, first = word_hashes(data, starts, ends), words_per_text(starts, begins)
        self.words, numbers = np.unique(hashes, return_inverse=True)
        rows, items = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for item, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b > a:
                own = numbers[a:b] + 2
                own = np.lib.stride_tricks.sliding_window_view(own, window) if b - a >= window else np.pad(own, (0, window - b + a))[None]
                rows.append(own)
                items.append(np.full(len(own), item))
        self.rows, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.rows, axis=1)
        by_phrase = np.argsort(phrase.ravel(), kind="stable")
        self.items = np.concatenate(items)[by_phrase]
        self.item_from = np.searchsorted(phrase.ravel()[by_phrase], np.arange(len(self.rows) + 1))
        self.item_ids = np.array(item_ids, object)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 1 for words that no phrase has."""
        if not len(self.words):
            return np.ones(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 2, 1)


def indexed_words(numbers: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the words to index: stretches of known words within one text, ``shortest`` or longer."""
    known = np.concatenate([[False], numbers > 1, [False]])
    begin = known[1:-1] & ~known[:-2]
    inner = first[(first > 0) & (first < len(numbers))]
    begin[inner] = numbers[inner] > 1
    places = np.flatnonzero(numbers > 1)
    stretch = np.cumsum(begin)[places]
    return places[np.bincount(stretch)[stretch] >= shortest] if len(places) else places


def occurrences(phrases: Phrases, numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, first word)`` of every place where a phrase stands within one text."""
    if not len(phrases.rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = indexed_words(numbers, first, int(phrases.lengths.min()))
    if not len(places):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(first, places, "right")
    apart = np.concatenate([[False], (np.diff(places) > 1) | (np.diff(text) > 0)])
    at = np.arange(len(places)) + np.cumsum(apart)  # a separator before each new stretch
    symbols = np.ones(at[-1] + 2, np.int64)
    symbols[at], symbols[-1] = numbers[places], 0
    phrase, found = FMIndex(symbols).find(phrases.rows, phrases.lengths)
    return phrase, places[np.searchsorted(at, found)]


def _scan(phrases: Phrases, texts: pa.Array, spans: list, items: list) -> list[pa.Array]:
    """Word counts, merged spans and item ids of these texts; ``spans`` and ``items`` hold earlier findings."""
    data, begins = text_bytes(texts)
    starts, ends = word_bounds(data, begins, ALNUM)
    first = words_per_text(starts, begins)
    phrase, word = occurrences(phrases, phrases.numbers(word_hashes(data, starts, ends)), first)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, word, 1)
    np.add.at(edges, word + phrases.lengths[phrase], -1)
    for text, earlier in enumerate(spans):
        for s in earlier or ():
            edges[first[text] + s["first_word"]] += 1
            edges[first[text] + s["end_word"]] -= 1
    hit = np.cumsum(edges)[:-1] > 0
    before, after = np.concatenate([[False], hit])[:-1], np.concatenate([hit, [False]])[1:]
    cut = first[(first > 0) & (first < len(starts))]
    before[cut], after[cut - 1] = False, False
    a, b = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    text = np.searchsorted(first, a, "right") - 1
    if len(a):
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
        sides = [a - first[text], b + 1 - first[text], points[starts[a]] - points[begins[text]], points[ends[b]] - points[begins[text]]]
    else:
        sides = [a] * 4
    merged = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in sides], ["first_word", "end_word", "start", "end"])

    items = [list(x or ()) for x in items]
    where = np.searchsorted(first, word, "right") - 1
    for t, p in np.unique(np.stack([where, phrase]), axis=1).T:
        items[t] += phrases.item_ids[phrases.items[phrases.item_from[p] : phrases.item_from[p + 1]]].tolist()
    named = [list(dict.fromkeys(x)) for x in items]
    return [
        pa.array(np.diff(first), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(a, first), pa.int32()), merged),
        pa.array(named, pa.list_(pa.string())),
    ]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``n_words``, ``spans`` and ``item_ids``.

    ``spans`` are the merged stretches of matched words, by word and by character,
    ends exclusive. ``item_ids`` are the distinct matched items as sorted strings;
    an item without an id marks words but is not listed. Null and wordless texts
    have no words and no spans, and a null or wordless item matches nothing.
    """
    spark = docs.sparkSession
    wanted = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).filter("text is not null")
    passes = 1 + int(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast(f"array<{SPAN}>").alias("spans"),
        F.lit(None).cast("array<string>").alias("item_ids"),
    )
    for k in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        phrases = spark.sparkContext.broadcast(Phrases([r.id for r in part], [r.text for r in part], window))

        def batch(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for start, end in text_chunks(b.column(1), SHARD_BYTES):
                    rows = b.slice(start, end - start)
                    new = _scan(phrases.value, rows.column(1), rows.column(3).to_pylist(), rows.column(4).to_pylist())
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *new], found_names)

        found_names = found.columns
        found = found.mapInArrow(batch, found.schema)
    ids = F.array_sort(F.array_distinct(F.filter("item_ids", lambda x: x.isNotNull())))
    return found.select("row", "n_words", "spans", ids.alias("item_ids"))


def without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """``text`` with a space for each of these spans of characters."""
    n = F.size(spans)

    def kept(i: F.Column) -> F.Column:
        start = F.when(i == 0, 0).otherwise(F.element_at(spans, F.greatest(i, F.lit(1)))["end"])
        end = F.when(i == n, F.length(text)).otherwise(F.element_at(spans, F.least(i + 1, n))["start"])
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    return F.when(n > 0, F.array_join(F.transform(F.sequence(F.lit(0), n), kept), " ")).otherwise(text)
