"""Ranked search of texts by words, over compressed quadtrees of term impacts.

Every shard of texts becomes a grid: a row for each searched term, a column for
each text, and the term's impact in the text as the cell's value. The grid is cut
into eight by eight squares again and again. A square keeps which of its parts
hold anything, as the bits of one number, and the largest impact within.

A query follows its terms' rows down the tree together. The largest impacts on the
way bound what any text of a column range can score, so the most promising ranges
are opened first, until no range can beat the texts found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsentinel.llm.words import ALNUM, text_bytes, text_chunks, word_bounds, word_hashes, words_per_text

#: Bytes of text in one tree, and (item, term) pairs searched in one pass over all texts.
SHARD_BYTES, PASS_TERMS = 16 << 20, 1 << 20
#: Levels of the tree below the column ranges that are opened one after another.
OPENED = 2
#: Ranges opened at first; twice as many each time after.
FIRST_OPENED = 8


class ImpactTree:
    """A grid of non-negative impacts. ``masks[l]`` and ``best[l]`` hold the squares of level ``l`` that are not empty."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, n_columns: int, n_rows: int):
        self.depth = OPENED
        while 8**self.depth < max(n_columns, n_rows):
            self.depth += 1
        code = np.zeros(len(row), np.int64)
        for level in range(self.depth):
            shift = 3 * (self.depth - 1 - level)
            code = code << 6 | (row >> shift & 7) << 3 | column >> shift & 7
        order = np.argsort(code)
        code, best = code[order], impact[order]
        self.masks, self.best, self.below = [], [best], []
        for _ in range(self.depth):
            first = np.flatnonzero(np.diff(code >> 6, prepend=-1))
            bits = np.uint64(1) << (code & 63).astype(np.uint64)
            self.masks.insert(0, np.bitwise_or.reduceat(bits, first) if len(first) else bits)
            self.below.insert(0, first)  # a square's parts follow each other
            best = np.maximum.reduceat(best, first) if len(first) else best
            self.best.insert(0, best)
            code = code[first] >> 6

    def descend(self, level: int, row: np.ndarray, weight: np.ndarray, term: np.ndarray, square: np.ndarray, columns: np.ndarray) -> tuple:
        """One level down: ``(term, square, columns)`` of all parts on the terms' rows that are not empty, and the bound of each column range."""
        masks, digit = self.masks[level][square], (row[term] >> 3 * (self.depth - 1 - level) & 7).astype(np.uint64)
        at, part = np.nonzero((masks >> (digit * np.uint64(8)))[:, None] >> np.arange(8, dtype=np.uint64) & np.uint64(1))
        bit = digit[at] * np.uint64(8) + part.astype(np.uint64)
        before = np.bitwise_count(masks[at] & ((np.uint64(1) << bit) - np.uint64(1)))
        square, term, columns = self.below[level][square[at]] + before, term[at], columns[at] * 8 + part
        return term, square, columns, _sums(columns, weight[term] * self.best[level + 1][square])

    def search(self, row: np.ndarray, weight: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` columns of highest score above 0, smaller columns first among equals, and their scores."""
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(row) or not len(self.masks[0]):
            return found, scores
        term, square, columns = np.arange(len(row)), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        bounds = None
        for level in range(self.depth - OPENED):
            term, square, columns, bounds = self.descend(level, row, weight, term, square, columns)
        if bounds is None:
            bounds = np.full(1, np.iinfo(np.int64).max)
        order, done, step = np.argsort(-bounds, kind="stable"), 0, FIRST_OPENED
        least = 1
        while done < len(order) and bounds[order[done]] >= least:
            opened = np.zeros(len(bounds), bool)
            opened[order[done : done + step]] = True
            done, step = done + step, 2 * step
            state = [x[opened[columns]] for x in (term, square, columns)]
            for level in range(self.depth - OPENED, self.depth):
                *state, below = self.descend(level, row, weight, *state)
                state = [x[below[state[2]] >= least] for x in state]
            texts = np.unique(state[2])
            found, scores = np.concatenate([found, texts]), np.concatenate([scores, below[texts]])
            best = np.lexsort((found, -scores))[:most]
            found, scores = found[best], scores[best]
            if len(scores) == most:
                least = max(1, int(scores[-1]))
        return found, scores


def _sums(at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The integer sum of ``values`` for each number up to the largest in ``at``."""
    out = np.zeros(int(at.max(initial=-1)) + 1, np.int64)
    np.add.at(out, at, values)
    return out


def _term_cells(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, tf)`` for each of the sorted ``terms`` that a text holds, and every text's number of words."""
    data, begins = text_bytes(texts)
    starts, ends = word_bounds(data, begins, ALNUM)
    hashes, sizes = word_hashes(data, starts, ends), np.diff(words_per_text(starts, begins))
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    cell, tf = np.unique(np.repeat(np.arange(len(texts)), sizes)[known] * len(terms) + at[known], return_counts=True)
    return cell // len(terms), cell % len(terms), tf, sizes


def _passes(items: DataFrame, item_id: str, text_col: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items with their distinct terms, as many at once as :data:`PASS_TERMS` allows; one item at least."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, begins = text_bytes(b.column(1))
            starts, ends = word_bounds(data, begins, ALNUM)
            sizes = np.diff(words_per_text(starts, begins))
            owner = b.column(0).take(pa.array(np.repeat(np.arange(len(b)), sizes)))
            yield pa.RecordBatch.from_arrays([owner, pa.array(word_hashes(data, starts, ends).view(np.int64))], ["item", "term"])

    kind = items.schema[item_id].dataType.simpleString()
    rows = items.select(F.col(item_id), F.col(text_col).cast("string")).mapInArrow(batch, f"item {kind}, term bigint")
    held, size = [], 0
    for item, found in groupby(rows.distinct().orderBy("item", "term").toLocalIterator(), lambda r: r["item"]):
        terms = np.array([r.term for r in found], np.int64).view(np.uint64)
        if held and size + len(terms) > PASS_TERMS:
            yield held
            held, size = [], 0
        held.append((item, terms))
        size += len(terms)
    if held:
        yield held


def _counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many texts have words, how many words they have, and how many texts hold each of ``terms``."""
    held = docs.sparkSession.sparkContext.broadcast(terms)

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value) + 2, np.int64)
        for b in batches:
            for start, end in text_chunks(b.column(1), SHARD_BYTES):
                _, term, _, sizes = _term_cells(b.column(1).slice(start, end - start), held.value)
                total += np.concatenate([np.bincount(term, minlength=len(held.value)), [np.count_nonzero(sizes), sizes.sum()]]).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    found = docs.mapInArrow(batch, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_pass(docs: DataFrame, items: list[tuple[object, np.ndarray]], item_type: pa.DataType, most: int, names: str) -> DataFrame:
    terms = np.unique(np.concatenate([t for _, t in items]))
    n_texts, n_words, holding = _counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    # terms of like weight stand side by side, so that the largest impact of a square says more
    row = np.empty(len(terms), np.int64)
    row[np.argsort(weights, kind="stable")] = np.arange(len(terms))
    ids = pa.array([i for i, _ in items], item_type)
    queries = [np.searchsorted(terms, t) for _, t in items]
    model = docs.sparkSession.sparkContext.broadcast((terms, row, weights, queries, ids))

    def shard(rows: pa.RecordBatch) -> pa.RecordBatch:
        terms, row, weights, queries, ids = model.value
        rows = rows.take(pc.sort_indices(rows.column(0)))  # equal scores go by id, so by column
        text, term, tf, sizes = _term_cells(rows.column(1), terms)
        length = 50 + 50 * sizes * n_texts // max(n_words, 1)
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[text])
        tree = ImpactTree(row[term], text, impact, len(rows), len(terms))
        found = [tree.search(row[q], weights[q], most) for q in queries]
        item = np.repeat(np.arange(len(queries)), [len(f) for f, _ in found])
        docs = rows.column(0).take(pa.array(np.concatenate([f for f, _ in found])))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(item)), docs, pa.array(np.concatenate([s for _, s in found]))], ["item_id", "doc_id", "score"])

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for start, end in text_chunks(b.column(1), SHARD_BYTES):
                part = b.slice(start, end - start)
                if held and size + part.nbytes > SHARD_BYTES:
                    yield shard(pa.concat_batches(held))
                    held, size = [], 0
                held.append(part)
                size += part.nbytes
        if held:
            yield shard(pa.concat_batches(held))

    return docs.mapInArrow(batch, names)


def search(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", item_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``most`` texts of ``docs`` that match each item best: ``(item_id, rank, doc_id, score)``.

    Terms are runs of letters, digits and characters outside ASCII, A-Z taken as a-z. A
    text's score adds up, over the item's distinct terms, the term's weight (rarer terms
    weigh more) times its impact (more with repeats, less in long texts), all in whole
    numbers. Only scores above 0 count; equal ones are ranked by id, null ids last.

    Rows of ``items`` with the same id are one item with the terms of all; repeated rows of
    ``docs`` are texts of their own. Null and wordless texts match nothing, and an item
    without matches has no rows. Other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((items, item_id), (docs, "doc_id"))]
    names = f"item_id {kinds[0]}, doc_id {kinds[1]}, score bigint"
    item_type = items.select(item_id).limit(0).toArrow().schema.field(0).type
    found = docs.sparkSession.createDataFrame([], names)
    for some in _passes(items, item_id, text_col):
        found = found.union(_search_pass(docs, some, item_type, most, names))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
