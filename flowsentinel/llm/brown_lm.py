"""Text probabilities from a class-based bigram model learned on the corpus.

Exchange clustering gives words to classes: one word after another moves to the
class that raises the mutual information of neighbouring classes most, until none
moves. A text's probability is that of its class sequence times that of each word
within its class.

Exchange over the most frequent words, with the others grouped by their last two
letters, gives the classes to start from. Then every word of the corpus moves: shards
of texts count which classes stand beside each of their words, the counts are added up
over all shards, and each word goes to the class that fits its neighbours best, until
the information settles. Shards get the totals and classes of their own words back.
Words travel in packed lists, one for each shard and range of word hashes. Texts and
lists are placed once by shard and by range; later rounds only send what they learn.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.llm.words import NON_SPACE, text_bytes, text_chunks, word_bounds, word_hashes, words_per_text
from flowsentinel.session import cut_lineage

SHARD_BYTES = 16 << 20
#: Words that start in a class of their own choice, groups of endings for the rest, and classes.
FREQUENT, ENDINGS, CLASSES = 1024, 256, 64
LEAST_GAIN = 1e-4
#: Words of all shards' lists in one range of hashes.
PART_WORDS = 1 << 19
#: Class of words that no training text has.
UNKNOWN = 255
#: Stands for the end of a text among word hashes; no word's hash is likely to equal it.
END = np.uint64(0)


def _placed(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``df`` written with all rows of a ``key`` in one partition, so that grouping by it moves none of them again."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # what an adaptive plan writes does not say how its rows lie
    try:
        return cut_lineage(df.sparkSession, df.repartition(partitions, key))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def encode_shards(docs: DataFrame, held_out: Column, id_col: str, text_col: str) -> DataFrame:
    """One row a shard: its documents, its distinct words, and each token as a place among those."""
    kind = docs.schema[id_col].dataType.simpleString()

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for b in batches:
            for start, end in text_chunks(b.column(2), SHARD_BYTES):
                rows = b.slice(start, end - start)
                data, begins = text_bytes(rows.column(2))
                starts, ends = word_bounds(data, begins, NON_SPACE)
                first = words_per_text(starts, begins)
                last, second = (x + 32 * ((x >= 65) & (x <= 90)) for x in (data[i].astype(np.int64) for i in (ends - 1, np.maximum(ends - 2, starts))))
                at = first[1:]  # an end after each text's words
                hashes = np.insert(word_hashes(data, starts, ends), at, END)
                words, one, tokens = np.unique(hashes, return_index=True, return_inverse=True)
                values = [
                    words.tobytes(),
                    (np.insert(last * 31 + second, at, 0)[one] % ENDINGS).astype(np.uint16).tobytes(),
                    pa.compress(tokens.astype(np.int32).tobytes(), "zstd", asbytes=True),
                    (np.diff(first) + 1).astype(np.int64).tobytes(),
                ]
                out = [pa.array([shard]), *(pa.array([rows.column(i).to_pylist()], pa.list_(rows.column(i).type)) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays(out + [pa.array([v], pa.binary()) for v in values], names)
                shard += 1

    names = ["shard", "ids", "held_out", "words", "endings", "tokens", "sizes"]
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        batch, f"shard bigint, ids array<{kind}>, held_out array<boolean>, words binary, endings binary, tokens binary, sizes binary"
    )


class _Shard:
    def __init__(self, row: dict):
        self.words, self.endings = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["endings"], np.uint16).astype(np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        self.tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * int(self.sizes.sum()), "zstd"), np.int32)
        self.ids, self.held_out = row["ids"], np.array(row["held_out"], bool)

    def items(self, frequent: np.ndarray) -> np.ndarray:
        """Of each distinct word: 0 for the end, its place among the frequent ones, or its ending's."""
        if not len(frequent):
            return np.where(self.words == END, 0, 1 + FREQUENT + self.endings)
        at = np.minimum(np.searchsorted(frequent, self.words), len(frequent) - 1)
        return np.where(self.words == END, 0, np.where(frequent[at] == self.words, 1 + at, 1 + FREQUENT + self.endings))


def _word_lists(shards: DataFrame) -> DataFrame:
    """``(part, shard, words, endings, ns)``: each shard's distinct words by ranges of their hashes, with their training counts.

    The ranges are so many that a range's lists of all shards hold about :data:`PART_WORDS` words.
    """
    rows = shards.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(rows, 1) / PART_WORDS)))

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                s = _Shard(row)
                n = np.bincount(s.tokens, np.repeat(~s.held_out, s.sizes), len(s.words)).astype(np.int64)
                part = (s.words >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(n), np.int64)
                parts, first = np.unique(part, return_index=True)
                cut = [x.tobytes() for column in (s.words, s.endings.astype(np.uint16), n.astype(np.int32)) for x in np.split(column, first[1:])]
                columns = [pa.array(cut[i * len(parts) : (i + 1) * len(parts)], pa.binary()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), row["shard"])), *columns], names)

    names = ["part", "shard", "words", "endings", "ns"]
    lists = shards.mapInArrow(batch, "part bigint, shard bigint, words binary, endings binary, ns binary")
    return _placed(lists, "part", 2 << bits)


def _column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


LEARNED = "part bigint, words binary, ns binary, classes binary"


def _totals(rows: pa.Table) -> pa.Table:
    """The training words of one range with their counts and endings, and the most frequent of them."""
    words, one, row = np.unique(_column(rows, "words", np.uint64), return_index=True, return_inverse=True)
    n = np.bincount(row, _column(rows, "ns", np.int32), len(words)).astype(np.int64)
    endings = _column(rows, "endings", np.uint16)[one][n > 0].astype(np.int64)
    words, n = words[n > 0], n[n > 0]
    ids = words.view(np.int64)
    top = np.lexsort((ids, -n))
    top = top[words[top] != END][:FREQUENT]
    values = [words.tobytes(), n.tobytes(), endings.tobytes()]
    kind = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))
    return pa.table(
        {"part": rows["part"][:1]}
        | {k: pa.array([v], pa.binary()) for k, v in zip(("words", "ns", "endings"), values, strict=True)}
        | {"n": [int(n.sum())], "v": [len(n)], "top": pa.array([[{"word": int(ids[i]), "n": int(n[i])} for i in top]], kind)}
    )


def _neighbours(shards: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often one item follows another in training texts; row: the first of the two."""
    items = 1 + FREQUENT + ENDINGS

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                s = _Shard(row)
                item = s.items(frequent)[s.tokens]
                before = np.concatenate([[0], item[:-1]])  # a text follows an end
                pair, n = np.unique((before * items + item)[np.repeat(~s.held_out, s.sizes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    found = shards.mapInArrow(batch, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(items * items)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(items, items)


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(table: np.ndarray, classes: int) -> np.ndarray:
    """The class of each item of a neighbour table; the end (item 0) keeps class 0 for itself.

    Ends once a round over all items gains less than :data:`LEAST_GAIN` of information a token.
    """
    weight = table.sum(0) + table.sum(1)
    order = np.argsort(-weight[1:], kind="stable") + 1
    of = np.zeros(len(table), np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    pairs = member.T @ table @ member
    gained = np.inf
    while gained > LEAST_GAIN * table.sum():
        gained = 0.0
        for item in order[weight[order] > 0]:
            own = table[item, item]
            after, before = table[item] @ member, table[:, item] @ member
            now = of[item]
            after[now] -= own
            before[now] -= own
            pairs[now] -= after
            pairs[:, now] -= before
            pairs[now, now] -= own
            rows, columns = pairs.sum(1), pairs.sum(0)
            gain = (_h(pairs + after) - _h(pairs)).sum(1) + (_h(pairs + before[:, None]) - _h(pairs)).sum(0)
            d = np.diag(pairs)
            gain += _h(d + after + before + own) + _h(d) - _h(d + after) - _h(d + before)
            gain -= _h(rows + after.sum() + own) - _h(rows) + _h(columns + before.sum() + own) - _h(columns)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            gained += gain[best] - gain[now]
            of[item] = best
            member[item] = 0
            member[item, best] = 1
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += own
    return of


def _start(totals: DataFrame, frequent: np.ndarray, classes: np.ndarray) -> DataFrame:
    """What is learned at first: each training word with the class of its item."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of = []
            for words, endings in zip(b["words"].to_pylist(), b["endings"].to_pylist(), strict=True):
                s = _Shard.__new__(_Shard)
                s.words, s.endings = np.frombuffer(words, np.uint64), np.frombuffer(endings, np.int64)
                of.append(classes[s.items(frequent)].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([b["part"], b["words"], b["ns"], pa.array(of, pa.binary())], ["part", "words", "ns", "classes"])

    return totals.select("part", "words", "ns", "endings").mapInArrow(batch, LEARNED)


def _told(lists: DataFrame, learned: DataFrame, counts: bool) -> DataFrame:
    """``(shard, part, classes, ns)``: what is learned of each shard's words, in their order; ``ns`` is empty without ``counts``."""

    def tell(lists: pa.Table, learned: pa.Table) -> pa.Table:
        known, of = _column(learned, "words", np.uint64), np.append(_column(learned, "classes", np.uint8), UNKNOWN)
        n = np.append(_column(learned, "ns", np.int64), 0)
        classes, ns = [], []
        for words in lists["words"].to_pylist():
            words = np.frombuffer(words, np.uint64)
            at = np.searchsorted(known, words)
            at[at < len(known)] = np.where(known[at[at < len(known)]] == words[at < len(known)], at[at < len(known)], len(known))
            classes.append(of[at].astype(np.uint8).tobytes())
            ns.append(n[at].tobytes() if counts else b"")
        return pa.table({"shard": lists["shard"], "part": lists["part"], "classes": pa.array(classes, pa.binary()), "ns": pa.array(ns, pa.binary())})

    both = lists.select("part", "shard", "words").groupBy("part").cogroup(learned.groupBy("part"))
    return both.applyInArrow(tell, "shard bigint, part bigint, classes binary, ns binary")


def _beside(shard: pa.Table, told: pa.Table) -> pa.Table:
    """``(part, shard, sizes, sides)``: which classes stand beside each of a shard's words in training texts.

    ``sides`` holds pairs of bytes and ``sizes`` each word's number of them. The first
    byte is a class that follows, or one that precedes plus :data:`CLASSES`; the second
    is how often, and a larger number takes several pairs. The row of part -1 has the
    number of times class follows class.
    """
    s, told = _Shard(shard.to_pylist()[0]), told.sort_by("part")
    of = _column(told, "classes", np.uint8).astype(np.int64)
    of[of == UNKNOWN] = 0  # only held-out texts have them
    token = of[s.tokens]
    train = np.repeat(~s.held_out, s.sizes)
    inner = train.copy()
    inner[np.cumsum(s.sizes) - s.sizes] = False
    before = np.concatenate([[0], token[:-1]])[train]
    preceded = s.tokens[train].astype(np.int64) * 2 * CLASSES + CLASSES + before
    followed = s.tokens[:-1][inner[1:]].astype(np.int64) * 2 * CLASSES + token[1:][inner[1:]]
    found, n = np.unique(np.concatenate([preceded, followed]), return_counts=True)
    times = -(-n // 255)
    count = np.full(int(times.sum()), 255)
    count[np.cumsum(times) - 1] = n - 255 * (times - 1)
    found = np.repeat(found, times)
    sizes = np.bincount(found // (2 * CLASSES), minlength=len(s.words)).astype(np.int32)
    sides = np.stack([found % (2 * CLASSES), count], axis=1).astype(np.uint8)
    ends = np.cumsum([len(c) for c in told["classes"].to_pylist()])[:-1]
    pairs = np.bincount(before * CLASSES + token[train], minlength=CLASSES * CLASSES).astype(np.int64).tobytes()
    values = {"sizes": np.split(sizes, ends), "sides": np.split(sides, np.append(0, np.cumsum(sizes))[ends])}
    return pa.table(
        {"part": [*told["part"].to_pylist(), -1], "shard": [*told["shard"].to_pylist(), -1]}
        | {k: pa.array([*(x.tobytes() for x in v), pairs if k == "sides" else b""], pa.binary()) for k, v in values.items()}
    )


def _class_pairs(beside: DataFrame) -> np.ndarray:
    """How often class follows class in all training texts."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(t.as_py(), np.int64) for b in batches for t in b.column(0)), np.zeros(CLASSES * CLASSES, np.int64))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pair", "n"])

    tables = beside.filter("part < 0").select("sides")
    found = tables.mapInArrow(batch, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def _moved(lists: DataFrame, beside: DataFrame, pairs: np.ndarray) -> DataFrame:
    """What is learned next: each word in the class whose neighbours are most like its own."""
    after = np.log((pairs + 0.1) / (pairs.sum(1, keepdims=True) + 0.1 * CLASSES))
    before = np.log((pairs + 0.1) / (pairs.sum(0) + 0.1 * CLASSES))
    fit = np.concatenate([after.T, before])

    def move(lists: pa.Table, beside: pa.Table) -> pa.Table:
        lists, beside = lists.sort_by("shard"), beside.sort_by("shard")
        words, row = np.unique(_column(lists, "words", np.uint64), return_inverse=True)
        side, n = _column(beside, "sides", np.uint8).reshape(-1, 2).T
        cell = np.repeat(row, _column(beside, "sizes", np.int32)) * 2 * CLASSES + side
        counts = np.bincount(cell, n, len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
        total = counts[:, CLASSES:].sum(1).astype(np.int64)
        gain = counts @ fit
        gain[:, 0] = -np.inf
        best, some = np.where(words == END, 0, gain.argmax(1)), total > 0
        values = [words[some].tobytes(), total[some].tobytes(), best[some].astype(np.uint8).tobytes()]
        return pa.table({"part": lists["part"][:1]} | {k: pa.array([v], pa.binary()) for k, v in zip(("words", "ns", "classes"), values, strict=True)})

    both = lists.select("part", "shard", "words").groupBy("part").cogroup(beside.filter("part >= 0").groupBy("part"))
    return both.applyInArrow(move, LEARNED)


def _neighbour_classes(shards: DataFrame, lists: DataFrame, learned: DataFrame) -> DataFrame:
    both = shards.groupBy("shard").cogroup(_told(lists, learned, counts=False).groupBy("shard"))
    return cut_lineage(shards.sparkSession, both.applyInArrow(_beside, "part bigint, shard bigint, sizes binary, sides binary"))


def _free_files(spark: SparkSession) -> None:
    """Let Spark remove the shuffles and checkpoints of tables that nothing refers to any more.

    It does so once they are collected, which would otherwise come long after the last round.
    """
    gc.collect()
    spark._jvm.System.gc()


def settled_classes(shards: DataFrame, lists: DataFrame, learned: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``learned`` with every word moved until a round gains less than :data:`LEAST_GAIN` a token, and how often class follows class."""
    spark, kept, most = shards.sparkSession, None, -np.inf
    while True:
        learned, beside = cut_lineage(spark, learned), None
        _free_files(spark)
        beside = _neighbour_classes(shards, lists, learned)
        _free_files(spark)
        pairs = _class_pairs(beside)
        information = _h(pairs).sum() - _h(pairs.sum(0)).sum() - _h(pairs.sum(1)).sum()
        if kept and not information > most + LEAST_GAIN * pairs.sum():
            beside = learned = None
            _free_files(spark)
            return kept
        kept, most = (learned, pairs), information
        learned = _moved(lists, beside, pairs)


def _class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(class, v)``: how many distinct words are in each class."""
    for b in batches:
        v = np.bincount(np.frombuffer(b"".join(b["classes"].to_pylist()), np.uint8), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(v)], ["class", "v"])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's log10 probability under the class model and under single words.

    Tokens are words between ASCII white space, A-Z taken as a-z, and one end a text;
    null and blank texts have the end alone. The model learns from rows where
    ``held_out`` is false. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (single words with one
    added to each count) and ``score``.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    shards = encode_shards(docs, held_out, id_col, text_col)
    shards = _placed(shards, "shard", max(1, 2 * shards.rdd.getNumPartitions()))
    _free_files(spark)
    lists = _word_lists(shards)
    names = "part bigint, words binary, ns binary, endings binary, n bigint, v bigint, top array<struct<word:bigint,n:bigint>>"
    totals = cut_lineage(spark, lists.groupBy("part").applyInArrow(_totals, names))
    top = totals.select(F.inline("top")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    table = _neighbours(shards, frequent)
    classes = exchange_classes(table, CLASSES)

    learned, pairs = settled_classes(shards, lists, _start(totals, frequent, classes))
    follow = np.log10((pairs + 0.1) / (pairs.sum(1, keepdims=True) + 0.1 * CLASSES))
    # Tokens and distinct words of every class, for the chance of a word within it.
    sizes = np.zeros(CLASSES)
    for r in learned.mapInArrow(_class_sizes, "class bigint, v bigint").groupBy("class").agg(F.sum("v").alias("v")).collect():
        sizes[r["class"]] = r.v
    within = np.log10(pairs.sum(0) + sizes + 1)
    n_all, v_all = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    model = spark.sparkContext.broadcast((frequent, classes, follow, within))

    def score(key: tuple, shard: pa.Table, told: pa.Table) -> pa.Table:
        frequent, classes, follow, within = model.value
        s, told = _Shard(shard.to_pylist()[0]), told.sort_by("part")
        known, of = _column(told, "ns", np.int64), _column(told, "classes", np.uint8)
        of = np.where(of == UNKNOWN, classes[s.items(frequent)], of)  # for words that no training text has
        token = of[s.tokens]
        seen = np.log10(known + 1)
        first = np.cumsum(s.sizes) - s.sizes
        singles = np.add.reduceat(seen[s.tokens], first)
        chained = follow[np.concatenate([[0], token[:-1]]), token] + (seen - within[of])[s.tokens]
        columns = [
            pa.array(s.ids, shard["ids"].type.value_type),
            pa.array(s.held_out),
            pa.array(s.sizes),
            pa.array(np.add.reduceat((known > 0)[s.tokens].astype(np.int64), first)),
            pa.array(np.full(len(first), n_all, np.int64)),
            pa.array(singles - s.sizes * np.log10(n_all + v_all + 1)),
            pa.array(np.add.reduceat(chained, first)),
        ]
        return pa.Table.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # the word's own shards learn its total; words that only held-out texts have stay unknown
    return shards.groupBy("shard").cogroup(_told(lists, learned, counts=True).groupBy("shard")).applyInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
