"""Near-duplicate groups by shingle overlap, with candidates sifted by sequential Bayesian verification.

Texts with the same set of shingles count as one. Every set gets a signature of
minimum hashes, and sets that agree on a band of it meet in a bucket.

* Two sets of a bucket compare their signatures batch by batch. After each batch the
  posterior of their similarity, given the matches so far, decides: once it is
  less likely than ``MISS`` that they are similar enough, the pair is dropped.
* The likeliest links of a few bands, just enough to join each bucket, are confirmed
  on the full sets first. They join most groups.
* Then every band is searched for pairs between the groups so far. The sets of all that
  pass are sent to their buckets and compared there, so that no link depends on
  one that failed, and only links that join two groups leave a bucket.
* Buckets of more than ``BLOCK`` sets are cut into blocks, and each two blocks meet in
  a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.llm.components import components
from flowsentinel.llm.words import NON_SPACE, text_bytes, text_chunks, word_bounds, word_hashes, words_per_text
from flowsentinel.session import cut_lineage

#: Bands of the signature and minimum hashes in each: two sets with a similarity of 0.8
#: share none of them once in twenty million cases.
BANDS, ROWS = 32, 4
#: Bands searched for the first links.
FIRST_BANDS = 8
#: Signature places compared before each decision.
BATCHES = (16, 32, 64, 128)
#: Posterior chance of being similar enough at which a pair is dropped.
MISS = 1e-5
#: Shares of equal places by which the likeliest links are taken first.
LIKELY = (0.9, 0.85, 0.8)
BLOCK = 4096
CHUNK_BYTES = 1 << 20
#: Bits of the filter for sets that take part in a link; a fixed size, whatever the input.
FILTER_BITS = 1 << 23

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, (2, BANDS * ROWS), np.uint32) * np.uint32(2) + np.uint32(1)


def least_matches(similarity: float) -> list[int]:
    """For each of :data:`BATCHES`, the fewest equal places at which a pair stays in question.

    With every similarity as likely beforehand, its posterior after ``m`` of ``n``
    matches is a beta distribution, whose upper tail is a binomial sum.
    """
    out = []
    for n in BATCHES:
        tail, m = 0.0, -1
        while tail < MISS:
            m += 1
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of its whole word sequence if it has fewer words."""
    data, begins = text_bytes(texts)
    starts, ends = word_bounds(data, begins, NON_SPACE)
    hashes, first = word_hashes(data, starts, ends), words_per_text(starts, begins)
    rolled = np.zeros(max(len(hashes) - words_each + 1, 0), np.uint64)
    for k in range(words_each):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + len(rolled)]
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= words_each:
            yield np.unique(rolled[a : b - words_each + 1])
        else:
            one = np.uint64(0)
            for h in hashes[a:b]:
                one = one * np.uint64(0x94D049BB133111EB) + (h ^ np.uint64(0x5851F42D4C957F2D))
            yield np.full(int(b > a), one, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    mixed = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return int(np.add.reduce(mixed ^ (mixed >> np.uint64(29)), dtype=np.uint64).astype(np.int64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The last byte of every set's minimum hashes, one row a set; no set is empty."""
    sizes = np.array([len(s) for s in sets])
    all_of = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(sizes) - sizes
    out = np.empty((len(sets), BANDS * ROWS), np.uint8)
    for i, (a, b) in enumerate(_FACTORS.T):
        mixed = all_of * a
        mixed ^= mixed >> np.uint32(15)
        mixed *= b
        out[:, i] = np.minimum.reduceat(mixed, first)
    return out


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for start, end in text_chunks(b.column(column), CHUNK_BYTES):
            yield b.slice(start, end - start)


def _signed(docs: DataFrame, words_each: int) -> DataFrame:
    """``(doc_id, set_id, n_shingles, places)`` of every row; ``places`` holds one byte a minimum hash, null without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches, 1):
            sets = list(shingle_sets(rows.column(1), words_each))
            places = np.full(len(sets), None, object)
            if full := [i for i, s in enumerate(sets) if len(s)]:
                places[full] = [row.tobytes() for row in signatures([sets[i] for i in full])]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(places, pa.binary())],
                ["doc_id", "set_id", "n_shingles", "places"],
            )

    return docs.mapInArrow(batch, f"doc_id {kind}, set_id bigint, n_shingles bigint, places binary")


class Bucketed:
    """Sets sorted by bucket, with the parts of each bucket that are joined so far."""

    def __init__(self, rows: pa.Table, similarity: float):
        self.key, self.side, self.ids, self.size = (rows[c].to_numpy() for c in ("key", "side", "set_id", "n_shingles"))
        self.places = np.frombuffer(b"".join(rows["places"].to_pylist()), np.uint8).reshape(len(rows), BANDS * ROWS)
        self.bands = self.places.view(np.uint32)
        self.similarity, self.least = similarity, least_matches(similarity)
        _, one, same = np.unique(np.stack([self.key, rows["group"].to_numpy()]), axis=1, return_index=True, return_inverse=True)
        self.root = one[same.reshape(-1)]

    def pairs(self, wanted: float = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs between two parts of a bucket that stay in question after all batches, with ``wanted`` equal places at least.

        A pair that shares several bands is only met in the bucket of the first.
        """
        key, side, places = self.key, self.side, self.places
        i, step = np.arange(len(key)), 1
        while len(i):
            i = i[i + step < len(key)]
            i = i[key[i] == key[i + step]]
            a = i[(self.root[i] != self.root[i + step]) & ((side[i] == 0) | (side[i] != side[i + step]))]
            low, high = np.minimum(self.size[a], self.size[a + step]), np.maximum(self.size[a], self.size[a + step])
            a = a[low >= self.similarity * high - 1e-6]
            equal, done = np.zeros(len(a), np.int64), 0
            for upto, m in zip(BATCHES, self.least, strict=True):
                equal = equal + np.count_nonzero(places[a, done:upto] == places[a + step, done:upto], axis=1)
                a, equal, done = a[equal >= m], equal[equal >= m], upto
            a = a[equal >= wanted]
            a = a[np.argmax(self.bands[a] == self.bands[a + step], axis=1) == key[a] >> 32]
            if len(a):
                yield a, a + step
            step += 1

    def join(self, a: np.ndarray, b: np.ndarray, linked: Callable[[int, int], bool]) -> list[tuple[int, int]]:
        """The ids of those pairs that are ``linked`` and join two parts."""
        root, found = self.root, []
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            rx, ry = x, y
            while root[rx] != rx:
                rx = root[rx]
            while root[ry] != ry:
                ry = root[ry]
            if rx != ry and linked(x, y):
                root[max(rx, ry)] = min(rx, ry)
                found.append((self.ids[x], self.ids[y]))
        if found:
            while (root[root] != root).any():
                root[:] = root[root]
        return found


def _links(found: list[tuple[int, int]]) -> pa.Table:
    pairs = np.sort(np.array(found, np.int64).reshape(-1, 2), axis=1)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _per_bucket(rows: DataFrame, search: Callable[[pa.Table], pa.Table], names: str) -> DataFrame:
    """``search`` applied to the rows of whole buckets, many buckets at once."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = pa.Table.from_batches([b] if held is None else [*held.to_batches(), b])
            key, task = held["key"].to_numpy(), held["task"].to_numpy()
            whole = int(np.count_nonzero((key != key[-1:]) | (task != task[-1:])))  # the last bucket may go on
            if whole:
                yield from search(held.slice(0, whole)).to_batches()
                held = held.slice(whole)
        if held is not None and len(held):
            yield from search(held).to_batches()

    return rows.repartition("key", "task").sortWithinPartitions("key", "task", "set_id").mapInArrow(batch, names)


def buckets(sets: DataFrame, bands: int) -> DataFrame:
    """``(key, task, side, set_id)`` of sets that share a band with one of another group.

    Large buckets are cut into blocks. Each two blocks have a ``task``, where they are
    the two sides; one block alone has side 0.
    """
    # a key is the band's number and its bytes
    band = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda k: F.conv(F.hex(F.concat(*(F.substring("places", ROWS * k + ROWS - i, 1) for i in range(ROWS)))), 16, 10).cast("bigint") + F.shiftleft(k.cast("bigint"), 32),
    )
    rows = sets.select("set_id", "group", F.explode(band).alias("key"))
    # buckets with the same members are searched once, and those within one group not at all
    found = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("mark"), F.min("group").alias("g"), F.max("group").alias("h")
    )
    found = found.filter("g != h").groupBy("n", "mark").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda o: F.struct((F.least(o, own) * blocks + F.greatest(o, own)).alias("task"), F.signum(o - own).cast("int").alias("side")),
    )
    return rows.join(found, "key").select("key", F.explode(tasks).alias("t"), "set_id").select("key", "t.task", "t.side", "set_id")


def likely_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` that pass the signature test and would join each bucket of the first bands, likeliest first."""

    def search(rows: pa.Table) -> pa.Table:
        found, all_of = [], Bucketed(rows, similarity)
        for share in (*LIKELY, 0):
            for a, b in all_of.pairs(share * BATCHES[-1]):
                found += all_of.join(a, b, lambda x, y: True)
        return _links(found)

    return _per_bucket(buckets(sets, FIRST_BANDS).join(sets, "set_id"), search, "a bigint, b bigint").distinct()


def full_sets(docs: DataFrame, ids: DataFrame, words_each: int) -> DataFrame:
    """``(set_id, shingles)`` of all sets in ``ids`` (set_id) and a few more, from the texts read again."""
    bit = F.pmod("set_id", F.lit(FILTER_BITS))
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("bit"))
    parts = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(bits.alias("bits"))
    wanted = np.zeros(FILTER_BITS + 2 * 32768, bool)
    for r in parts.collect():  # at most FILTER_BITS bits
        found = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
        start = (r.part - 1) * 32768 + 1 if r.part > 0 else 0
        wanted[start : start + len(found)] |= found.astype(bool)
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(held.value)
        for rows in _chunks(batches, 0):
            sets = [(i, s.view(np.int64)) for s in shingle_sets(rows.column(0), words_each) if len(s) and wanted[(i := _set_id(s)) % FILTER_BITS]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.list_(pa.int64()))], ["set_id", "shingles"]
            )

    return docs.select("text").mapInArrow(batch, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])


def confirmed(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""
    full = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), words_each)
    left = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
    enough = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return pairs.join(left, "a").join(right, "b").filter(enough).select("a", "b")


def other_links(sets: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all groups of ``sets`` with a link between them, confirmed on full sets within each bucket."""

    def in_question(rows: pa.Table) -> pa.Table:
        some = np.zeros(len(rows), bool)
        for a, b in Bucketed(rows, percent / 100).pairs():
            some[a] = some[b] = True
        return rows.filter(pa.array(some))

    def search(rows: pa.Table) -> pa.Table:
        all_of, found = Bucketed(rows, percent / 100), []
        shingles = rows["shingles"].combine_chunks()
        values, at = shingles.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])

        def linked(x: int, y: int) -> bool:
            a, b = values[at[x] : at[x + 1]], values[at[y] : at[y + 1]]
            both = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            return 100 * both >= percent * (len(a) + len(b) - both)

        for a, b in all_of.pairs():
            found += all_of.join(a, b, linked)
        return _links(found)

    met = buckets(sets, BANDS).join(sets, "set_id").select("key", "task", "side", "set_id", "group", "n_shingles", "places")
    names = ", ".join(f"{c} {t}" for c, t in met.dtypes)
    met = cut_lineage(sets.sparkSession, _per_bucket(met, in_question, names))
    full = full_sets(docs, met.select("set_id"), words_each)
    return _per_bucket(met.join(full, "set_id"), search, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    A text's set holds its distinct runs of ``words_each`` words (between ASCII white
    space, A-Z taken as a-z), or its whole word sequence if it has fewer words. Texts
    are linked when ``percent`` of the union of their sets is shared, and
    ``component_id`` is the smallest id that links lead to, the row's own included.

    Null, empty and blank texts have no shingles and stand alone. Repeated rows are
    returned as often as given. Rows without an id link like others but never name a
    group; a group of only such rows has a null ``component_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = cut_lineage(spark, _signed(docs, words_each))
    sets = cut_lineage(spark, rows.filter("n_shingles > 0").dropDuplicates(["set_id"]).select("set_id", "n_shingles", "places"))
    pairs = cut_lineage(spark, likely_links(sets.withColumn("group", F.col("set_id")), percent / 100))
    links = cut_lineage(spark, confirmed(pairs, docs, words_each, percent))
    joined = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    grouped = cut_lineage(spark, sets.join(joined, "set_id", "left").withColumn("group", F.coalesce("group", "set_id")))
    links = links.union(cut_lineage(spark, other_links(grouped, docs, words_each, percent)))
    joined = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    least = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least")).join(joined, "set_id", "left")
    least = least.withColumn("group", F.coalesce("group", "set_id"))
    named = least.join(least.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("set_id", "component_id")
    blank = F.col("n_shingles") == 0
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
