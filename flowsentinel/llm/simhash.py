"""SimHash near-duplicate groups, with pairs sifted by distances to reference fingerprints.

Each text gets a 64-bit majority fingerprint of its word shingles. Fingerprints
that differ in at most ``max_bits`` bits are linked, and linked documents form
groups. The search works on distinct fingerprints, so exact copies cost one row.

* Every pair within the limit agrees on some run of bits (the bits are cut into
  more parts than there can be differences), so rows meet in buckets of equal parts.
* Within a bucket, distances to the reference fingerprints are compared first:
  by the triangle inequality two fingerprints cannot be closer than the largest
  difference of these distances. Rows are sorted by the first distance, so a row
  only meets those within ``max_bits`` of it, and the survivors are verified.
* A bucket passes on only links that join two of its groups so far, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsentinel.llm.components import components
from flowsentinel.session import cut_lineage

#: Reference fingerprints: rows of a Hadamard code, 32 bits from each other.
PIVOTS = [sum(((bin(r & c).count("1") & 1) << c) for c in range(64)) for r in (21, 42, 7, 56, 27, 36, 49, 14)]
SEED = 42
_LANES = np.uint64(0x0101010101010101)
#: Shingle hashes voted on at once.
VOTE_ROWS = 1 << 20


def shingle_hashes(text: bytes | None, words_each: int) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words; of the whole text's words if it has fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(words[i:] for i in range(words_each)), strict=False) if len(words) >= words_each else [words]
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per run of ``sizes`` hashes, the 64-bit number of bits set in over half of them; 0 for none."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    n = sizes[full]
    blocks = -(-n // 255)  # a byte counts to 255
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    at = np.repeat(np.cumsum(n) - n, blocks) + 255 * within
    found = np.zeros(len(full), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, at)
        votes = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for byte in range(8):
            found |= (2 * votes[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + shift)
    out[full] = found
    return out


def fingerprints(docs: DataFrame, words_each: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row; a null or blank text has fingerprint 0."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, held, sizes, rows = [], [], [], 0
            for text in b.column(1).cast(pa.binary()):
                h = shingle_hashes(text.as_py(), words_each)
                held.append(h)
                sizes.append(len(h))
                rows += len(h)
                if rows >= VOTE_ROWS:
                    found.append(majority_bits(np.concatenate(held), np.array(sizes)))
                    held, sizes, rows = [], [], 0
            if held:
                found.append(majority_bits(np.concatenate(held), np.array(sizes)))
            fp = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        batch, f"doc_id {kind}, fp bigint"
    )


def bit_buckets(max_bits: int) -> list[list[tuple[int, int]]]:
    """Bit ranges ``(from, width)`` that make up each bucket key.

    The 64 bits are cut into ``max_bits + 1`` parts, of which one must agree, and
    for each the other bits again, so a key holds one part of either cut.
    """
    parts = max_bits + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    keys = []
    for i in range(parts):
        rest = [b for b in range(64) if not edges[i] <= b < edges[i + 1]]
        for j in range(parts):
            bits = rest[len(rest) * j // parts : len(rest) * (j + 1) // parts]
            runs = [(edges[i], edges[i + 1] - edges[i])]
            for b in bits:
                if runs[1:] and runs[-1][0] + runs[-1][1] == b:
                    runs[-1] = (runs[-1][0], runs[-1][1] + 1)
                else:
                    runs.append((b, 1))
            keys.append(runs)
    return keys


def _bucket_keys(fp: F.Column, max_bits: int) -> F.Column:
    out = []
    for i, runs in enumerate(bit_buckets(max_bits)):
        mask = sum(((1 << width) - 1) << start for start, width in runs)
        out.append(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*out)


def bucket_links(key: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that link close fingerprints of one bucket; enough of them to join each group.

    ``key`` is sorted. Rows are compared with the next one, the one after it and
    so on, as long as bucket and first reference distance allow.
    """
    table = np.stack([np.bitwise_count(fp ^ np.uint64(p)).astype(np.int8) for p in PIVOTS])
    order = np.lexsort((table[0], key))
    key, fp, table = key[order], fp[order], table[:, order]
    root = np.arange(len(fp))
    left, right = [], []
    i, step = np.arange(len(fp)), 1
    while len(i):
        i = i[i + step < len(fp)]
        i = i[(key[i] == key[i + step]) & (table[0][i + step] - table[0][i] <= max_bits)]
        a = i[root[i] != root[i + step]]
        for distances in table[1:]:
            a = a[np.abs(distances[a] - distances[a + step]) <= max_bits]
        a = a[np.bitwise_count(fp[a] ^ fp[a + step]) <= max_bits]
        if len(a):
            left.append(a)
            right.append(a + step)
            join_groups(root, a, a + step)
        step += 1
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows ``a`` and ``b`` and all of their groups the smallest row of the joined group."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        low, high = np.minimum(ra, rb)[apart], np.maximum(ra, rb)[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def close_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that join all within ``max_bits`` bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(k, f, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(f[a].view(np.int64)), pa.array(f[b].view(np.int64))], ["a", "b"])

        for b in batches:
            keys = np.concatenate([keys, b.column(0).to_numpy()])
            found = np.concatenate([found, b.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole >= 1 << 17:
                yield links(keys[:whole], found[:whole])
                keys, found = keys[whole:], found[whole:]
        yield links(keys, found)

    rows = fps.select(F.explode(_bucket_keys(F.col("fp"), max_bits)).alias("key"), "fp")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, words_each: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the group, the document's own id if it
    stands alone. Blank and null texts share fingerprint 0 and link like others.
    Rows without an id belong to groups but never name one; a group of only such
    rows has a null ``component_id``. Repeated rows are returned as often as given.
    """
    spark = docs.sparkSession
    rows = cut_lineage(spark, fingerprints(docs, words_each, id_col, text_col))
    by_print = cut_lineage(spark, rows.groupBy("fp").agg(F.min("doc_id").alias("least")))
    grouped = components(close_links(by_print.select("fp"), max_bits))
    linked = grouped.join(by_print, grouped.node == by_print.fp).select("fp", "component", "least")
    least = linked.groupBy("component").agg(F.min("least").alias("group_id"))
    named = linked.join(least, "component").select("fp", "group_id", F.lit(True).alias("joined"))
    ids = by_print.join(named, "fp", "left").select(
        "fp", F.when(F.col("joined"), F.col("group_id")).otherwise(F.col("least")).alias("component_id")
    )
    return rows.join(ids, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, words_each: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    A row without an id stays only if its whole group has none.
    """
    missing = F.col(id_col).isNull()
    key = F.struct(missing.alias("missing"), F.col(id_col).alias("id"), F.when(missing, F.xxhash64(text_col)).alias("text"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(keyed, words_each, max_bits, id_col="key")
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    return keyed.select("row", "key").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
