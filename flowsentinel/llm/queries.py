"""Each operator applied to a folder of tables, with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.llm import (
    brown_lm,
    chat_repair,
    decontamination,
    license_scan,
    minhash,
    packing,
    quality_outliers,
    ranked_search,
    secret_scan,
    simhash,
    token_counter,
    url_filter,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its near-duplicate group."""
    found = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), words_each=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a ten-word passage of a benchmark item, and of which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 4096."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), capacity=4096, end_id=2)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known format, and where they and random-looking strings stand."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "row.doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    judged = quality_outliers.judge(_table(spark, tables_dir, "documents"), columns=["doc_id", "lang", "source"])
    return judged.select("row.doc_id", *quality_outliers.STATISTICS, "base_failed", "kept", "distance")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, exact and with errors."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_scan.find_licenses(docs)
    return found.select(
        "row.doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "matches",
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a class model learned from six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return brown_lm.score_texts(_table(spark, tables_dir, "documents"), held_out)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens a unigram tokenizer makes of every document."""
    return token_counter.count_tokens(_table(spark, tables_dir, "documents"))


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the conversations in a legal order of turns, with its rendered text."""
    return chat_repair.repair(_table(spark, tables_dir, "conversations"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by its characters."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs."""
    found = minhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), words_each=2, percent=80)
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item's words best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), most=50)
