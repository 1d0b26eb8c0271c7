"""A corpus of documents made ready for training: cleaned, deduplicated and packed.

``STAGES`` are applied in turn. Each takes what the one before kept; all but the
last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.llm import decontamination, packing, quality_outliers, secret_scan, simhash
from flowsentinel.session import checkpoint_dir


def _with_text(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``row``, with a new text and its length."""
    new = found.select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("row.text").isNotNull(), F.length("text")).cast("bigint")}
    return new.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough, repeat little and resemble others of their language and source."""
    return quality_outliers.judge(docs).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, words_each=3, max_bits=3)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; those left wordless go."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end_word"] - s["first_word"])
    left = found.filter((F.size("spans") == 0) | (F.col("n_words") > hit))
    return _with_text(left, docs, decontamination.without_spans(F.col("row.text"), F.col("spans")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mask."""
    found = secret_scan.find_secrets(docs)
    masked = secret_scan.masked(F.col("text"), F.col("spans"))
    return _with_text(found, docs, F.when(F.col("row.text").isNotNull(), masked))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in training sequences."""
    return packing.pack_documents(docs, capacity=4096, end_id=2)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage over ``documents``, each written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
