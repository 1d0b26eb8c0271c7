"""Writers for the audit's outputs.

Every writer is idempotent for a rerun over the same input: record tables
overwrite exactly the partitions they produce, documents are merged by their
id, and the relational result table only receives ids it does not hold yet.
Connector-backed targets (Elasticsearch, Kafka, JDBC) are reached through
Spark's ``format`` plug-ins with the options their connectors define.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.timecols import DEFAULT_ZONE, local_date
from flowsentinel.session import cut_lineage


def write_records(records: DataFrame, path: str, zone: str = DEFAULT_ZONE) -> None:
    """Audit records as Parquet partitioned by local event date; rerun days are replaced whole.

    A day with many records is written by several tasks, small days share one.
    """
    (
        records.withColumn("event_date", local_date("event_time", zone))
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Rejected messages with their reason, one folder per reason."""
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reason").parquet(path)


def publish_alarms(alarms: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Send each alarm message once.

    With ``kafka`` (``kafka.bootstrap.servers`` and ``topic``) messages go to
    the alarm topic keyed by ``pid`` so consumers can drop repeats; otherwise
    they are written as JSON lines under ``path``, replaced on rerun.
    """
    out = alarms.select(F.col("pid").alias("key"), F.col("message").alias("value"))
    if kafka:
        out.write.format("kafka").options(**kafka).save()
        return
    if path is None:
        raise ValueError("give a path or Kafka options")
    out.write.mode("overwrite").json(path)


def write_documents(documents: DataFrame, path: str) -> None:
    """Merge all-text documents into a folder index keyed by ``pid``.

    Documents are stored by the UTC day of their request, which never changes for a
    ``pid``. Only the days a write touches are read, merged (the new document wins)
    and replaced, so writing the same documents twice leaves one document per
    ``pid``. The merged rows are materialised in the cluster's checkpoint folder
    before the overwrite.
    """
    spark = documents.sparkSession
    day = F.date_from_unix_date(F.floor(F.col("requestTime").cast("bigint") / 86_400_000).cast("int"))
    new = documents.withColumn("request_day", day).withColumn("_new", F.lit(1))
    try:
        old = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        old = None
    if old is not None:
        touched = new.select("request_day").distinct()
        old = old.join(F.broadcast(touched), "request_day", "left_semi").withColumn("_new", F.lit(0))
        both = new.unionByName(old)
        latest = both.groupBy("pid").agg(F.max(F.struct("_new", *[c for c in both.columns if c not in ("pid", "_new")])).alias("d"))
        merged = latest.select("pid", "d.*").drop("_new")
        merged = cut_lineage(spark, merged)
    else:
        merged = new.drop("_new").dropDuplicates(["pid"])
    spread = merged.hint("rebalance", "request_day")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_day").parquet(path)


def write_documents_to_index(documents: DataFrame, index: str, options: dict[str, str]) -> None:
    """Write documents to an Elasticsearch index with ``pid`` as the document id (upsert)."""
    (
        documents.write.format("org.elasticsearch.spark.sql")
        .options(**options)
        .option("es.mapping.id", "pid")
        .option("es.write.operation", "upsert")
        .mode("append")
        .save(index)
    )


def append_result_table(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows whose ``pid`` the relational table does not hold yet."""
    spark = rows.sparkSession
    props = dict(properties or {})
    try:
        # Only the pid column is read; Spark quotes it as the table was created.
        present = spark.read.jdbc(url, table, properties=props).select("pid")
        rows = rows.join(present, "pid", "left_anti")
    except Exception as err:
        if "does not exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
    rows.dropDuplicates(["pid"]).write.jdbc(url, table, mode="append", properties=props)


def write_state_store(store: DataFrame, path: str) -> None:
    """Write the key/value store snapshot after the run (one row per key)."""
    store.write.mode("overwrite").parquet(path)
