"""Streaming queries over a folder of tables, its ``flow_messages`` files read as a stream.

Each query starts the continuous audit with state of its own in the shared checkpoint
folder, lets it consume all files that are there, and returns a table it keeps. A
service would leave the same :class:`StreamingAudit` running on a message topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.operators.records import ALARM_TYPES, SENSITIVE_BURST
from flowsentinel.plans.audit import AuditSettings
from flowsentinel.session import checkpoint_dir
from flowsentinel.sources.tables import read_table
from flowsentinel.streaming.audit_stream import MESSAGE_SCHEMA, StreamingAudit, read_message_files

FILES_PER_BATCH = 1000


def consume(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    refresh_s: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    messages_path: str | None = None,
    **settings,
) -> StreamingAudit:
    """Run the audit over all messages not yet consumed under ``state_dir`` (a new folder if not given).

    Messages are read from ``messages_path``, by default the ``flow_messages`` of ``tables_dir``.
    """
    state_dir = state_dir or f"{checkpoint_dir(spark)}/audit-stream-{uuid.uuid4()}"
    audit = StreamingAudit(spark, tables_dir, f"{state_dir}/state", AuditSettings(**settings), refresh_s)
    # The pattern stands for one file as well as for a folder of files.
    source = read_message_files(spark, messages_path or f"{tables_dir}/flow_messages[.]parquet", files_per_batch)
    audit.start(source, f"{state_dir}/progress", {"availableNow": True}).awaitTermination()
    return audit


def audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit record, kept right as late messages come in."""
    return consume(spark, tables_dir).record_table()


def resume_after_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit stopped once half of the messages had arrived, and started again when all were there.

    The second run goes on from the progress and state of the first and reads only the later half.
    """
    state_dir = f"{checkpoint_dir(spark)}/audit-stream-{uuid.uuid4()}"
    arrivals = f"{state_dir}/arrivals"
    messages = read_table(spark, tables_dir, "flow_messages").withColumn("kafka_ts", F.col("kafka_ts").cast("timestamp"))
    arrived = F.unix_micros("kafka_ts")
    half = F.lit(messages.agg(F.percentile_approx(arrived, 0.5)).first()[0])
    for part in (arrived <= half, arrived > half):
        messages.filter(part).select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(arrivals)
        audit = consume(spark, tables_dir, state_dir, messages_path=arrivals)
    return audit.record_table()


def wall_clock_rule_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit with rules and dimension tables read again every 180 seconds."""
    return consume(spark, tables_dir, refresh_s=180).record_table()


def live_rule_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages judged by the rules in force at their arrival; rules are read again for each batch."""
    return consume(spark, tables_dir, refresh_s=0, rules_at_arrival=True).record_table()


def streaming_user_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business flows with the user bound to their address."""
    return consume(spark, tables_dir).table("attributed")


def login_burst_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated-failure counter of every failed login."""
    return consume(spark, tables_dir).table("failure_counts").drop("window_s")


def sensitive_burst_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of sensitive operations, bursts among them."""
    records = consume(spark, tables_dir).record_table()
    return records.filter(F.col("rule_pos").isNotNull() & F.col("record_type").isin(SENSITIVE_BURST, "NORMAL"))


def alarm_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms per ten minutes of event time and type."""
    alarms = consume(spark, tables_dir).record_table().filter(F.col("record_type").isin(ALARM_TYPES))
    return alarms.groupBy(F.window("event_time", "10 minutes").start.alias("window_start"), "record_type").agg(
        F.count(F.lit(1)).alias("alarms")
    )


def streaming_alarm_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm message sent, raised or withdrawn."""
    return consume(spark, tables_dir).table("alarms")
