"""Audit records: the common output row of every detector."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.ids import record_id

RECORD_COLUMNS = [
    "record_id",
    "flow_id",
    "subsystem_id",
    "device_id",
    "event_time",
    "client_ip",
    "user_name",
    "request",
    "area",
    "record_type",
    "rule_pos",
    "level",
    "abnormal",
    "processed_at",
]

NORMAL = "NORMAL"
UNLISTED_IP = "UNLISTED_IP"
OFF_HOURS = "OFF_HOURS"
LOGIN_FAILED = "LOGIN_FAILED"
LOGIN_BURST = "LOGIN_BURST"
REMOTE_LOGIN = "REMOTE_LOGIN"
SENSITIVE_BURST = "SENSITIVE_BURST"

# Record types that raise an alarm; unlisted addresses and normal records do not.
ALARM_TYPES = [OFF_HOURS, LOGIN_FAILED, LOGIN_BURST, REMOTE_LOGIN, SENSITIVE_BURST]

# Type codes of the document index, one per record type.
TYPE_CODES = {
    NORMAL: "0",
    UNLISTED_IP: "1",
    OFF_HOURS: "2",
    LOGIN_FAILED: "3",
    LOGIN_BURST: "5",
    REMOTE_LOGIN: "6",
    SENSITIVE_BURST: "7",
}


def _lit_or_col(v, kind: str) -> Column:
    if isinstance(v, Column):
        return v.cast(kind)
    return F.lit(v).cast(kind)


def to_records(
    rows: DataFrame,
    record_type,
    level,
    abnormal,
    rule_pos=None,
    user_name=None,
    area=None,
    processed_at: Column | None = None,
) -> DataFrame:
    """Shape rows into audit records; ``processed_at`` defaults to the query's clock."""
    user = user_name if user_name is not None else (F.col("user_name") if "user_name" in rows.columns else None)
    shaped = rows.select(
        "flow_id",
        F.col("subsystem_id").cast("int").alias("subsystem_id"),
        F.col("device_id").cast("bigint").alias("device_id"),
        "event_time",
        "client_ip",
        _lit_or_col(user, "string").alias("user_name"),
        "request",
        (area if area is not None else F.col("area")).cast("string").alias("area"),
        _lit_or_col(record_type, "string").alias("record_type"),
        _lit_or_col(rule_pos, "int").alias("rule_pos"),
        _lit_or_col(level, "int").alias("level"),
        _lit_or_col(abnormal, "int").alias("abnormal"),
    )
    return shaped.select(
        record_id().alias("record_id"),
        *[c for c in RECORD_COLUMNS if c not in ("record_id", "processed_at")],
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
    )


def alarm_messages(records: DataFrame, types: Iterable[str] = ALARM_TYPES) -> DataFrame:
    """One alarm per record of the given ``types``, with its JSON message."""
    a = records.filter(F.col("record_type").isin(list(types))).select(
        F.col("record_id").alias("pid"),
        F.col("user_name").alias("username"),
        F.col("level").cast("int").alias("level"),
        "flow_id",
        "record_type",
    )
    msg = F.to_json(F.struct("pid", "username", "level"), {"ignoreNullFields": "false"})
    return a.withColumn("message", msg)


def type_code(record_type: Column) -> Column:
    expr = None
    for name, code in TYPE_CODES.items():
        expr = (F.when(record_type == name, F.lit(code))) if expr is None else expr.when(record_type == name, F.lit(code))
    return expr


def audit_documents(records: DataFrame) -> DataFrame:
    """Records as all-text documents keyed by ``pid``; times as epoch milliseconds."""
    def s(c: str) -> Column:
        return F.col(c).cast("string")

    return records.select(
        F.col("record_id").alias("pid"),
        s("subsystem_id").alias("subsystem"),
        F.unix_millis("processed_at").cast("string").alias("update_time"),
        s("area").alias("area"),
        s("request").alias("url"),
        F.unix_millis("event_time").cast("string").alias("requestTime"),
        type_code(F.col("record_type")).alias("type"),
        s("abnormal").alias("abnormal"),
        s("abnormal").alias("status"),
        s("user_name").alias("user"),
        s("level").alias("level"),
        s("client_ip").alias("ip"),
    )
