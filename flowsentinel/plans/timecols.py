"""Time columns of flows and audit records.

Local times are rendered for a business zone (``Asia/Shanghai`` by default)
with expressions that do not depend on the session time zone, so the same job
gives the same text on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.functions import timecols as tc
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.sources.messages import raw_event_times
from flowsentinel.sources.tables import AuditTables

# Rendered instead of a date when a record's time is epoch 0 (two full-width hyphens).
EPOCH_ZERO_TEXT = "－－"


def _audit(spark: SparkSession, base_dir: str, **settings) -> Audit:
    return Audit.from_dir(spark, base_dir, AuditSettings(**settings))


def event_time_keys(spark: SparkSession, base_dir: str, zone: str = tc.DEFAULT_ZONE) -> DataFrame:
    """Local date-time text, epoch milliseconds of the instant, and local time of day per flow."""
    f = _audit(spark, base_dir).flows
    return f.select(
        "flow_id",
        tc.local_text("event_time", "yyyy-MM-dd HH:mm:ss.SSS", zone).alias("local_time"),
        F.unix_millis("event_time").alias("epoch_ms"),
        tc.time_of_day("event_time", zone).alias("tod"),
    )


def parse_time_columns(spark: SparkSession, base_dir: str, zone: str = tc.DEFAULT_ZONE) -> DataFrame:
    """Raw ``@timestamp`` text read in any known form: ISO UTC with or without milliseconds, or local text."""
    m = AuditTables.from_dir(spark, base_dir).flow_messages
    raw = raw_event_times(m)
    t = F.col("raw_time")
    parsed = F.coalesce(tc.parse_iso_millis_utc(t), tc.parse_iso_seconds_utc(t), tc.parse_local_seconds(t, zone))
    return raw.select("flow_id", "raw_time", parsed.alias("parsed_time")).withColumn(
        "epoch_ms", F.unix_millis("parsed_time")
    )


def format_time_columns(spark: SparkSession, base_dir: str, zone: str = tc.DEFAULT_ZONE) -> DataFrame:
    """Audit record times as local day, date-time and time text."""
    return render_record_times(_audit(spark, base_dir).records, zone)


def render_record_times(r: DataFrame, zone: str = tc.DEFAULT_ZONE) -> DataFrame:
    """``record_id`` with its event time as local day, date-time and time text."""

    def text(pattern: str):
        return F.when(F.unix_micros("event_time") == 0, F.lit(EPOCH_ZERO_TEXT)).otherwise(
            tc.local_text("event_time", pattern, zone)
        )

    return r.select(
        "record_id",
        text("yyyy-MM-dd").alias("day_text"),
        text("yyyy-MM-dd HH:mm:ss").alias("datetime_text"),
        text("HH:mm:ss").alias("time_text"),
    )


def calendar_columns(spark: SparkSession, base_dir: str, zone: str = tc.DEFAULT_ZONE) -> DataFrame:
    """Previous and next local calendar day, Chinese weekday, and event-versus-arrival comparison."""
    f = _audit(spark, base_dir).flows
    return f.select(
        "flow_id",
        tc.shift_local_days("event_time", -1, zone).alias("prev_day"),
        tc.shift_local_days("event_time", 1, zone).alias("next_day"),
        tc.chinese_weekday("event_time", zone).alias("weekday"),
        F.signum(F.unix_micros("event_time") - F.unix_micros("kafka_ts")).cast("int").alias("cmp"),
    )


def day_range_filter(
    spark: SparkSession,
    base_dir: str,
    first_day: str = "2024-03-11",
    last_day: str = "2024-03-17",
    zone: str = tc.DEFAULT_ZONE,
) -> DataFrame:
    """Flows whose local date lies between ``first_day`` and ``last_day``, both included.

    The bounds become two instants (start of the first day, start of the day
    after the last), so the filter is a plain range on ``event_time``.
    """
    f = _audit(spark, base_dir).flows
    first = dt.date.fromisoformat(first_day)
    after_last = dt.date.fromisoformat(last_day) + dt.timedelta(days=1)
    lo = tc.from_wallclock(F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz"), zone)
    hi = tc.from_wallclock(F.lit(dt.datetime.combine(after_last, dt.time())).cast("timestamp_ntz"), zone)
    return f.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
