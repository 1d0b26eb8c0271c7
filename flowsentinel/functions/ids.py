"""Deterministic identifiers for flows and audit records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flow_id(topic: str = "topic", partition: str = "kafka_partition", offset: str = "kafka_offset") -> Column:
    """``topic:partition:offset`` - one id per queue message, stable across reruns."""
    return F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


RECORD_KEY = ["flow_id", "subsystem_id", "device_id", "record_type", "rule_pos"]


def record_id(*cols: str) -> Column:
    """SHA-256 of the record's key fields.

    ``to_json`` leaves a null field out, which still tells null apart from any
    value because the field set is fixed; the id never depends on the clock.
    """
    cols = cols or tuple(RECORD_KEY)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
