"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.plans.audit import Audit

TABLES = ("flow_messages", "devices", "systems", "models", "model_versions", "geo", "state_keys")


@cache
def shared_audit(spark: SparkSession, base_dir: str) -> Audit:
    """One audit per folder, so that tests share its steps."""
    audit = Audit.from_dir(spark, base_dir)
    audit.flows = audit.flows.persist()
    audit.records = audit.records.persist()
    return audit


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    cols = [c for c in df.columns if c not in drop]
    sel = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.TimestampType):
            sel.append(F.unix_micros(F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    rows = df.select(*sel).collect()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i]) for i in idx)] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
