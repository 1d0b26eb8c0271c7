"""Readers for the audit's input tables.

Every table is read from a folder of Parquet files named after the table.
Relational dimension and rule tables can instead come from JDBC
(:mod:`flowsentinel.sources.jdbc`); the audit only needs DataFrames with the
columns below.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("flow_messages", "devices", "systems", "models", "model_versions", "geo", "state_keys")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


# Columns read as instants whatever the writer's annotation, per table.
_INSTANT_COLUMNS = {"flow_messages": "kafka_ts", "model_versions": "created_at", "state_keys": "dumped_at"}


class AuditTables:
    """The seven inputs of the audit, as DataFrames.

    Tables given to the constructor are used as they are; the others are read
    through ``loader`` the first time they are used, so a query touching two
    tables reads the metadata of two.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame | None):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = {k: v for k, v in frames.items() if v is not None}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"table {name} was not given")
            df = self._loader(name)
            if name in _INSTANT_COLUMNS:
                df = df.withColumn(_INSTANT_COLUMNS[name], F.col(_INSTANT_COLUMNS[name]).cast("timestamp"))
            self._frames[name] = df
        return self._frames[name]

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "AuditTables":
        return cls(loader=lambda name: read_table(spark, base_dir, name))
