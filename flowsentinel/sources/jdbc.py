"""Reading the audit's dimension and rule tables over JDBC.

Dimension tables (devices, systems) and the rule tables (models,
model_versions) usually live in a relational database. Small tables are read
in one query; a large one is split into ``num_partitions`` range queries on a
numeric column so that every executor reads a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.sources.tables import AuditTables, read_table


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A whole table; with ``partition_column``, read as ``num_partitions`` parallel range queries."""
    props = dict(properties or {})
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, table, properties=props).agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
    ).first()
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def tables_from_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    flows_dir: str | None = None,
    names: dict[str, str] | None = None,
    device_partitions: int = 1,
) -> AuditTables:
    """Audit inputs whose dimension, rule and key/value tables come from a database.

    ``names`` maps an input name (``devices``, ``systems``, ...) to its table
    name in the database; ``flow_messages`` is read from ``flows_dir``.
    """
    names = {
        "devices": "devices",
        "systems": "systems",
        "models": "models",
        "model_versions": "model_versions",
        "geo": "geo",
        "state_keys": "state_keys",
        **(names or {}),
    }

    def read(name: str, **kw) -> DataFrame:
        return read_jdbc_table(spark, url, names[name], properties, **kw)

    def load(name: str) -> DataFrame:
        if name == "flow_messages":
            if flows_dir is None:
                raise ValueError("flow messages need flows_dir")
            return read_table(spark, flows_dir, name)
        if name == "devices":
            return read(name, partition_column="device_id", num_partitions=device_partitions)
        return read(name)

    return AuditTables(loader=load)
