"""Spark session settings for the audit jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every audit job wants: adaptive execution (coalescing small
# partitions, splitting skewed join partitions) and Arrow for the few
# pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Sizing for cluster runs over large inputs. Shuffles start from many
# partitions and adaptive execution coalesces them to about 256 MB each, so
# partitions fit in executor memory whatever the input volume; a join side is
# broadcast only when its measured size is under 64 MB, and a partition more
# than five times the median (and over 512 MB) is split by the skew-join rule.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}


def build_session(
    app_name: str = "flowsentinel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``.

    ``master`` is given only for local runs; without it the session is meant
    for a cluster and also takes :data:`CLUSTER_CONF`.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(RECOMMENDED_CONF)
    if master is None:
        settings.update(CLUSTER_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder of its own; on a
    cluster a missing setting is an error, since executors share no local disk.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
            named = tempfile.mkdtemp(prefix="checkpoints-")
        sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Plans of iterative jobs stay small, a result used twice is computed once,
    and a lost executor costs only a read.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)
