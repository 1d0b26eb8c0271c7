"""Connected components of a bipartite user-address graph, with Spark joins.

Labels start as each user's own name; every round an address takes the
smallest label among its users and every user the smallest label among its
addresses. A round is two joins and two aggregations over the edge table, so
it scales with the number of edges; the loop ends when a round changes no
label. Every round is written to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.session import cut_lineage


def user_address_components(edges: DataFrame) -> DataFrame:
    """One row per user of ``edges`` with ``cluster_id``, the least user name of its component.

    ``edges`` holds ``(user_name, client_ip)`` pairs; repeats are ignored.
    """
    spark = edges.sparkSession
    e = edges.select("user_name", "client_ip").distinct()
    e = cut_lineage(spark, e)
    labels = e.select("user_name").distinct().withColumn("label", F.col("user_name"))
    while True:
        addr = e.join(labels, "user_name").groupBy("client_ip").agg(F.min("label").alias("a_label"))
        new = (
            e.join(addr, "client_ip")
            .groupBy("user_name")
            .agg(F.min("a_label").alias("label"))
        )
        new = new.join(labels.withColumnRenamed("label", "old"), "user_name").select(
            "user_name", F.least("label", "old").alias("label"), (F.col("label") < F.col("old")).alias("_changed")
        )
        new = cut_lineage(spark, new)
        labels = new.select("user_name", "label")
        if new.filter("_changed").isEmpty():
            break
    return labels.select("user_name", F.col("label").alias("cluster_id"))
