"""JDBC table reads (embedded Derby) and the extra time parsers."""

import datetime as dt
import os

from flowsentinel.functions.timecols import from_day_number, from_epoch_millis, parse_with_pattern
from flowsentinel.sources.jdbc import read_jdbc_table, tables_from_jdbc
from flowsentinel.sources.tables import read_table


def test_jdbc_round_trip(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    url = f"jdbc:derby:{tmp_path}/dims;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("devices", "systems", "models", "model_versions", "geo", "state_keys"):
        read_table(spark, base, name).write.jdbc(url, name, mode="overwrite", properties=props)
    whole = read_jdbc_table(spark, url, "devices", props)
    split = read_jdbc_table(spark, url, "devices", props, partition_column="device_id", num_partitions=3)
    assert sorted(whole.collect()) == sorted(split.collect())
    assert split.rdd.getNumPartitions() == 3
    t = tables_from_jdbc(spark, url, props, flows_dir=base, device_partitions=2)
    assert t.models.count() == read_table(spark, base, "models").count()


def test_time_parsers(spark):
    df = spark.createDataFrame([(0, 20110101, "2024/03/04 08:00"), (1709510400000, 20110230, "bad")],
                               "ms long, day long, text string")
    rows = df.select(
        from_epoch_millis("ms").alias("t"), from_day_number("day").alias("d"),
        parse_with_pattern("text", "yyyy/MM/dd HH:mm").alias("p"),
    ).collect()
    assert rows[0].t == dt.datetime(1970, 1, 1) and rows[0].d == dt.date(2011, 1, 1)
    assert rows[0].p == dt.datetime(2024, 3, 4, 0, 0)
    assert rows[1].d is None and rows[1].p is None
