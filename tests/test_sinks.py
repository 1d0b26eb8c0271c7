"""Writers: a rerun leaves the same outputs, documents stay one per id."""

import os

from pyspark.sql import functions as F

from flowsentinel.operators.records import audit_documents
from flowsentinel.plans.audit import Audit
from flowsentinel.plans.backfill import run_backfill
from flowsentinel.sinks import writers


def test_backfill_outputs_are_idempotent(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    audit = run_backfill(spark, tables, out)
    n_records = audit.records.count()
    first = spark.read.parquet(os.path.join(out, "records")).count()
    run_backfill(spark, tables, out)
    assert spark.read.parquet(os.path.join(out, "records")).count() == first == n_records
    docs = spark.read.parquet(os.path.join(out, "documents"))
    assert docs.count() == docs.select("pid").distinct().count() == n_records
    alarms = spark.read.json(os.path.join(out, "alarms"))
    assert alarms.count() == audit.alarms.count()
    days = {r.event_date for r in spark.read.parquet(os.path.join(out, "records")).select("event_date").distinct().collect()}
    assert len(days) > 1


def test_document_merge_replaces_by_pid(spark, data_dir, tmp_path):
    a = Audit.from_dir(spark, os.path.join(data_dir, "sf0.001"))
    docs = audit_documents(a.records).limit(50)
    path = str(tmp_path / "docs")
    writers.write_documents(docs, path)
    changed = docs.withColumn("level", F.lit("99"))
    writers.write_documents(changed, path)
    got = spark.read.parquet(path)
    assert got.count() == 50
    assert {r.level for r in got.select("level").collect()} == {"99"}


def test_result_table_appends_each_pid_once(spark, data_dir, tmp_path):
    a = Audit.from_dir(spark, os.path.join(data_dir, "sf0.001"))
    rows = audit_documents(a.records).drop("url").limit(40)
    url = f"jdbc:derby:{tmp_path}/results;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    writers.append_result_table(rows, url, "t_result", props)
    writers.append_result_table(rows, url, "t_result", props)
    stored = spark.read.jdbc(url, "t_result", properties=props)
    assert stored.count() == 40
