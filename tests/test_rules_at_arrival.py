"""Judging messages by the rule versions in force when they arrived."""

import os

from compare import spark_rows
from pyspark.sql import functions as F

from flowsentinel.plans import queries
from flowsentinel.plans.audit import Audit, AuditSettings


def test_rule_timeline_and_records(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    live = Audit.from_dir(spark, base, AuditSettings(rules_at_arrival=True))
    newest = Audit.from_dir(spark, base)
    versions = live.t.model_versions.join(live.t.models.select("model_id"), "model_id")
    saves = sorted({r.created_at for r in versions.select("created_at").collect() if r.created_at is not None})
    timeline = live.rule_row.orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [r.valid_from for r in timeline] == [None] + saves
    assert timeline[0].allow == [] and timeline[0].sensitive == []

    # Records of flows that arrived after the last save equal those of the newest rules,
    # apart from counters whose windows began earlier; login records have no such counter here.
    last = saves[-1]
    flows = newest.flows.select("flow_id", "kafka_ts")
    after_login = (F.col("kafka_ts") >= F.lit(last)) & (F.col("subsystem_id") == 1)
    _, a = spark_rows(live.records.join(flows, "flow_id").filter(after_login).drop("kafka_ts"), drop=("processed_at",))
    _, b = spark_rows(newest.records.join(flows, "flow_id").filter(after_login).drop("kafka_ts"), drop=("processed_at",))
    assert a == b

    # Each sensitive record names an element of the rule version in force at its arrival.
    in_force = {}
    for r in timeline:
        in_force[r.valid_from] = {(s.rule_pos, s.url) for s in r.sensitive}
    sens = live.sensitive_records.join(flows, "flow_id").select("rule_pos", "request", "kafka_ts").collect()
    for r in sens:
        start = max((t for t in in_force if t is not None and t <= r.kafka_ts.replace(tzinfo=None)), default=None)
        assert (r.rule_pos, r.request) in in_force[start]


def test_batch_form_has_every_record_key_once(spark, data_dir):
    recs = queries.audit_rules_at_arrival(spark, os.path.join(data_dir, "sf0.001"))
    k = ["flow_id", "subsystem_id", "device_id", "record_type", "rule_pos"]
    assert recs.count() == recs.select(*k).distinct().count()
