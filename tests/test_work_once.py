"""Costly steps are done once a row, and rows carry no more than later steps read."""

from pyspark.sql import functions as F

from flowsentinel.operators.asof import asof_latest
from flowsentinel.plans import audit, investigations
from flowsentinel.plans.audit import Audit
from flowsentinel.sources.tables import read_table
from flowsentinel.streaming.audit_stream import StreamingAudit


def test_local_time_of_a_login_is_found_once(spark, data_dir):
    plan = Audit.from_dir(spark, f"{data_dir}/sf0.001").login_audit._jdf.queryExecution().optimizedPlan().toString()
    # One expression for the time of day names the conversion three times.
    assert 0 < plan.count("convert_timezone") <= 3


def test_stream_keeps_the_text_of_rejected_messages_alone(spark, data_dir, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(StreamingAudit, "_process", lambda self, parsed, batch_id: kept.append(parsed))
    tables = f"{data_dir}/sf0.001"
    StreamingAudit(spark, tables, str(tmp_path)).process_batch(read_table(spark, tables, "flow_messages"), 0)
    texts = {r.valid: r.texts for r in kept[0].groupBy(F.col("reason").isNull().alias("valid")).agg(F.count("value").alias("texts")).collect()}
    assert texts[True] == 0 and texts[False] > 0


def test_takeovers_decode_messages_once(spark, data_dir):
    found = investigations.takeover_activity(spark, f"{data_dir}/sf0.001")
    assert not [f for f in found.inputFiles() if "flow_messages" in f]


def test_users_are_found_again_only_for_edits_that_change_logins(spark, data_dir, monkeypatch):
    lookups = []
    monkeypatch.setattr(audit, "asof_latest", lambda *a, **k: lookups.append(a) or asof_latest(*a, **k))
    investigations.rule_change_impact(spark, f"{data_dir}/sf0.001")
    assert len(lookups) == 3  # the rules as they are, and without the last edit of the allow-list or the login rule


def test_rules_are_constants_not_joined_to_flows(spark, data_dir):
    monitored = Audit.from_dir(spark, f"{data_dir}/sf0.001").monitored
    assert "Join" not in monitored._jdf.queryExecution().optimizedPlan().toString()
