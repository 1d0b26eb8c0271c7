"""The continuous audit gives the batch audit's tables, however its messages are split.

The tables are changed for the test: times are cut to whole minutes, so that many
events fall on one instant, and two made-up rules share the URL of another.
"""

import json
from collections import Counter

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from flowsentinel.plans.audit import Audit
from flowsentinel.sources.tables import AuditTables, read_table
from flowsentinel.streaming.audit_stream import StreamingAudit
from flowsentinel.streaming.queries import consume

TABLES = ("devices", "systems", "models", "model_versions", "geo", "state_keys")
RULES = [
    {"name": "download", "url": "GET /file/download", "time": "600", "amount": "3"},
    {"name": "download often", "url": "GET /file/download", "time": "86400", "amount": "2"},
    {"name": "inbox", "url": "GET /mail/inbox", "time": "7200", "amount": "4"},
]


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        t = read_table(spark, f"{data_dir}/sf0.001", name)
        if name == "model_versions":
            newest = F.when(F.col("version_id") == 117, json.dumps(RULES)).otherwise(F.col("rule_json"))
            t = t.withColumn("rule_json", newest)
        t.write.parquet(f"{out}/{name}.parquet")
    m = read_table(spark, f"{data_dir}/sf0.001", "flow_messages")
    cut = F.regexp_replace("value", r'("@timestamp":"[^"]{16})[^"]*', "$1:00.000Z")
    m.withColumn("value", cut).repartition(2).write.parquet(f"{out}/flow_messages.parquet")
    return out


def test_any_split_gives_the_batch_tables(spark, tables, tmp_path):
    messages = read_table(spark, tables, "flow_messages")
    stream = StreamingAudit(spark, tables, str(tmp_path))
    part = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(3))
    for batch in range(3):
        stream.process_batch(messages.filter(part == batch), batch)
    whole = Audit(AuditTables.from_dir(spark, tables))
    assert whole.failure_counts.groupBy("counter_key", "event_time").count().filter("count > 1").count() > 0
    pairs = {
        "failures": (stream.table("failure_counts").drop("window_s"), whole.failure_counts),
        "attribution": (stream.table("attributed"), whole.attributed),
        "records": (stream.record_table(), whole.records),
    }
    for name, (streamed, expected) in pairs.items():
        cols, want = spark_rows(expected, drop=("processed_at",))
        _, got = spark_rows(streamed.select(*cols))
        assert want and got == want, f"{name}: {diff(got, want)}"
    users = {f"ip_{r.client_ip}": r.user_name for r in whole.latest_user_per_ip.filter("flow_id is not null").collect()}
    kept = {r.key_name: r.key_value for r in stream.state_keys().collect()}
    assert users and users.items() <= kept.items()


def test_a_late_message_changes_only_what_depends_on_it(spark, tables, tmp_path):
    """One failed login and one successful login come last, long after the events that follow them."""
    messages = read_table(spark, tables, "flow_messages")
    whole = Audit(AuditTables.from_dir(spark, tables))
    counted = whole.failure_counts.orderBy("event_time", "flow_id").collect()
    busiest = Counter(r.counter_key for r in counted).most_common(1)[0][0]
    failure = next(r for r in counted if r.counter_key == busiest)
    login = whole.login_bindings_seen().orderBy("event_time", "flow_id").first()
    flow_id = F.concat_ws(":", "topic", "kafka_partition", "kafka_offset")
    late = flow_id.isin(failure.flow_id, login.flow_id)
    stream = StreamingAudit(spark, tables, str(tmp_path))
    stream.process_batch(messages.filter(~late), 0)
    first = {r.record_id: r for r in stream.record_table().collect()}
    stream.process_batch(messages.filter(late), 1)
    now = stream.record_table().collect()
    cols, want = spark_rows(whole.records, drop=("processed_at",))
    _, got = spark_rows(stream.record_table().select(*cols))
    assert got == want, diff(got, want)

    again = [r for r in now if r.record_id not in first or r.processed_at != first[r.record_id].processed_at]
    assert 2 < len(again) < len(now) / 4
    here = [r for r in again if r.client_ip == login.client_ip]
    users = {r.user_name for r in here} | {first[r.record_id].user_name for r in here if r.record_id in first}
    for r in again:
        assert r.event_time >= min(failure.event_time, login.event_time)
        if r.flow_id not in (failure.flow_id, login.flow_id):
            assert r.client_ip in (login.client_ip, busiest) or r.user_name in users | {busiest}


def test_a_rule_saved_while_running_counts_from_the_next_batch(spark, tables, tmp_path):
    state = str(tmp_path / "stream")
    changed = str(tmp_path / "tables")
    for name in (*TABLES, "flow_messages"):
        read_table(spark, tables, name).write.parquet(f"{changed}/{name}.parquet")
    messages = read_table(spark, changed, "flow_messages")
    early = F.col("kafka_ts") < messages.agg(F.percentile_approx(F.col("kafka_ts").cast("double"), 0.5).cast("timestamp")).first()[0]
    stream = StreamingAudit(spark, changed, state, refresh_s=0)
    stream.process_batch(messages.filter(early), 0)
    assert stream.reloads == 1
    rule = read_table(spark, changed, "model_versions").filter("version_id = 117")
    none_sensitive = rule.withColumn("version_id", F.lit(999).cast("int")).withColumn("rule_json", F.lit("[]"))
    none_sensitive.select(*rule.columns).write.mode("append").parquet(f"{changed}/model_versions.parquet")
    stream.process_batch(messages.filter(~early), 1)
    assert stream.reloads == 2
    first = messages.filter(~early).select(F.concat_ws(":", "topic", "kafka_partition", "kafka_offset").alias("flow_id"))
    later = stream.record_table().join(first, "flow_id", "left_semi")
    assert later.filter("subsystem_id != 1").count() > 0
    assert later.filter("subsystem_id != 1 and rule_pos is not null").isEmpty()


def test_files_are_consumed_in_several_batches_and_once(spark, tables, tmp_path):
    once = consume(spark, tables, str(tmp_path), files_per_batch=1)
    batches = once.read("flows").select("batch_id").distinct().count()
    before = once.record_table().count()
    again = consume(spark, tables, str(tmp_path))
    assert batches == 2 and before > 0
    assert again.record_table().count() == before and again.reloads == 0
