"""Every field of the records that each detector makes of a few flows.

All messages, rules and addresses here are made up for the test.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from flowsentinel.operators import rules
from flowsentinel.operators.routing import url_parameter
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.sources.tables import AuditTables

LOGIN, MAIL = ("10.1.0.1", 8080), ("10.1.0.2", 9090)
RULES = {
    rules.ALLOW_LIST_MODEL: [{"ip": "10.0.0.1"}, {"ipRange": "10.0.0.5-10.0.0.20"}],
    rules.FORBIDDEN_HOURS_MODEL: [{"starttime": "22:00:00", "endtime": "23:00:00"}],
    rules.LOGIN_ENDPOINT_MODEL: [{"ip": LOGIN[0], "port": str(LOGIN[1]), "url": "POST /login", "error": "401"}],
    rules.SENSITIVE_OPERATION_MODEL: [{"name": "export", "url": "GET /export", "time": "600", "amount": "2"}],
    rules.FAILURE_THRESHOLD_MODEL: [{"time": "300", "error": "2"}],
}
#: (client, service, request, status, user, UTC time); local time is eight hours later
FLOWS = [
    ("10.0.0.9", LOGIN, "POST /login", 401, "ann", "01:00:00"),
    ("10.0.0.9", LOGIN, "POST /login", 401, "ann", "01:01:00"),
    ("10.0.0.9", LOGIN, "POST /login", 200, "ann", "01:02:00"),
    ("10.0.0.1", LOGIN, "POST /login", 200, "bob", "14:30:00"),
    ("10.0.0.30", LOGIN, "POST /login", 200, "eve", "02:00:00"),
    ("10.0.0.7", LOGIN, "POST /login", 200, "cat", "03:00:00"),
    ("10.0.0.9", MAIL, "GET /export", 200, None, "04:00:00"),
    ("10.0.0.9", MAIL, "GET /export", 200, None, "04:05:00"),
    ("10.0.0.8", MAIL, "GET /inbox", 200, None, "04:06:00"),
    ("10.0.0.8", ("10.9.9.9", 9090), "GET /inbox", 200, None, "04:07:00"),
]


def message(client, service, request, status, user, time):
    value = {
        "@timestamp": f"2024-05-06T{time}.000Z",
        "source": {"ip": client},
        "destination": {"ip": service[0], "port": service[1]},
        "query": request,
        "url": {"full": f"http://a/login?x=1&user={user}"},
        "http": {"response": {"status_code": status}},
    }
    return json.dumps(value)


@pytest.fixture(scope="module")
def tables(spark):
    day = datetime(2024, 5, 1, tzinfo=timezone.utc)
    messages = [("flows", 0, i, day, message(*f)) for i, f in enumerate(FLOWS)]
    models = [(m, rules.REMOTE_LOGIN_CODE if m == 3 else f"model-{m}", 10 + m) for m in RULES]
    areas = {"10.0.0.1": "Rome", "10.0.0.7": "Oslo", "10.0.0.8": "Rome", "10.0.0.9": "Rome", "10.0.0.30": "Rome"}
    return AuditTables(
        flow_messages=spark.createDataFrame(
            messages, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
        ),
        systems=spark.createDataFrame([(1, *LOGIN), (2, *MAIL)], "subsystem_id int, server_ip string, server_port int"),
        devices=spark.createDataFrame([(i, ip, a) for i, (ip, a) in enumerate(areas.items())], "device_id bigint, client_ip string, area string"),
        models=spark.createDataFrame(models, "model_id int, model_code string, level int"),
        model_versions=spark.createDataFrame(
            [(m, 1, json.dumps(r), day) for m, r in RULES.items()], "model_id int, version_id int, rule_json string, created_at timestamp"
        ),
        geo=spark.createDataFrame([("10.0.0.0", "10.0.0.255", "Land|0|Region|Rome|Net")], "ip_start string, ip_end string, region string"),
        state_keys=spark.createDataFrame(
            [("ip_10.0.0.8", "dan", -1, day)], "key_name string, key_value string, ttl_s bigint, dumped_at timestamp"
        ),
    )


def test_records_of_every_kind(tables):
    records = Audit(tables).records
    cols = ("record_type", "subsystem_id", "device_id", "client_ip", "user_name", "request", "area", "rule_pos", "level", "abnormal")
    got = {(int(r.flow_id.split(":")[2]), *(r[c] for c in cols)) for r in records.collect()}
    login, export = "POST /login", "GET /export"
    assert got == {
        (0, "LOGIN_FAILED", 1, 3, "10.0.0.9", "ann", login, "Rome", None, 14, 1),
        (1, "LOGIN_BURST", 1, 3, "10.0.0.9", "ann", login, "Rome", None, 16, 1),
        (2, "NORMAL", 1, 3, "10.0.0.9", "ann", login, "Rome", None, 0, 0),
        (3, "OFF_HOURS", 1, 0, "10.0.0.1", "bob", login, "Rome", 0, 13, 1),
        (4, "UNLISTED_IP", 1, 4, "10.0.0.30", None, login, "Rome", None, 11, 1),
        (5, "REMOTE_LOGIN", 1, 1, "10.0.0.7", "cat", login, "Oslo", None, 13, 1),
        (6, "NORMAL", 2, 3, "10.0.0.9", "ann", export, "Rome", 0, 0, 0),
        (7, "SENSITIVE_BURST", 2, 3, "10.0.0.9", "ann", export, "Rome", 0, 15, 1),
        (8, "NORMAL", 2, 2, "10.0.0.8", "dan", "GET /inbox", "Rome", None, 0, 0),
    }
    at = {int(r.flow_id.split(":")[2]): r.t for r in records.select("flow_id", F.unix_seconds("event_time").alias("t")).collect()}
    assert at[3] == datetime(2024, 5, 6, 14, 30, tzinfo=timezone.utc).timestamp()


def test_users_by_url_parameter_and_services_by_endpoint(spark, tables):
    urls = ["http://a/?user=x&b=c", "http://a/?auser=x#?user=y", "http://a/?b=1&user=#user=z", "http://a/user=x", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, full_url string")
    assert [r.u for r in df.select("i", url_parameter("full_url", "user").alias("u")).orderBy("i").collect()] == ["x", None, "", None, None]
    audit = Audit(tables, AuditSettings(match="endpoint", user_param="x"))
    assert {r.user_name for r in audit.successful.select("user_name").collect()} == {"1"}
    assert audit.enriched.count() == 9


def test_alarms_of_chosen_types(tables):
    audit = Audit(tables, AuditSettings(alarm_types=("UNLISTED_IP", "REMOTE_LOGIN")))
    assert sorted(r.record_type for r in audit.alarms.collect()) == ["REMOTE_LOGIN", "UNLISTED_IP"]
