"""Decoding hand-made queue messages; all messages here are made up for the test."""

import datetime as dt

from flowsentinel.sources.messages import quarantined_messages, valid_flows

TS = dt.datetime(2024, 3, 4, 1, 2, 3, tzinfo=dt.timezone.utc)
GOOD = (
    '{"@timestamp":"2024-03-04T01:02:03.456Z","source":{"ip":"10.0.0.1"},'
    '"destination":{"ip":"10.200.0.10","port":8443},"query":"POST /sso/login",'
    '"url":{"full":"https://x.example/login?user=Ann%20"},"http":{"response":{"status_code":401}}}'
)


def message(offset, value, partition=0):
    return ("t", partition, offset, TS, value)


def frame(spark, rows):
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def test_reasons_follow_the_order_of_checks(spark):
    cases = {
        0: (GOOD, None),
        1: (None, "corrupt_json"),
        2: ("", "corrupt_json"),
        3: ("[]", "corrupt_json"),
        4: ("null", "corrupt_json"),
        5: (GOOD[:-10], "corrupt_json"),
        6: ("{}", "bad_time"),
        7: (GOOD.replace(".456Z", "Z"), "bad_time"),
        8: (GOOD.replace("2024-03-04T01:02:03.456Z", "2024-02-30T01:02:03.456Z"), "bad_time"),
        9: (GOOD.replace('"query":"POST /sso/login",', ""), "missing_query"),
        10: (GOOD.replace('"http":{"response":{"status_code":401}}', '"http":null'), "missing_http"),
        11: (GOOD.replace('"source":{"ip":"10.0.0.1"},', ""), "missing_source"),
        12: (GOOD.replace('"port":8443', '"port":"8443"'), "missing_destination"),
        13: (GOOD.replace('"http":{"response":{"status_code":401}}', '"http":{}'), None),
        14: (GOOD + " {}", "corrupt_json"),
        15: (GOOD + "] x", "corrupt_json"),
        16: (GOOD + "} x", "corrupt_json"),
        17: (GOOD.replace('"10.0.0.1"', "10"), "missing_source"),
        18: (GOOD.replace('"POST /sso/login"', '{"a":1}'), "missing_query"),
        19: (" " + GOOD + "\n", None),
    }
    df = frame(spark, [message(o, v) for o, (v, _) in cases.items()])
    flows = {r.flow_id: r for r in valid_flows(df).collect()}
    bad = {r.flow_id: r.reason for r in quarantined_messages(df).collect()}
    for o, (_, reason) in cases.items():
        fid = f"t:0:{o}"
        if reason is None:
            assert fid in flows and fid not in bad
        else:
            assert bad.get(fid) == reason, o
    good = flows["t:0:0"]
    assert good.full_url.endswith("user=Ann%20")
    assert good.status_code == 401 and good.server_port == 8443
    assert good.event_time.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 3, 4, 1, 2, 3, 456000, tzinfo=dt.timezone.utc)
    assert flows["t:0:13"].status_code is None


def test_redelivered_copies_count_once_and_reproduced_values_twice(spark):
    rows = [message(1, GOOD), message(1, GOOD), message(2, GOOD), message(3, "junk"), message(3, "junk")]
    df = frame(spark, rows)
    assert sorted(r.flow_id for r in valid_flows(df).collect()) == ["t:0:1", "t:0:2"]
    assert [r.flow_id for r in quarantined_messages(df).collect()] == ["t:0:3"]
