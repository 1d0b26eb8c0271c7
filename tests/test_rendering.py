"""Rendering of record times and all-text documents, on records made up for the test."""

import datetime as dt

from flowsentinel.operators.records import TYPE_CODES, audit_documents
from flowsentinel.plans.timecols import EPOCH_ZERO_TEXT, render_record_times

UTC = dt.timezone.utc


def records(spark):
    rows = [
        ("r0", dt.datetime(1970, 1, 1, tzinfo=UTC), "NORMAL", None, 0, 0),
        ("r1", dt.datetime(2020, 6, 10, 16, 0, 0, 123000, tzinfo=UTC), "LOGIN_BURST", "u1", 3, 1),
        ("r2", dt.datetime(2024, 3, 4, 1, 2, 3, tzinfo=UTC), "REMOTE_LOGIN", "u2", None, 1),
    ]
    return spark.createDataFrame(
        [
            (rid, "f", 1, None, t, "10.0.0.1", user, "POST /sso/login", None, kind, None, level, ab, t)
            for rid, t, kind, user, level, ab in rows
        ],
        "record_id string, flow_id string, subsystem_id int, device_id bigint, event_time timestamp, "
        "client_ip string, user_name string, request string, area string, record_type string, rule_pos int, "
        "level int, abnormal int, processed_at timestamp",
    )


def test_local_rendering_and_epoch_zero(spark):
    got = {r.record_id: r for r in render_record_times(records(spark)).collect()}
    assert (got["r0"].day_text, got["r0"].datetime_text, got["r0"].time_text) == (EPOCH_ZERO_TEXT,) * 3
    assert (got["r1"].day_text, got["r1"].datetime_text, got["r1"].time_text) == (
        "2020-06-11",
        "2020-06-11 00:00:00",
        "00:00:00",
    )


def test_documents_are_text_with_codes(spark):
    docs = {r.pid: r for r in audit_documents(records(spark)).collect()}
    assert docs["r1"].type == TYPE_CODES["LOGIN_BURST"] == "5"
    assert docs["r1"].requestTime == "1591804800123"
    assert docs["r1"].level == "3" and docs["r1"].abnormal == docs["r1"].status == "1"
    assert docs["r0"].user is None and docs["r2"].level is None
    assert len(set(TYPE_CODES.values())) == len(TYPE_CODES)
