"""Laws the audit keeps on the small table sets, and checks of queries against brute force."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import shared_audit

from flowsentinel.plans import queries, reports, timecols


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def keys(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_decode_and_quarantine_split_messages(spark, base):
    a = shared_audit(spark, base)
    good = {r.flow_id for r in a.flows.select("flow_id").collect()}
    bad = {r.flow_id for r in a.quarantine.select("flow_id").collect()}
    msgs = a.t.flow_messages.select(F.concat_ws(":", "topic", "kafka_partition", "kafka_offset").alias("f")).distinct()
    assert not good & bad
    assert good | bad == {r.f for r in msgs.collect()}


def test_allowed_and_unlisted_split_login_traffic(spark, base):
    a = shared_audit(spark, base)
    k = ("flow_id", "device_id")
    assert keys(a.allowed_traffic, *k) + keys(a.unlisted_traffic, *k) == keys(a.login_traffic, *k)


def test_every_successful_login_has_a_record(spark, base):
    a = shared_audit(spark, base)
    ok = set(keys(a.successful, "flow_id", "device_id"))
    rec = set(keys(a.off_hours_records, "flow_id", "device_id")) | set(keys(a.remote_records, "flow_id", "device_id"))
    rec |= set(keys(a.normal_login_records, "flow_id", "device_id"))
    assert ok == rec


def test_backfill_keys_unique_and_ids_stable(spark, base):
    first = queries.audit_backfill(spark, base)
    k = ("flow_id", "subsystem_id", "device_id", "record_type", "rule_pos")
    c = keys(first, *k)
    assert max(c.values()) == 1
    ids1 = {tuple(r[:5]): r[5] for r in first.select(*k, "record_id").collect()}
    ids2 = {tuple(r[:5]): r[5] for r in queries.audit_backfill(spark, base).select(*k, "record_id").collect()}
    assert ids1 == ids2
    assert len(set(ids1.values())) == len(ids1)


def test_records_per_ip_counts_stored_records(spark, base):
    recs = queries.audit_backfill(spark, base)
    want = Counter(r.client_ip for r in recs.select("client_ip").collect())
    got = {r.client_ip: r.record_count for r in queries.records_per_ip(spark, base).collect()}
    assert got == dict(want)


def test_alarm_messages_have_exactly_three_keys(spark, base):
    for r in queries.alarm_feed(spark, base).collect():
        msg = json.loads(r.message)
        assert set(msg) == {"pid", "username", "level"}
        assert msg["pid"] == r.pid and msg["username"] == r.username and msg["level"] == r.level
        assert r.record_type not in ("UNLISTED_IP", "NORMAL")


def test_approximate_daily_users_within_five_percent(spark, base):
    a = shared_audit(spark, base)
    exact = {
        (r.subsystem_id, r.day): r.n
        for r in a.attributed.groupBy("subsystem_id", F.to_date(F.from_utc_timestamp("event_time", "Asia/Shanghai")).alias("day"))
        .agg(F.countDistinct("user_name").alias("n"))
        .collect()
    }
    got = {(r.subsystem_id, r.day): r.approx_users for r in reports.approx_daily_users(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approximate_top_addresses(spark, base):
    flows = queries.flow_decode(spark, base)
    exact = Counter(r.client_ip for r in flows.select("client_ip").collect())
    n = sum(exact.values())
    got = {r.client_ip: r.est_flows for r in reports.approx_top_client_ips(spark, base).collect()}
    for ip, f in exact.items():
        if f >= 0.01 * n:
            assert ip in got
        if f < 0.005 * n:
            assert ip not in got
    for ip, e in got.items():
        assert abs(e - exact[ip]) <= 0.005 * n


def test_approximate_lag_quantiles(spark, base):
    flows = queries.flow_decode(spark, base).select(
        F.to_date(F.from_utc_timestamp("event_time", "Asia/Shanghai")).alias("day"),
        ((F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / 1e6).alias("lag"),
    )
    by_day = defaultdict(list)
    for r in flows.collect():
        by_day[r.day].append(r.lag)
    got = {r.day: r for r in reports.approx_arrival_lag_quantiles(spark, base).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        s = sorted(lags)
        for name, q in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            exact = s[math.ceil(q * len(s)) - 1]
            assert abs(got[day][name] - exact) <= 0.05 * abs(exact) + 1e-9


def test_user_sessions_against_brute_force(spark, base):
    a = shared_audit(spark, base)
    rows = a.attributed.filter(F.col("user_name").isNotNull()).select(
        "user_name", "flow_id", "subsystem_id", F.unix_micros("event_time").alias("t")
    ).collect()
    per_user = defaultdict(dict)
    for r in rows:
        f = per_user[r.user_name].setdefault(r.flow_id, [r.t, set()])
        f[1].add(r.subsystem_id)
    want = set()
    for user, flows in per_user.items():
        ordered = sorted(flows.values(), key=lambda x: x[0])
        start = prev = ordered[0][0]
        n, subs = 0, set()
        for t, s in ordered:
            if t - prev > 30 * 60 * 1_000_000:
                want.add((user, start, prev, n, len(subs)))
                start, n, subs = t, 0, set()
            prev = t
            n += 1
            subs |= s
        want.add((user, start, prev, n, len(subs)))
    got = reports.user_sessions(spark, base).select(
        "user_name", F.unix_micros("session_start"), F.unix_micros("session_end"), "flows", "subsystems"
    )
    assert {tuple(r) for r in got.collect()} == want


def test_impossible_travel_against_brute_force(spark, base):
    a = shared_audit(spark, base)
    rows = (
        a.successful_located.filter(F.col("user_name").isNotNull() & F.col("geo_city").isNotNull())
        .select("user_name", "flow_id", F.unix_micros("event_time").alias("t"), "geo_city")
        .distinct()
        .collect()
    )
    by_user = defaultdict(list)
    for r in rows:
        by_user[r.user_name].append((r.t, r.flow_id, r.geo_city))
    want = set()
    for user, logins in by_user.items():
        logins.sort()
        for prev, cur in zip(logins, logins[1:]):
            gap = (cur[0] - prev[0]) / 1e6
            if cur[2] != prev[2] and gap <= 3600:
                want.add((user, cur[1], prev[1], cur[2], prev[2]))
    got = {
        (r.user_name, r.flow_id, r.previous_flow_id, r.city, r.previous_city)
        for r in reports.impossible_travel(spark, base).collect()
    }
    assert got == want


def test_binding_change_log_against_brute_force(spark, base):
    a = shared_audit(spark, base)
    b = a.bindings.select("client_ip", "user_name", F.unix_micros("v_time").alias("t"), "v_rank", "flow_id").collect()
    by_ip = defaultdict(list)
    for r in b:
        by_ip[r.client_ip].append((r.t, r.v_rank.kind, r.v_rank.flow_id or "", r.user_name, r.flow_id))
    want = set()
    for ip, items in by_ip.items():
        items.sort()
        prev = None
        for t, _, _, user, fid in items:
            if fid is not None and (prev is None or prev != user):
                want.add((ip, fid, prev, user))
            prev = user
    got = {(r.client_ip, r.flow_id, r.previous_user, r.user_name) for r in reports.binding_change_log(spark, base).collect()}
    assert got == want


def test_format_time_columns_renders_local_time(spark, base):
    r = timecols.format_time_columns(spark, base).first()
    assert len(r.day_text) == 10 and len(r.datetime_text) == 19 and len(r.time_text) == 8


def test_calendar_columns(spark, base):
    got = timecols.calendar_columns(spark, base).join(queries.flow_decode(spark, base), "flow_id").first()
    assert got.next_day - got.event_time == dt.timedelta(days=1)
    assert got.event_time - got.prev_day == dt.timedelta(days=1)
    assert got.weekday.startswith("星期")
