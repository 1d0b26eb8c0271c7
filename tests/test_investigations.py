"""Follow-up queries against plain loops over the collected steps of the audit."""

import os
from collections import Counter, defaultdict

import pytest
from compare import shared_audit
from pyspark.sql import functions as F

from flowsentinel.operators import rules
from flowsentinel.operators.records import ALARM_TYPES
from flowsentinel.plans import investigations
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.sources.tables import TABLE_NAMES, AuditTables

SECOND = 1_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(df, *cols):
    """The columns as tuples, times as whole microseconds."""
    kinds = dict(df.dtypes)
    return [tuple(r) for r in df.select(*(F.unix_micros(c).alias(c) if kinds.get(c) == "timestamp" else c for c in cols)).collect()]


def everything(df):
    return Counter(rows(df, *df.columns))


@pytest.fixture(scope="module")
def bindings(spark, base):
    """Per address ``(time, stored or login, flow, user)`` in order."""
    b = shared_audit(spark, base).bindings.withColumn("kind", F.col("v_rank.kind"))
    found = defaultdict(list)
    for ip, at, kind, flow, user in rows(b, "client_ip", "v_time", "kind", "flow_id", "user_name"):
        found[ip].append((at, kind, flow or "", user))
    return {ip: sorted(of, key=lambda x: (x[:3], x[3] or "")) for ip, of in found.items()}


@pytest.fixture(scope="module")
def business(spark, base):
    """Per address ``(time, flow)`` of business traffic, with the flows that a sensitive rule names."""
    a = shared_audit(spark, base)
    found = defaultdict(set)
    for ip, at, flow in rows(a.business, "client_ip", "event_time", "flow_id"):
        found[ip].add((at, flow))
    return found, {f for (f,) in rows(a.sensitive_matches, "flow_id")}


def test_alarms_of_one_user_close_in_time_are_one_incident(spark, base):
    alarms = shared_audit(spark, base).records.filter(F.col("record_type").isin(ALARM_TYPES))
    groups = defaultdict(list)
    for user, ip, at, kind, level in rows(alarms, "user_name", "client_ip", "event_time", "record_type", "level"):
        groups[(user, None if user is not None else ip)].append((at, ip, kind, level))
    want = Counter()
    for who, of in groups.items():
        of.sort(key=lambda x: x[0])
        cuts = [0] + [i for i in range(1, len(of)) if of[i][0] - of[i - 1][0] > 1800 * SECOND] + [len(of)]
        for a, b in zip(cuts, cuts[1:]):
            part = of[a:b]
            levels = [x[3] for x in part if x[3] is not None]
            kinds = ",".join(sorted({x[2] for x in part}))
            want[(*who, part[0][0], part[-1][0], len(part), len({x[1] for x in part}), kinds, max(levels, default=None))] += 1
    assert want and everything(investigations.alarm_incidents(spark, base)) == want


def test_bindings_to_something_else_than_the_named_user(spark, base, bindings, business):
    a = shared_audit(spark, base)
    reach = Counter()
    for ip, flows in business[0].items():
        known = [b for b in bindings.get(ip, []) if b[3] is not None]
        for at, _ in flows:
            before = [b for b in known if b[0] is None or b[0] <= at]
            if before:
                reach[before[-1][2]] += 1
    want = set()
    for flow, at, ip, user, url in rows(a.successful, "flow_id", "event_time", "client_ip", "user_name", "full_url"):
        if user is None:
            continue
        query = url.split("?", 1)[1].split("#")[0] if "?" in url else ""
        named = next((p[5:] for p in query.split("&") if p.startswith("user=")), None)
        if user == "" or user != named:
            want.add((flow, at, ip, user, named, reach[flow]))
    assert everything(investigations.bad_user_bindings(spark, base)) == Counter(want)


def test_counters_left_open(spark, base):
    a = shared_audit(spark, base)
    end = max(t for (t,) in rows(a.flows, "event_time"))
    windows = {r.rule_pos: (r.window_s, r.threshold) for r in a.sensitive_rules.collect()}
    last = {}
    cols = ("rule_pos", "_by_ip", "counter_key", "event_time", "flow_id", "window_start", "count", "burst")
    for pos, by_ip, key, at, flow, start, count, burst in rows(a.sensitive_counts, *cols):
        last[(pos, by_ip, key)] = max(last.get((pos, by_ip, key), (0,)), (at, flow, start, count, burst))
    want = set()
    for (pos, by_ip, key), (_, _, start, count, burst) in last.items():
        if not burst:
            assert count >= 1 and (windows[pos][1] is None or count < windows[pos][1])
            expired = windows[pos][0] is not None and start + windows[pos][0] * SECOND <= end
            want.add((pos, None if by_ip else key, key if by_ip else None, start, count, expired))
    assert want and everything(investigations.sensitive_counter_state(spark, base)) == Counter(want)


def test_age_of_current_bindings(spark, base, bindings):
    a = shared_audit(spark, base)
    end = max(t for (t,) in rows(a.flows, "event_time") + rows(a.t.state_keys, "dumped_at") if t is not None)
    want = set()
    for ip, of in bindings.items():
        i = len(of) - 1
        while i and of[i - 1][3] == of[-1][3]:
            i -= 1
        since = of[i][0]
        want.add((ip, of[-1][3], since, None if since is None else (end - since) // SECOND, len({b[3] for b in of} - {None})))
    assert want and everything(investigations.binding_age_report(spark, base)) == Counter(want)


def test_activity_after_logins_that_follow_a_burst(spark, base, bindings, business):
    a = shared_audit(spark, base)
    limit = a.failure_threshold.first()
    users = dict(rows(a.failed, "flow_id", "user_name"))
    bursts = defaultdict(list)
    for flow, at in rows(a.failure_counts.filter("burst"), "flow_id", "event_time"):
        if users[flow] is not None:
            bursts[users[flow]].append(at)
    want = set()
    for ip, of in bindings.items():
        for i, (at, kind, flow, user) in enumerate(of):
            near = [t for t in bursts[user] if limit and limit.window_s is not None and at - limit.window_s * SECOND <= t <= at] if kind else []
            if near:
                until = next((b[0] for b in of[i:] if b[3] != user), float("inf"))
                after = {f for t, f in business[0].get(ip, ()) if at <= t < until}
                want.add((flow, at, ip, user, max(near), len(after), len(after & business[1])))
    assert everything(investigations.takeover_activity(spark, base)) == Counter(want)


def test_findings_changed_by_the_latest_rule_edits(spark, base):
    newest = shared_audit(spark, base)
    finding = ("flow_id", "subsystem_id", "device_id", "record_type")
    now, want = set(rows(newest.records.filter("abnormal = 1"), *finding)), set()
    for model in (rules.ALLOW_LIST_MODEL, rules.SENSITIVE_OPERATION_MODEL):
        ids = sorted({v for (v,) in rows(newest.t.model_versions.filter(F.col("model_id") == model), "version_id")})
        if len(ids) > 1:
            tables = {n: getattr(newest.t, n) for n in TABLE_NAMES}
            tables["model_versions"] = tables["model_versions"].filter((F.col("model_id") != model) | (F.col("version_id") < ids[-1]))
            then = set(rows(Audit(AuditTables(**tables)).records.filter("abnormal = 1"), *finding))
            want |= {(model, *f, "added") for f in now - then} | {(model, *f, "removed") for f in then - now}
    got = everything(investigations.rule_change_impact(spark, base))
    assert {k for k in got if k[0] in (rules.ALLOW_LIST_MODEL, rules.SENSITIVE_OPERATION_MODEL)} == want
    assert max(got.values(), default=1) == 1


def test_one_counter_for_all_rules(spark, base):
    a = shared_audit(spark, base)
    limits = {r.rule_pos: (r.window_s, r.threshold) for r in a.sensitive_rules.collect()}
    per_rule = {(f, p): b for f, p, b in rows(a.sensitive_counts, "flow_id", "rule_pos", "burst")}
    groups = defaultdict(set)
    for flow, pos, at, user in rows(a.sensitive_records, "flow_id", "rule_pos", "event_time", "user_name"):
        groups[user].add((at, flow, pos))
    want = set()
    for user, of in groups.items():
        start = length = None
        for at, flow, pos in sorted(of):
            window, threshold = limits[pos]
            if start is None or length is not None and at >= start + length * SECOND:
                start, length, count = at, window, 0
            count += 1
            burst = threshold is not None and count >= threshold
            want.add((flow, pos, at, user, start, count, burst, per_rule[(flow, pos)]))
            start = None if burst else start
    assert want and everything(investigations.shared_operation_counter(spark, base)) == Counter(want)


def test_records_of_services_never_visited(spark, base):
    a = shared_audit(spark, base)
    services = defaultdict(set)
    for ip, port, sub in rows(a.t.systems, "server_ip", "server_port", "subsystem_id"):
        services[(ip, port)].add(sub)
    went = {f: (ip, port) for f, ip, port in rows(a.flows, "flow_id", "server_ip", "server_port")}
    want = Counter()
    cols = ("record_id", "flow_id", "subsystem_id", "device_id", "record_type", "rule_pos")
    for r in rows(a.records, *cols):
        known = services.get(went[r[1]], set()) if None not in went[r[1]] else set()
        if r[2] not in known:
            want[(*r, *went[r[1]], min(known - {None}, default=None))] += 1
    assert everything(investigations.misfiled_records(spark, base)) == want


def test_every_message_has_one_fate(spark, base):
    a = shared_audit(spark, base)
    fates = investigations.message_fates(spark, base).collect()
    distinct = a.t.flow_messages.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    assert sum(r.messages for r in fates) == distinct
    assert sum(r.records for r in fates) == a.records.count()
    per_fate = Counter()
    for r in fates:
        per_fate[r.fate] += r.messages
    found = {f for (f,) in rows(a.records.filter("abnormal = 1"), "flow_id")}
    assert per_fate["finding"] == len(found)
    assert per_fate["rejected"] == a.quarantine.count()
    assert per_fate["unmonitored"] == a.flows.count() - a.monitored.count()
    assert len({(r.day, r.fate) for r in fates}) == len(fates)


def test_each_setting_changes_what_an_audit_of_its_own_does(spark, base):
    finding = ("flow_id", "subsystem_id", "device_id", "record_type", "rule_pos")

    def findings(**setting):
        return set(rows(Audit.from_dir(spark, base, AuditSettings(**setting)).records.filter("abnormal = 1"), *finding))

    plain, want = findings(), Counter()
    for name, (setting, _) in investigations.OPTIONAL_SETTINGS.items():
        other = findings(**setting)
        want.update((name, *f, "added") for f in other - plain)
        want.update((name, *f, "removed") for f in plain - other)
    assert want and everything(investigations.audit_setting_impact(spark, base)) == want
    a = shared_audit(spark, base)
    bursts = set(rows(a.shared_sensitive_counts().filter("burst"), "flow_id", "rule_pos"))
    assert {(f[0], f[4]) for f in findings(counter_scope="user") if f[3] == "SENSITIVE_BURST"} == bursts
