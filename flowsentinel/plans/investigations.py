"""Queries that follow up on an audit: incidents, doubtful bindings and logins, counters, rule edits.

Each function takes a Spark session and the folder of input tables, like those of
:mod:`flowsentinel.plans.queries`.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.functions.timecols import local_date
from flowsentinel.operators import rules
from flowsentinel.operators.asof import asof_latest, previous_value, running_sum
from flowsentinel.operators.records import ALARM_TYPES
from flowsentinel.operators.routing import url_parameter
from flowsentinel.operators.sessions import with_session_start
from flowsentinel.plans.audit import Audit
from flowsentinel.session import cut_lineage
from flowsentinel.sources.tables import TABLE_NAMES, AuditTables

#: Later than any event.
_NEVER_ENDS = "9999-12-31 00:00:00"


def alarm_incidents(
    spark: SparkSession, base_dir: str, alarm_types: list[str] = ALARM_TYPES, gap_s: int = 1800
) -> DataFrame:
    """Alarms of one user (or address, if the user is unknown) at most ``gap_s`` apart as one incident."""
    records = Audit.from_dir(spark, base_dir).records.filter(F.col("record_type").isin(alarm_types))
    who = F.struct(F.col("user_name").isNull().alias("unknown"), F.coalesce("user_name", "client_ip").alias("name"))
    alarms = with_session_start(records.withColumn("who", who), "who", gap_s)
    incidents = alarms.groupBy("who", "session_start").agg(
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("alarms"),
        F.countDistinct("client_ip").alias("addresses"),
        F.array_join(F.array_sort(F.collect_set("record_type")), ",").alias("record_types"),
        F.max("level").alias("max_level"),
    )
    return incidents.select(
        F.when(~F.col("who.unknown"), F.col("who.name")).alias("user_name"),
        F.when(F.col("who.unknown"), F.col("who.name")).alias("client_ip"),
        F.col("session_start").alias("started_at"),
        "ended_at",
        "alarms",
        "addresses",
        "record_types",
        "max_level",
    )


def bad_user_bindings(spark: SparkSession, base_dir: str, user_param: str = "user") -> DataFrame:
    """Login bindings whose user is not the login URL's ``user_param``, and the business flows they named."""
    a = Audit.from_dir(spark, base_dir)
    param = url_parameter("full_url", user_param)
    logins = a.successful.filter(F.col("user_name").isNotNull()).select(
        "flow_id", "event_time", "client_ip", "user_name", param.alias("user_param")
    )
    doubtful = (F.col("user_name") == "") | ~F.col("user_name").eqNullSafe(F.col("user_param"))
    bad = logins.filter(doubtful).dropDuplicates(["flow_id"])
    # Stored bindings have no flow, yet they end the reach of earlier ones.
    sources = a.bindings.filter(F.col("user_name").isNotNull()).withColumn("source", F.coalesce("flow_id", F.lit("")))
    flows = a.business.select("flow_id", "client_ip", "event_time").distinct()
    named = asof_latest(flows, sources, "client_ip", "source", "source", bucket_s=a.s.attribution_bucket_s)
    reach = named.groupBy(F.col("source").alias("flow_id")).agg(F.count(F.lit(1)).alias("business_flows"))
    return bad.join(reach, "flow_id", "left").fillna(0, ["business_flows"])


def sensitive_counter_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitive-operation counters whose latest window no burst has closed."""
    a = Audit.from_dir(spark, base_dir)
    latest = a.sensitive_counts.groupBy("rule_pos", "_by_ip", "counter_key").agg(
        F.max(F.struct("event_time", "flow_id", "window_start", "count", "burst", "window_s")).alias("l")
    )
    end = a.flows.agg(F.max("event_time").alias("run_end")).withColumn("_one", F.lit(1))
    still_open = latest.filter(~F.col("l.burst")).withColumn("_one", F.lit(1)).join(F.broadcast(end), "_one")
    runs_out = F.unix_micros("l.window_start") + F.col("l.window_s") * 1_000_000
    return still_open.select(
        "rule_pos",
        F.when(~F.col("_by_ip"), F.col("counter_key")).alias("user_name"),
        F.when(F.col("_by_ip"), F.col("counter_key")).alias("client_ip"),
        "l.window_start",
        F.col("l.count").cast("bigint").alias("operations"),
        F.coalesce(runs_out <= F.unix_micros("run_end"), F.lit(False)).alias("expired"),
    )


def _changes(a: Audit) -> DataFrame:
    """Every binding with ``changed``: whether its address was bound to another user, or none, before."""
    bindings = a.bindings.select(
        "client_ip", "user_name", F.col("v_time").alias("event_time"), "v_rank", F.struct("user_name").alias("_user")
    )
    before = previous_value(
        bindings, "client_ip", ["event_time", "v_rank", "user_name"], "_user", "_before", bucket_s=a.s.attribution_bucket_s
    )
    same = F.col("_before").isNotNull() & F.col("_before.user_name").eqNullSafe(F.col("user_name"))
    return before.select("client_ip", "user_name", "event_time", "v_rank", (~same).alias("changed"))


def binding_age_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address its current user, since when without a break, and how many users it has had."""
    a = Audit.from_dir(spark, base_dir)
    per_address = _changes(a).groupBy("client_ip").agg(
        F.max(F.struct("event_time", "v_rank", "user_name")).alias("last"),
        F.max(F.when(F.col("changed"), F.col("event_time"))).alias("held_since"),
        F.countDistinct("user_name").alias("users"),
    )
    times = a.flows.select("event_time").unionAll(a.t.state_keys.select("dumped_at"))
    end = times.agg(F.max("event_time").alias("run_end")).withColumn("_one", F.lit(1))
    held = F.unix_micros("run_end") - F.unix_micros("held_since")
    return per_address.withColumn("_one", F.lit(1)).join(F.broadcast(end), "_one").select(
        "client_ip",
        F.col("last.user_name").alias("user_name"),
        "held_since",
        F.floor(held / 1_000_000).cast("bigint").alias("held_s"),
        "users",
    )


def takeover_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins soon after a burst of failures of the same user, and what followed from their address.

    Business flows count from the login on until the address is bound to another user.
    They are counted as the difference of two running totals of the address, so logins
    are never paired with flows.
    """
    a = Audit.from_dir(spark, base_dir)
    for step in ("monitored", "login_rows"):
        a.once(step)  # read for failures, for logins, for bindings and for business traffic
    bucket_s = a.s.attribution_bucket_s
    failures = a.failed.filter(F.col("user_name").isNotNull()).select("flow_id", "user_name").dropDuplicates(["flow_id"])
    bursts = a.failure_counts.filter("burst").join(failures, "flow_id").select(
        "user_name", F.col("event_time").alias("v_time"), F.col("flow_id").alias("v_rank"), F.col("event_time").alias("burst_at")
    )
    logins = a.login_bindings_seen().select("flow_id", "event_time", "client_ip", "user_name")
    after = a.with_rules(asof_latest(logins, bursts, "user_name", "burst_at", "burst_at", bucket_s=bucket_s))
    waited = F.unix_micros("event_time") - F.unix_micros("burst_at")
    suspects = after.filter(waited <= F.col("fail_window_s") * 1_000_000).select(
        "flow_id", "event_time", "client_ip", "user_name", "burst_at"
    )
    suspects = cut_lineage(spark, suspects)
    addresses = suspects.select("client_ip").distinct()

    # Bindings of an address to one user without a break share a number; the next number's first time ends them.
    changes = _changes(a).join(addresses, "client_ip", "left_semi").withColumn("_change", F.col("changed").cast("bigint"))
    numbered = running_sum(changes, "client_ip", ["event_time", "v_rank", "user_name"], {"run": "_change"}, bucket_s=bucket_s)
    ends = numbered.filter("changed").select("client_ip", (F.col("run") - 1).alias("run"), F.col("event_time").alias("run_end"))
    runs = numbered.select(F.col("v_rank.flow_id").alias("flow_id"), "client_ip", "run").filter("flow_id is not null")
    bounded = suspects.join(runs, ["flow_id", "client_ip"]).join(ends, ["client_ip", "run"], "left")

    edges = F.array(
        F.struct(F.col("event_time").alias("at"), F.lit(-1).alias("sign")),
        F.struct(F.coalesce("run_end", F.lit(_NEVER_ENDS).cast("timestamp")).alias("at"), F.lit(1).alias("sign")),
    )
    points = bounded.select("client_ip", F.col("flow_id").alias("login"), F.explode(edges).alias("e")).select(
        "client_ip", F.col("e.at").alias("event_time"), "login", "e.sign", F.lit(0).alias("flow"), F.lit(0).alias("sensitive")
    )
    business = a.business_sensitivity().join(addresses, "client_ip", "left_semi").select(
        "client_ip",
        "event_time",
        F.lit(None).cast("string").alias("login"),
        F.lit(0).alias("sign"),
        F.lit(1).alias("flow"),
        F.col("sensitive").cast("int").alias("sensitive"),
    )
    # At one instant the points come first: a total holds the flows before its time.
    totals = running_sum(
        points.unionByName(business), "client_ip", ["event_time", "flow"], {"flows": "flow", "hits": "sensitive"}, bucket_s=bucket_s
    )
    counts = totals.filter("login is not null").groupBy(F.col("login").alias("flow_id")).agg(
        F.sum(F.col("sign") * F.col("flows")).alias("business_flows"), F.sum(F.col("sign") * F.col("hits")).alias("sensitive_flows")
    )
    return suspects.join(counts, "flow_id").select(*suspects.columns, "business_flows", "sensitive_flows")


def _differing_findings(plain: Audit, others: dict, name: str, finding: list[str]) -> DataFrame:
    """Findings that ``plain`` or one of ``others`` has alone: the other's key as ``name``, and ``in_plain``."""

    def findings(a: Audit, run) -> DataFrame:
        return a.records.filter("abnormal = 1").select(*finding, F.lit(run).alias("run"))

    runs = [findings(plain, None)] + [findings(a, run) for run, a in others.items()]
    per_finding = reduce(DataFrame.unionByName, runs).groupBy(*finding).agg(
        F.collect_set("run").alias("runs"), F.max(F.col("run").isNull()).alias("in_plain")
    )
    differing = F.filter(F.array(*map(F.lit, others)), lambda run: F.array_contains(F.col("runs"), run) != F.col("in_plain"))
    return per_finding.select(F.explode(differing).alias(name), *finding, "in_plain")


#: The rule models whose edits leave logins, and so users, as they are.
UNCHANGED_BY_EDIT = {
    model: ["login_rows", "attributed"]
    for model in (rules.FORBIDDEN_HOURS_MODEL, rules.SENSITIVE_OPERATION_MODEL, rules.FAILURE_THRESHOLD_MODEL)
}


def rule_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that the latest edit of each rule model added or removed, over all stored flows."""
    stored = Audit.from_dir(spark, base_dir)
    finding = ["flow_id", "subsystem_id", "device_id", "record_type"]
    stored.once("monitored")  # does not depend on rules

    def tables_before_edit(model: int) -> AuditTables:
        """The tables without the newest version of ``model``; with all versions if it has one."""
        versions = stored.t.model_versions
        of_model = versions.filter(F.col("model_id") == model)
        last = of_model.agg(F.max("version_id").alias("_last"), F.min("version_id").alias("_least")).filter("_last > _least")
        dropped = last.select(F.lit(model).alias("model_id"), F.col("_last").alias("version_id"))
        kept = versions.join(F.broadcast(dropped), ["model_id", "version_id"], "left_anti").select(*versions.columns)
        return AuditTables(**{name: getattr(stored.t, name) for name in TABLE_NAMES} | {"model_versions": kept})

    # Business traffic gives findings only where a sensitive rule, as it is or as it was, names the request.
    earlier = Audit(tables_before_edit(rules.SENSITIVE_OPERATION_MODEL), stored.s)
    named = [F.array_contains(a.rules["sensitive"]["url"], F.col("request")) for a in (stored, earlier)]
    operations = cut_lineage(spark, stored.business.filter(reduce(or_, (F.coalesce(n, F.lit(False)) for n in named))))
    given = {"monitored": stored.monitored, "business": operations}
    newest = Audit(stored.t, stored.s, rule_row=stored.rule_row, steps=given)

    def before_edit(model: int) -> Audit:
        same = {step: newest.once(step) for step in UNCHANGED_BY_EDIT.get(model, [])}
        return Audit(tables_before_edit(model), stored.s, steps=given | same)

    found = _differing_findings(newest, {m: before_edit(m) for m in rules.RULE_FIELDS}, "model_id", finding)
    change = F.when(F.col("in_plain"), F.lit("added")).otherwise(F.lit("removed"))
    return found.select("model_id", *finding, change.alias("change"))


#: The optional settings of an audit, each with the steps that it leaves as they are.
OPTIONAL_SETTINGS = {
    "text_ranges": ({"ip_order": "lexical"}, ["monitored"]),
    "shared_counter": ({"counter_scope": "user"}, ["monitored", "login_rows", "attributed"]),
    "wrap_midnight": ({"wrap_midnight": True}, ["monitored", "login_rows", "attributed"]),
    "endpoint_match": ({"match": "endpoint"}, []),
    "url_user": ({"user_param": "user"}, ["monitored"]),
}


def audit_setting_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that each optional setting of the audit adds or removes, over all stored flows."""
    plain = Audit.from_dir(spark, base_dir)

    def changed(setting: dict, same: list[str]) -> Audit:
        steps = {step: plain.once(step) for step in ["rule_row", *same]}
        return Audit(plain.t, replace(plain.s, **setting), steps=steps)

    others = {name: changed(*option) for name, option in OPTIONAL_SETTINGS.items()}
    finding = ["flow_id", "subsystem_id", "device_id", "record_type", "rule_pos"]
    found = _differing_findings(plain, others, "setting", finding)
    change = F.when(F.col("in_plain"), F.lit("removed")).otherwise(F.lit("added"))
    return found.select("setting", *finding, change.alias("change"))


def shared_operation_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitive operations counted per user over all rules, beside the bursts of the counters per rule."""
    a = Audit.from_dir(spark, base_dir)
    per_rule = a.sensitive_counts.select("flow_id", "rule_pos", F.col("burst").alias("rule_burst"))
    return a.shared_sensitive_counts().join(per_rule, ["flow_id", "rule_pos"]).select(
        "flow_id",
        "rule_pos",
        "event_time",
        "user_name",
        "window_start",
        F.col("count").cast("bigint").alias("operation_count"),
        F.col("burst").alias("shared_burst"),
        "rule_burst",
    )


def misfiled_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit records of a service that their flow, matched by port alone, never went to."""
    a = Audit.from_dir(spark, base_dir)
    services = a.t.systems.groupBy("server_ip", "server_port").agg(
        F.collect_set("subsystem_id").alias("_served"), F.min("subsystem_id").alias("true_subsystem_id")
    )
    flows = a.monitored.select("flow_id", "server_ip", "server_port")
    placed = a.records.join(flows, "flow_id").join(F.broadcast(services), ["server_ip", "server_port"], "left")
    right = F.coalesce(F.array_contains("_served", F.col("subsystem_id")), F.lit(False))
    return placed.filter(~right).select(
        "record_id",
        "flow_id",
        "subsystem_id",
        "device_id",
        "record_type",
        "rule_pos",
        "server_ip",
        "server_port",
        "true_subsystem_id",
    )


def message_fates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local arrival day, what became of every queue message, to show that none was lost."""
    a = Audit.from_dir(spark, base_dir)
    marks = {"rejected": F.lit(0), "monitored": F.lit(0), "records": F.lit(0), "abnormal": F.lit(0)}

    def marked(df: DataFrame, arrival=None, **changed) -> DataFrame:
        arrival = F.lit(None).cast("timestamp") if arrival is None else F.col(arrival)
        return df.select("flow_id", arrival.alias("kafka_ts"), *((changed.get(m, c)).alias(m) for m, c in marks.items()))

    steps = [
        marked(a.quarantine, "kafka_ts", rejected=F.lit(1)),
        marked(a.flows, "kafka_ts"),
        marked(a.monitored, monitored=F.lit(1)),
        marked(a.records, records=F.lit(1), abnormal=F.coalesce("abnormal", F.lit(0))),
    ]
    messages = reduce(DataFrame.unionByName, steps).groupBy("flow_id").agg(
        F.max("kafka_ts").alias("kafka_ts"),
        F.max("rejected").alias("rejected"),
        F.max("monitored").alias("monitored"),
        F.sum("records").alias("records"),
        F.max("abnormal").alias("abnormal"),
    )
    fate = (
        F.when(F.col("rejected") == 1, "rejected")
        .when(F.col("monitored") == 0, "unmonitored")
        .when(F.col("abnormal") == 1, "finding")
        .when(F.col("records") > 0, "normal")
        .otherwise("unrecorded")
    )
    return messages.groupBy(local_date("kafka_ts", a.s.zone).alias("day"), fate.alias("fate")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("records").alias("records")
    )
