"""Reports over the audit: profiles, summaries, data-quality checks and estimates.

Each report is a grouped aggregation over an audit step. Aggregations run
partial-then-final, so a hot address or user is combined on the map side
before any shuffle. Ordered per-key questions (previous binding, previous
city) use the bucketed helpers of :mod:`flowsentinel.operators.asof`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsentinel.functions.ipv4 import is_ipv4
from flowsentinel.functions.timecols import local_date, local_hour
from flowsentinel.operators.asof import previous_value
from flowsentinel.operators.components import user_address_components
from flowsentinel.operators.records import ALARM_TYPES
from flowsentinel.operators.sessions import with_session_start
from flowsentinel.operators.sketches import heavy_hitters, relative_quantiles
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.sources.tables import AuditTables


def _audit(spark: SparkSession, base_dir: str, **settings) -> Audit:
    return Audit.from_dir(spark, base_dir, AuditSettings(**settings))


def _one_per_flow(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("flow_id", *cols).dropDuplicates(["flow_id"])


# ---- alarm and record summaries ---------------------------------------------
def daily_alarm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    r = a.records.filter(F.col("record_type").isin(ALARM_TYPES))
    return r.groupBy(local_date("event_time", a.s.zone).alias("day"), "record_type", "level").agg(
        F.count(F.lit(1)).alias("alarms"), F.countDistinct("user_name").alias("users")
    )


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _audit(spark, base_dir).records.filter(F.col("user_name").isNotNull())
    return r.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("abnormal") == 1, F.lit(1))).alias("abnormal_records"),
        F.countDistinct("client_ip").alias("addresses"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max("level").alias("max_level"),
    )


# ---- login reports -------------------------------------------------------------
def _failures_with_bursts(a: Audit) -> DataFrame:
    once = _one_per_flow(a.failed, "client_ip", "user_name", "event_time")
    return once.join(a.failure_counts.select("flow_id", "burst"), "flow_id", "left")


def top_failed_login_targets(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    f = _failures_with_bursts(_audit(spark, base_dir)).filter(F.col("user_name").isNotNull())
    per_user = f.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("client_ip").alias("addresses"),
        F.count(F.when(F.col("burst"), F.lit(1))).alias("bursts"),
    )
    # The top rows are picked per partition and merged; only they reach the ranking window.
    best = per_user.orderBy(F.col("failures").desc(), F.col("user_name").asc()).limit(top)
    rank = Window.orderBy(F.col("failures").desc(), F.col("user_name").asc())
    return best.select(
        F.row_number().over(rank).cast("int").alias("rank"), "user_name", "failures", "addresses", "bursts"
    )


def brute_force_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _failures_with_bursts(_audit(spark, base_dir))
    per_ip = f.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("user_name").alias("users"),
        F.count(F.when(F.col("burst"), F.lit(1))).alias("bursts"),
        F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"),
    )
    return per_ip.filter(F.col("bursts") > 0)


def hourly_login_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    ok = _one_per_flow(a.successful, "user_name", "event_time").withColumn("_ok", F.lit(1))
    bad = _one_per_flow(a.failed, "user_name", "event_time").withColumn("_ok", F.lit(0))
    both = ok.unionByName(bad).withColumn("hour", local_hour("event_time", a.s.zone))
    per_hour = both.groupBy("hour").agg(
        F.count(F.when(F.col("_ok") == 1, F.lit(1))).alias("successes"),
        F.count(F.when(F.col("_ok") == 0, F.lit(1))).alias("failures"),
        F.countDistinct("user_name").alias("users"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


def remote_login_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    remote = a.successful_located.filter(
        F.col("geo_city").isNotNull() & ~F.col("geo_city").eqNullSafe(F.col("area")) & F.col("device_id").isNotNull()
    )
    return remote.groupBy("device_id").agg(
        F.first("area").alias("area"),
        F.countDistinct("flow_id").alias("remote_logins"),
        F.array_sort(F.collect_set("geo_city")).alias("cities"),
        F.countDistinct("user_name").alias("users"),
    )


def user_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    s = a.successful.filter(F.col("user_name").isNotNull())
    span = s.groupBy("user_name").agg(
        F.min(local_date("event_time", a.s.zone)).alias("first_day"),
        F.max(local_date("event_time", a.s.zone)).alias("last_day"),
    )
    return span.select("user_name", F.explode(F.sequence("first_day", "last_day")).alias("day"))


def binding_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins that bind an address to a different user than before."""
    a = _audit(spark, base_dir)
    b = a.bindings.select("client_ip", "user_name", F.col("v_time").alias("event_time"), "v_rank", "flow_id")
    with_prev = previous_value(
        b, "client_ip", ["event_time", "v_rank"], "user_name", "previous_user", bucket_s=a.s.attribution_bucket_s
    )
    logins = with_prev.filter(F.col("flow_id").isNotNull())
    changed = F.col("previous_user").isNull() | (F.col("previous_user") != F.col("user_name"))
    return logins.filter(changed).select("client_ip", "flow_id", "event_time", "previous_user", "user_name")


def impossible_travel(spark: SparkSession, base_dir: str, max_gap_s: int = 3600) -> DataFrame:
    """Users whose consecutive located successful logins are in different cities within ``max_gap_s``."""
    a = _audit(spark, base_dir)
    located = (
        a.successful_located.filter(F.col("user_name").isNotNull() & F.col("geo_city").isNotNull())
        .select("flow_id", "user_name", "event_time", F.col("geo_city").alias("city"))
        .dropDuplicates(["flow_id"])
        .withColumn("_login", F.struct("flow_id", "city", "event_time"))
    )
    with_prev = previous_value(
        located, "user_name", ["event_time", "flow_id"], "_login", "_prev", bucket_s=a.s.attribution_bucket_s
    )
    gap = (F.unix_micros("event_time") - F.unix_micros(F.col("_prev.event_time"))) / F.lit(1_000_000.0)
    return (
        with_prev.filter(F.col("_prev").isNotNull())
        .select(
            "user_name",
            "flow_id",
            "event_time",
            "city",
            F.col("_prev.flow_id").alias("previous_flow_id"),
            F.col("_prev.city").alias("previous_city"),
            gap.alias("gap_s"),
        )
        .filter((F.col("city") != F.col("previous_city")) & (F.col("gap_s") <= max_gap_s))
    )


def shared_account_clusters(spark: SparkSession, base_dir: str, max_users: int = 20) -> DataFrame:
    """Users connected through shared client addresses, shared gateways left out."""
    a = _audit(spark, base_dir)
    edges = a.successful.filter(F.col("user_name").isNotNull()).select("user_name", "client_ip").distinct()
    per_ip = edges.groupBy("client_ip").agg(F.count(F.lit(1)).alias("_users"))
    kept = edges.join(per_ip.filter(F.col("_users") <= max_users).select("client_ip"), "client_ip", "left_semi")
    comp = user_address_components(kept)
    sized = kept.join(comp, "user_name")
    sizes = sized.groupBy("cluster_id").agg(
        F.countDistinct("user_name").alias("cluster_users"), F.countDistinct("client_ip").alias("cluster_addresses")
    )
    return comp.join(sizes, "cluster_id").select("user_name", "cluster_id", "cluster_users", "cluster_addresses")


# ---- business reports -----------------------------------------------------------
def subsystem_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    rows = a.attributed.select("flow_id", "subsystem_id", "event_time", "user_name", "client_ip").dropDuplicates(
        ["flow_id", "subsystem_id"]
    )
    return rows.groupBy("subsystem_id", local_date("event_time", a.s.zone).alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.countDistinct("user_name").alias("users"),
        F.countDistinct("client_ip").alias("addresses"),
        F.count_if(F.col("user_name").isNull()).alias("unattributed"),
    )


def user_sessions(spark: SparkSession, base_dir: str, gap_s: int = 1800) -> DataFrame:
    """Business activity per user cut at gaps longer than ``gap_s`` seconds.

    The set of subsystems of a flow is bounded by the fixed service table.
    """
    a = _audit(spark, base_dir)
    per_flow = (
        a.attributed.filter(F.col("user_name").isNotNull())
        .groupBy("user_name", "flow_id")
        .agg(F.min("event_time").alias("event_time"), F.collect_set("subsystem_id").alias("_subs"))
    )
    s = with_session_start(per_flow, "user_name", gap_s).groupBy("user_name", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("flows"),
        F.collect_set("_subs").alias("_subsets"),
    )
    return s.select(
        "user_name",
        "session_start",
        "session_end",
        "flows",
        F.size(F.array_distinct(F.flatten("_subsets"))).cast("bigint").alias("subsystems"),
    )


# ---- data quality ---------------------------------------------------------------
def device_registry_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    d = AuditTables.from_dir(spark, base_dir).devices
    repeated = d.filter(F.col("client_ip").isNotNull()).groupBy("client_ip").agg(F.count(F.lit(1)).alias("_n"))
    j = d.join(repeated, "client_ip", "left")
    ip, area = F.col("client_ip"), F.col("area")
    checks = [
        F.when(F.col("_n") > 1, F.lit("repeated_ip")),
        F.when(ip.rlike(r"^\s|\s$"), F.lit("padded_ip")),
        F.when(ip.isNotNull() & ~is_ipv4(ip), F.lit("not_ipv4")),
        F.when(ip.isNull(), F.lit("null_ip")),
        F.when(area.isNull() | (area == ""), F.lit("no_area")),
        F.when(area.rlike(r"^\s|\s$"), F.lit("padded_area")),
    ]
    issues = F.array_sort(F.array_compact(F.array(*checks)))
    return (
        j.select("device_id", "client_ip", "area", issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def unregistered_clients(spark: SparkSession, base_dir: str, login_subsystem: int = 1) -> DataFrame:
    a = _audit(spark, base_dir)
    d = a.t.devices.select("client_ip").filter(F.col("client_ip").isNotNull())
    login_ips = F.broadcast(
        a.t.systems.filter(F.col("subsystem_id") == login_subsystem)
        .select(F.col("server_ip").alias("_login_ip"))
        .distinct()
    )
    m = a.monitored.join(d, "client_ip", "left_anti")
    m = m.join(login_ips, m["server_ip"] == login_ips["_login_ip"], "left")
    return m.groupBy("client_ip").agg(
        F.countDistinct("flow_id").alias("flows"),
        F.countDistinct(F.when(F.col("_login_ip").isNotNull(), F.col("flow_id"))).alias("login_flows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


_LAG_BUCKETS = [
    ("negative", None, 0.0),
    ("under_1s", 0.0, 1.0),
    ("1s_to_1m", 1.0, 60.0),
    ("1m_to_1h", 60.0, 3600.0),
    ("1h_to_1d", 3600.0, 86400.0),
    ("over_1d", 86400.0, None),
]


def _lag_seconds():
    return (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _audit(spark, base_dir).flows.select(_lag_seconds().alias("lag"))
    bucket = None
    for name, lo, hi in _LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag") < hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    per = f.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("flows"), F.max("lag").alias("max_lag_s"))
    total = per.agg(F.coalesce(F.sum("flows"), F.lit(0)).alias("_total")).withColumn("_one", F.lit(1))
    names = spark.createDataFrame([(n,) for n, _, _ in _LAG_BUCKETS], "bucket string").withColumn("_one", F.lit(1))
    return (
        names.join(F.broadcast(per), "bucket", "left")
        .join(F.broadcast(total), "_one")
        .select(
            "bucket",
            F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows"),
            F.try_divide(F.coalesce("flows", F.lit(0)), F.col("_total")).cast("double").alias("share"),
            F.col("max_lag_s").cast("double").alias("max_lag_s"),
        )
    )


def queue_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    m = AuditTables.from_dir(spark, base_dir).flow_messages
    rows = m.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
    # Copies are identical rows, so one row per offset stands for the message;
    # values are compared by digest to keep the shuffle narrow.
    msgs = m.select("topic", "kafka_partition", "kafka_offset", F.sha2("value", 256).alias("_v")).dropDuplicates(
        ["topic", "kafka_partition", "kafka_offset"]
    )
    per = msgs.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.countDistinct("_v") + F.max(F.col("_v").isNull().cast("int"))).alias("_values"),
    )
    return rows.join(per, ["topic", "kafka_partition"]).select(
        "topic",
        "kafka_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("messages") - F.col("_values")).alias("repeated_values"),
    )


# ---- estimates ------------------------------------------------------------------
def approx_daily_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct attributed users per subsystem and day with HyperLogLog++ (relative error ``rsd``)."""
    a = _audit(spark, base_dir)
    return a.attributed.groupBy("subsystem_id", local_date("event_time", a.s.zone).alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("approx_users")
    )


def approx_top_client_ips(spark: SparkSession, base_dir: str, k: int = 2000) -> DataFrame:
    """Heavy client addresses from Misra-Gries counters, no exact per-address count.

    With ``k`` counters every estimate is below the true count by at most
    ``n / (k + 1)``; addresses whose estimate reaches 0.75 % of all flows are
    reported, which includes every address at 1 % and none under 0.5 % while
    ``k >= 400``. The estimate is centred by adding half the error bound.
    """
    hh = heavy_hitters(_audit(spark, base_dir).flows, "client_ip", k)
    slack = F.col("n") / F.lit(k + 1)
    est = F.least(F.col("est") + slack / 2, F.col("n").cast("double"))
    return hh.filter(F.col("est") >= F.lit(0.0075) * F.col("n")).select(
        F.col("item").alias("client_ip"), est.cast("double").alias("est_flows"), (est / F.col("n")).alias("share")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, base_dir: str, alpha: float = 0.01) -> DataFrame:
    a = _audit(spark, base_dir)
    f = a.flows.select(local_date("event_time", a.s.zone).alias("day"), _lag_seconds().alias("lag"))
    return relative_quantiles(f, ["day"], "lag", {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}, alpha)


def quarantine_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per local arrival day and first failing check, with one example flow id."""
    a = _audit(spark, base_dir)
    return a.quarantine.groupBy(local_date("kafka_ts", a.s.zone).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("flow_id").alias("example_flow_id")
    )
