"""The HTTP traffic audit as one composed DataFrame plan.

``Audit`` wires the operators together: decode, keep monitored traffic,
enrich, split into the login and business branches, run the detectors and
shape audit records. Each step is a lazily built DataFrame, so a query that
needs only part of the audit plans only that part, and Catalyst prunes and
pushes down across the whole chain.

Login branch (subsystem 1 by default), per device row of each flow::

    not on the allow-list .......................... UNLISTED_IP
    allowed, login URL, failure status ............. LOGIN_FAILED / LOGIN_BURST
    allowed, login URL, any other status
        inside a forbidden local time window ....... OFF_HOURS (one per window)
        geolocated city differs from device area ... REMOTE_LOGIN
        neither .................................... NORMAL

Business branch (every other subsystem), user attributed by address::

    sensitive URL .................................. SENSITIVE_BURST or NORMAL
    any other URL .................................. NORMAL
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsentinel.functions.ipv4 import ipv4_to_long
from flowsentinel.functions.timecols import DEFAULT_ZONE, time_of_day
from flowsentinel.operators import ranges, routing, rules
from flowsentinel.operators.asof import DEFAULT_BUCKET_SECONDS, asof_latest
from flowsentinel.operators.counters import expiring_counter
from flowsentinel.operators.records import (
    ALARM_TYPES,
    LOGIN_BURST,
    LOGIN_FAILED,
    NORMAL,
    OFF_HOURS,
    REMOTE_LOGIN,
    SENSITIVE_BURST,
    UNLISTED_IP,
    alarm_messages,
    to_records,
)
from flowsentinel.session import cut_lineage
from flowsentinel.sources import messages
from flowsentinel.sources.messages import FLOW_COLUMNS
from flowsentinel.sources.tables import AuditTables


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of the audit; the defaults reproduce the shipped behaviour."""

    zone: str = DEFAULT_ZONE
    login_subsystem: int = 1
    ip_order: str = "numeric"
    wrap_midnight: bool = False
    remote_login_code: str = rules.REMOTE_LOGIN_CODE
    attribution_bucket_s: int = DEFAULT_BUCKET_SECONDS
    # Write steps that several branches read (rules, monitored flows, login rows, attributed
    # traffic) to the shared checkpoint folder once, instead of computing them for each.
    reuse_steps: bool = True
    # Addresses and ports of services match as two sets and subsystems by port alone
    # ("sets"), or both as pairs ("endpoint").
    match: str = "sets"
    # URL parameter that names the user of a login; None takes what follows the last "=".
    user_param: str | None = None
    # Judge each message by the rule versions in force at its arrival
    # (kafka_ts) instead of the newest versions; sensitive-operation counters
    # are then kept per rule name, since positions change between versions.
    rules_at_arrival: bool = False
    # Sensitive operations count per rule and user ("rule"), or per user over all rules
    # with one more counter for all unknown users ("user"; batch audits only).
    counter_scope: str = "rule"
    # Record types that raise alarms, in the batch feed and on the stream.
    alarm_types: tuple[str, ...] = tuple(ALARM_TYPES)


_FINDING = "struct<record_type:string,rule_pos:int,level:int,abnormal:int,area:string,user_name:string>"


def _finding(record_type, rule_pos, level, abnormal, area, user_name):
    """One finding of a row: the fields that differ between its audit records."""

    def c(v, kind):
        return (v if hasattr(v, "cast") else F.lit(v)).cast(kind)

    return F.struct(
        c(record_type, "string").alias("record_type"),
        c(rule_pos, "int").alias("rule_pos"),
        c(level, "int").alias("level"),
        c(abnormal, "int").alias("abnormal"),
        c(area, "string").alias("area"),
        c(user_name, "string").alias("user_name"),
    )


def _when_one(cond, finding):
    return F.when(cond, F.array(finding)).otherwise(F.array().cast(f"array<{_FINDING}>"))


def _findings_to_records(rows: DataFrame, findings) -> DataFrame:
    base = ["flow_id", "subsystem_id", "device_id", "event_time", "client_ip", "request"]
    # Built as a column, the findings are compiled code; inside explode they would be interpreted. For a
    # plain explode Spark would also build them once more first, to drop rows without any.
    found = rows.select(*base, findings.alias("_findings"))
    exploded = found.select(*base, F.explode_outer("_findings").alias("_f")).filter(F.col("_f").isNotNull())
    return to_records(
        exploded,
        F.col("_f.record_type"),
        F.col("_f.level"),
        F.col("_f.abnormal"),
        rule_pos=F.col("_f.rule_pos"),
        user_name=F.col("_f.user_name"),
        area=F.col("_f.area"),
    )


class Audit:
    """Lazily built DataFrames of every audit step over one set of input tables."""

    def __init__(
        self,
        tables: AuditTables,
        settings: AuditSettings | None = None,
        flows: DataFrame | None = None,
        login_bindings: DataFrame | None = None,
        rule_row: DataFrame | None = None,
        open_windows: dict[str, DataFrame | None] | None = None,
        steps: dict[str, DataFrame] | None = None,
    ):
        """``flows`` replaces decoding of ``tables.flow_messages`` (already decoded flows);
        ``login_bindings`` replaces the bindings drawn from this audit's own
        successful logins (``client_ip, user_name, event_time, flow_id``), as a
        stream supplies every login seen so far. ``rule_row`` is a rule row
        already built from the same tables (see :attr:`rule_row`). ``open_windows``
        has the counter windows that earlier flows left open, for ``failures`` and
        for ``sensitive`` operations. ``steps`` gives the rows of further steps that
        are at hand already, by the step's name; later steps build on them.
        """
        self.t = tables
        self.s = settings or AuditSettings()
        self._written: set[str] = set()
        if flows is not None:
            self.__dict__["flows"] = flows
            self._written.add("monitored")  # decoding is what takes long
        if rule_row is not None:
            self.__dict__["rule_row"] = rule_row
            self._written.add("rule_row")
        self.__dict__.update(steps or {})
        self._written.update(steps or {})
        self._login_bindings = login_bindings
        self._open_windows = open_windows or {}

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, settings: AuditSettings | None = None) -> "Audit":
        """The audit of the tables in ``base_dir`` as they are now."""
        return cls(AuditTables.from_dir(spark, base_dir), settings)

    def once(self, step: str) -> DataFrame:
        """The step of that name, written once for all its readers.

        Nothing stays cached: another audit of the same tables reads them as they are then.
        """
        if self.s.reuse_steps and step not in self._written:
            self._written.add(step)
            df = getattr(self, step)
            self.__dict__[step] = cut_lineage(df.sparkSession, df)
        return getattr(self, step)

    # ---- decode -------------------------------------------------------
    @cached_property
    def flows(self) -> DataFrame:
        return messages.valid_flows(self.t.flow_messages)

    @cached_property
    def quarantine(self) -> DataFrame:
        return messages.quarantined_messages(self.t.flow_messages)

    # ---- rules --------------------------------------------------------
    @cached_property
    def latest_rules(self) -> DataFrame:
        return rules.latest_rule_versions(self.t.models, self.t.model_versions)

    @cached_property
    def allow_entries(self) -> DataFrame:
        return rules.allow_list_entries(self.latest_rules)

    @cached_property
    def login_endpoints(self) -> DataFrame:
        return rules.login_endpoint_rules(self.latest_rules)

    @cached_property
    def login_sets(self) -> DataFrame:
        return rules.login_rule_sets(self.login_endpoints)

    @cached_property
    def forbidden_windows(self) -> DataFrame:
        return rules.forbidden_hour_rules(self.latest_rules)

    @cached_property
    def failure_threshold(self) -> DataFrame:
        return rules.failure_threshold_rule(self.latest_rules)

    @cached_property
    def sensitive_rules(self) -> DataFrame:
        return rules.sensitive_operation_rules(self.latest_rules)

    @cached_property
    def remote_severity(self) -> DataFrame:
        return rules.remote_login_severity(self.t.models, self.s.remote_login_code)

    # ---- all rules as one row -------------------------------------------
    @cached_property
    def rule_row(self) -> DataFrame:
        """Every rule input of the routing and detectors as one row of arrays and scalars.

        Each part is bounded by one rule document or the fixed service table,
        so the row is small at any data volume. Attached to flows, it turns every
        rule test into an expression on the row.
        """

        # The service, model and version tables are stacked and folded by one
        # aggregation (one exchange): the newest rule text and the severity of
        # each model, and the monitored endpoints. The rule texts are then
        # decoded by the same expressions that build the per-model rule tables.
        sys_t = self.t.systems.select(F.lit("sys").alias("_t"), "server_ip", "server_port")
        model_t = self.t.models.select(F.lit("model").alias("_t"), "model_id", "model_code", "level")
        version_t = self.t.model_versions.select(
            F.lit("version").alias("_t"), "model_id", "version_id", "rule_json", "created_at"
        )
        stacked = sys_t.unionByName(model_t, allowMissingColumns=True).unionByName(version_t, allowMissingColumns=True)
        group = []
        if self.s.rules_at_arrival:
            # One row per interval between version save times: every point where
            # the versions in force can change, plus the time before the first.
            saved = self.t.model_versions.select(F.col("created_at").alias("valid_from")).filter(
                F.col("valid_from").isNotNull()
            )
            points = saved.unionByName(
                saved.sparkSession.range(1).select(F.lit(None).cast("timestamp").alias("valid_from"))
            ).distinct()
            in_force = (F.col("_t") != "version") | (
                F.col("valid_from").isNotNull() & (F.col("created_at") <= F.col("valid_from"))
            )
            # Versions and save times are both fixed rule configuration, not data.
            stacked = stacked.join(F.broadcast(points), in_force, "inner")
            group = ["valid_from"]
        is_model = F.col("_t") == "model"
        is_version = F.col("_t") == "version"

        def newest(m: int):
            return F.max_by(
                F.when(is_version & (F.col("model_id") == m), F.col("rule_json")),
                F.when(is_version & (F.col("model_id") == m), F.col("version_id")),
            ).alias(f"_json{m}")

        def known(m: int):
            return F.max(F.when(is_model & (F.col("model_id") == m), F.lit(True))).alias(f"_known{m}")

        def level(m: int):
            return F.max(F.when(is_model & (F.col("model_id") == m), F.col("level"))).alias(f"_level{m}")

        models = [
            rules.ALLOW_LIST_MODEL,
            rules.FORBIDDEN_HOURS_MODEL,
            rules.LOGIN_ENDPOINT_MODEL,
            rules.SENSITIVE_OPERATION_MODEL,
            rules.FAILURE_THRESHOLD_MODEL,
        ]
        folded = stacked.groupBy(*group).agg(
            F.collect_set(F.when(F.col("_t") == "sys", F.col("server_ip"))).alias("sys_ips"),
            F.collect_set(F.when(F.col("_t") == "sys", F.col("server_port"))).alias("sys_ports"),
            *[newest(m) for m in models],
            *[known(m) for m in models],
            *[level(m) for m in models],
            F.max(F.when(is_model & (F.col("model_code") == self.s.remote_login_code), F.col("level"))).alias(
                "remote_level"
            ),
        )

        def text(m: int):
            # A version counts only when its model is a known model.
            return F.when(F.col(f"_known{m}"), F.col(f"_json{m}"))

        login = rules.login_array(text(rules.LOGIN_ENDPOINT_MODEL), F.col(f"_level{rules.LOGIN_ENDPOINT_MODEL}"))

        def login_set(field: str):
            return F.array_distinct(F.filter(F.transform(login, lambda e: e[field]), lambda v: v.isNotNull()))

        threshold = rules.threshold_of(text(rules.FAILURE_THRESHOLD_MODEL))
        row = folded.select(
            *group,
            "sys_ips",
            "sys_ports",
            login_set("url").alias("login_urls"),
            login_set("error").alias("error_codes"),
            login_set("ip").alias("login_ips"),
            login_set("port").alias("login_ports"),
            rules.allow_array(text(rules.ALLOW_LIST_MODEL)).alias("allow"),
            rules.window_array(text(rules.FORBIDDEN_HOURS_MODEL), F.col(f"_level{rules.FORBIDDEN_HOURS_MODEL}")).alias(
                "windows"
            ),
            rules.sensitive_array(
                text(rules.SENSITIVE_OPERATION_MODEL), F.col(f"_level{rules.SENSITIVE_OPERATION_MODEL}")
            ).alias("sensitive"),
            threshold["window_s"].alias("fail_window_s"),
            threshold["threshold"].alias("fail_threshold"),
            F.col(f"_level{rules.LOGIN_ENDPOINT_MODEL}").alias("fail_level"),
            F.col(f"_level{rules.FAILURE_THRESHOLD_MODEL}").alias("burst_level"),
            F.col(f"_level{rules.ALLOW_LIST_MODEL}").alias("allow_level"),
            "remote_level",
        )
        if self.s.rules_at_arrival:
            following = Window.orderBy(F.col("valid_from").asc_nulls_first()).rowsBetween(1, 1)
            # A handful of rows, one per rule save time: the ordering window is tiny.
            row = row.withColumn("valid_to", F.first("valid_from").over(following))
        return row

    def with_rules(self, df: DataFrame) -> DataFrame:
        """``df`` with the rule row's columns attached, as constants.

        With rules at arrival, each row gets the row of the interval holding its ``kafka_ts`` (one broadcast join).
        """
        if self.s.rules_at_arrival:
            r = F.broadcast(self.once("rule_row"))
            ts = df["kafka_ts"]
            hit = (r["valid_from"].isNull() | (ts >= r["valid_from"])) & (r["valid_to"].isNull() | (ts < r["valid_to"]))
            return df.join(r, hit, "inner").drop("valid_from", "valid_to")
        return df.select("*", *(value.alias(name) for name, value in self.rules.items()))

    @cached_property
    def rules(self) -> dict[str, Column]:
        """The rule row's columns as constants; a join would copy whole rule lists to every flow."""
        row = self.once("rule_row")
        values = F.from_json(F.lit(row.select(F.to_json(F.struct("*"))).first()[0]), row.schema)
        return {name: values[name] for name in row.columns}

    def _allowed(self):
        """Whether an allow-list entry names the address or a range that holds it."""
        ip, order = F.col("client_ip"), self.s.ip_order
        if order not in ("numeric", "lexical"):
            raise ValueError(f"ip_order must be 'numeric' or 'lexical', not {order!r}")
        value, first, last = (ipv4_to_long(ip), "lo", "hi") if order == "numeric" else (ip, "range_start", "range_end")

        def listed(v):
            return F.exists(
                "allow",
                lambda e: F.coalesce((e["ip"] == ip) | (e["range_valid"] & v.between(e[first], e[last])), F.lit(False)),
            )

        # As a lambda variable the address is parsed once, not once per entry.
        return F.exists(F.array(value), listed)

    # ---- routing ------------------------------------------------------
    @cached_property
    def endpoints(self) -> DataFrame:
        return routing.monitored_endpoints(self.t.systems)

    @cached_property
    def monitored(self) -> DataFrame:
        if self.s.match == "endpoint":
            services = self.t.systems.select("server_ip", "server_port").distinct()
            pairs = self.flows.join(F.broadcast(services), ["server_ip", "server_port"], "left_semi")
            return pairs.select(*FLOW_COLUMNS)
        f = self.with_rules(self.flows)
        keep = F.array_contains("sys_ports", F.col("server_port")) & F.array_contains("sys_ips", F.col("server_ip"))
        return f.filter(F.coalesce(keep, F.lit(False))).select(*FLOW_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        key = ("server_ip", "server_port") if self.s.match == "endpoint" else ("server_port",)
        return routing.enrich_flows(self.monitored, self.t.systems, self.t.devices, key)

    @cached_property
    def login_rows(self) -> DataFrame:
        """Login-server traffic per device row, with its rule decisions as flag columns."""
        m = self.with_rules(self.monitored)
        to_login = (
            F.col("status_code").isNotNull()
            & F.array_contains("login_ports", F.col("server_port"))
            & F.array_contains("login_ips", F.col("server_ip"))
        )
        flagged = m.filter(F.coalesce(to_login, F.lit(False))).select(
            *FLOW_COLUMNS,
            F.lit(self.s.login_subsystem).cast("int").alias("subsystem_id"),
            self._allowed().alias("_allowed"),
            F.coalesce(F.array_contains("login_urls", F.col("request")), F.lit(False)).alias("_login_url"),
            F.coalesce(F.array_contains("error_codes", F.col("status_code")), F.lit(False)).alias("_fail_code"),
        )
        user = routing.url_parameter("full_url", self.s.user_param) if self.s.user_param else routing.user_from_url()
        rows = routing.attach_devices(flagged, self.t.devices).withColumn("user_name", user)
        return rows

    @cached_property
    def login_traffic(self) -> DataFrame:
        return self.login_rows.select(*routing.ENRICHED_COLUMNS)

    @cached_property
    def allowed_traffic(self) -> DataFrame:
        return self.login_rows.filter(F.col("_allowed")).select(*routing.ENRICHED_COLUMNS)

    @cached_property
    def unlisted_traffic(self) -> DataFrame:
        return self.login_rows.filter(~F.col("_allowed")).select(*routing.ENRICHED_COLUMNS)

    @cached_property
    def failed(self) -> DataFrame:
        picked = F.col("_allowed") & F.col("_login_url") & F.col("_fail_code")
        return self.login_rows.filter(picked).select(*routing.LOGIN_COLUMNS)

    @cached_property
    def successful(self) -> DataFrame:
        picked = F.col("_allowed") & F.col("_login_url") & ~F.col("_fail_code")
        return self.login_rows.filter(picked).select(*routing.LOGIN_COLUMNS)

    @cached_property
    def business(self) -> DataFrame:
        return routing.business_traffic(self.enriched, self.s.login_subsystem)

    def _sensitive_hits(self, df: DataFrame) -> DataFrame:
        """``df`` with ``_hits``, the sensitive rules whose URL equals the row's request."""
        r = self.with_rules(df)
        hits = F.filter("sensitive", lambda e: F.coalesce(e["url"] == F.col("request"), F.lit(False)))
        # Most requests are in no rule, and a look at the URLs alone is quick.
        hits = F.when(F.array_contains("sensitive.url", F.col("request")), hits).otherwise(F.slice("sensitive", 1, 0))
        return r.select(*df.columns, hits.alias("_hits"))

    @cached_property
    def ordinary(self) -> DataFrame:
        b = self._sensitive_hits(self.business)
        return b.filter(F.col("request").isNotNull() & (F.size("_hits") == 0)).select(*self.business.columns)

    @cached_property
    def sensitive_matches(self) -> DataFrame:
        b = self._sensitive_hits(self.business)
        return b.select(*self.business.columns, F.explode("_hits").alias("_h")).select(
            *self.business.columns,
            F.col("_h.rule_pos").alias("rule_pos"),
            F.col("_h.window_s").alias("window_s"),
            F.col("_h.threshold").alias("threshold"),
        )

    # ---- login detectors ----------------------------------------------
    @cached_property
    def failure_counts(self) -> DataFrame:
        """The repeated-failure counter, one row per failed flow."""
        return self.failure_counted.select(
            "flow_id", "counter_key", "event_time", "window_start", "fail_count", "burst"
        )

    @cached_property
    def failure_counted(self) -> DataFrame:
        """The repeated-failure counter with the window length each failure was counted with."""
        once = self.failed.select("flow_id", "event_time", "client_ip", "user_name", "kafka_ts").dropDuplicates(
            ["flow_id"]
        )
        keyed = self.with_rules(once).select(
            "flow_id",
            F.coalesce("user_name", "client_ip").alias("counter_key"),
            "event_time",
            F.col("fail_window_s").alias("window_s"),
            F.col("fail_window_s").alias("_w"),
            F.col("fail_threshold").alias("threshold"),
        )
        counted = expiring_counter(
            keyed, ["counter_key"], "_w", "threshold", reset=True, open_windows=self._open_windows.get("failures")
        )
        return (
            counted.select(
                "flow_id",
                "counter_key",
                "event_time",
                "window_start",
                F.col("count").alias("fail_count"),
                "burst",
                "window_s",
            )
        )

    def sustained_failures(self, window_s: int = 300, threshold: int = 5) -> DataFrame:
        """The older fixed rule: every failure from the ``threshold``-th on inside the first window."""
        once = self.failed.select("flow_id", "event_time", "client_ip", "user_name").dropDuplicates(["flow_id"])
        keyed = once.select(
            "flow_id",
            F.coalesce("user_name", "client_ip").alias("counter_key"),
            "event_time",
            F.lit(window_s).cast("bigint").alias("window_s"),
            F.lit(threshold).alias("threshold"),
        )
        counted = expiring_counter(keyed, ["counter_key"], "window_s", "threshold", reset=False)
        return counted.select(
            "flow_id",
            "counter_key",
            "event_time",
            "window_start",
            F.col("count").alias("fail_count"),
            F.col("burst").alias("sustained"),
        )

    @cached_property
    def successful_located(self) -> DataFrame:
        """Successful login rows with the geolocated city of their address."""
        located = ranges.geolocate(self.successful, self.t.geo).select("client_ip", "geo_city")
        return self.successful.join(located, "client_ip", "left")

    def _in_window(self, w, tod):
        inside = (w["start_time"] < tod) & (tod < w["end_time"])
        if self.s.wrap_midnight:
            wraps = w["start_time"] > w["end_time"]
            inside = inside | (wraps & ((tod > w["start_time"]) | (tod < w["end_time"])))
        return F.coalesce(inside, F.lit(False))

    def forbidden_window_matches(self) -> DataFrame:
        rows = self.successful.select("flow_id", "event_time", "kafka_ts").dropDuplicates(["flow_id"])
        rows = self.with_rules(rows.withColumn("tod", time_of_day("event_time", self.s.zone)))
        hits = F.filter("windows", lambda w: self._in_window(w, F.col("tod")))
        return rows.select("flow_id", "tod", F.explode(hits).alias("_w")).select(
            "flow_id", "tod", F.col("_w.window_pos").alias("window_pos")
        )

    def _login_pass(self, part: str) -> DataFrame:
        """Login-branch records of ``part`` ('all', 'unlisted', 'failed' or 'successful') in one pass.

        Each row gets the array of its findings (unlisted address; failure or
        burst; one per matching forbidden window; remote; otherwise normal) and
        one ``explode`` turns findings into records. Only the lookups a part
        needs are joined: counters for failures, geolocation for successes.
        """
        success = F.col("_allowed") & F.col("_login_url") & ~F.col("_fail_code")
        failure = F.col("_allowed") & F.col("_login_url") & F.col("_fail_code")
        rows = self.login_rows if part == "unlisted" else self.once("login_rows")
        if part == "unlisted":
            rows = rows.filter(~F.col("_allowed"))
        elif part == "failed":
            rows = rows.filter(failure)
        elif part == "successful":
            rows = rows.filter(success)
        if part in ("all", "failed"):
            rows = rows.join(self.failure_counts.select("flow_id", F.col("burst").alias("_burst")), "flow_id", "left")
        else:
            rows = rows.withColumn("_burst", F.lit(None).cast("boolean"))
        if part in ("all", "successful"):
            located = ranges.geolocate(self.successful, self.t.geo).select("client_ip", "geo_city")
            rows = rows.join(located, "client_ip", "left")
        else:
            rows = rows.withColumn("geo_city", F.lit(None).cast("string"))
        # As columns of their own, the time of day and the windows that hold it are found once a row.
        rows = self.with_rules(rows).withColumn("_tod", F.when(success, time_of_day("event_time", self.s.zone)))
        inside = F.filter("windows", lambda w: self._in_window(w, F.col("_tod")))
        rows = rows.withColumn(
            "_matched",
            F.when(success, inside).otherwise(
                F.array().cast("array<struct<window_pos:int,start_time:string,end_time:string,level:int>>")
            ),
        )
        matched = F.col("_matched")
        burst = F.coalesce(F.col("_burst"), F.lit(False))
        remote = success & F.col("geo_city").isNotNull() & ~F.col("geo_city").eqNullSafe(F.col("area"))
        user, area = F.col("user_name"), F.col("area")
        findings = F.concat(
            _when_one(~F.col("_allowed"), _finding(UNLISTED_IP, None, F.col("allow_level"), 1, area, None)),
            _when_one(
                failure,
                _finding(
                    F.when(burst, F.lit(LOGIN_BURST)).otherwise(F.lit(LOGIN_FAILED)),
                    None,
                    F.when(burst, F.col("burst_level")).otherwise(F.col("fail_level")),
                    1,
                    area,
                    user,
                ),
            ),
            F.transform(matched, lambda w: _finding(OFF_HOURS, w["window_pos"], w["level"], 1, F.col("geo_city"), user)),
            _when_one(remote, _finding(REMOTE_LOGIN, None, F.col("remote_level"), 1, area, user)),
            _when_one(success & (F.size(matched) == 0) & ~remote, _finding(NORMAL, None, 0, 0, area, user)),
        )
        return _findings_to_records(rows, findings)

    @cached_property
    def login_audit(self) -> DataFrame:
        """Every login-branch record."""
        return self._login_pass("all")

    @cached_property
    def unlisted_records(self) -> DataFrame:
        return self._login_pass("unlisted")

    @cached_property
    def failed_records(self) -> DataFrame:
        return self._login_pass("failed")

    @cached_property
    def _successful_records(self) -> DataFrame:
        return self._login_pass("successful")

    @cached_property
    def off_hours_records(self) -> DataFrame:
        return self._successful_records.filter(F.col("record_type") == OFF_HOURS)

    @cached_property
    def remote_records(self) -> DataFrame:
        return self._successful_records.filter(F.col("record_type") == REMOTE_LOGIN)

    @cached_property
    def normal_login_records(self) -> DataFrame:
        return self._successful_records.filter(F.col("record_type") == NORMAL)

    # ---- user attribution ---------------------------------------------
    @cached_property
    def bindings(self) -> DataFrame:
        """Address-to-user bindings: stored ones, then successful logins with a user name.

        ``v_rank`` orders bindings at one instant: stored first, then logins by flow id.
        """
        stored = self.t.state_keys.filter(F.col("key_name").startswith("ip_")).select(
            F.expr("substr(key_name, 4)").alias("client_ip"),
            F.col("key_value").alias("user_name"),
            F.col("dumped_at").alias("v_time"),
            F.struct(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("flow_id")).alias("v_rank"),
            F.lit(None).cast("string").alias("flow_id"),
        )
        logins = (
            self.login_bindings_seen()
            .select(
                "client_ip",
                "user_name",
                F.col("event_time").alias("v_time"),
                F.struct(F.lit(1).alias("kind"), F.col("flow_id")).alias("v_rank"),
                "flow_id",
            )
        )
        return stored.unionByName(logins)

    def login_bindings_seen(self) -> DataFrame:
        """Successful logins with a user name, one row per flow: ``client_ip, user_name, event_time, flow_id``."""
        if self._login_bindings is not None:
            return self._login_bindings
        return (
            self.successful.filter(F.col("user_name").isNotNull())
            .select("flow_id", "client_ip", "user_name", "event_time")
            .dropDuplicates(["flow_id"])
        )

    @cached_property
    def latest_user_per_ip(self) -> DataFrame:
        b = self.bindings.groupBy("client_ip").agg(
            F.max(F.struct("v_time", "v_rank", "user_name", "flow_id")).alias("m")
        )
        return b.select(
            "client_ip",
            F.col("m.user_name").alias("user_name"),
            F.col("m.v_time").alias("bound_at"),
            F.col("m.flow_id").alias("flow_id"),
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """Business rows with the user bound to their address at their time."""
        if "business" not in self._written:
            self.once("monitored")  # read for logins and for business traffic
        return (
            asof_latest(
                self.business,
                self.bindings,
                key="client_ip",
                value="user_name",
                out="user_name",
                bucket_s=self.s.attribution_bucket_s,
            )
        )

    # ---- business detectors -------------------------------------------
    @cached_property
    def _attributed_hits(self) -> DataFrame:
        return self._sensitive_hits(self.attributed)

    @cached_property
    def sensitive_operations(self) -> DataFrame:
        """Attributed flows per sensitive rule they match, with the counter each belongs to."""
        rule_key = F.col("_h.name") if self.s.rules_at_arrival else F.col("_h.rule_pos").cast("string")
        return self._attributed_hits.select(
            "flow_id", "event_time", "client_ip", "user_name", F.explode("_hits").alias("_h")
        ).select(
            "flow_id",
            F.col("_h.rule_pos").alias("rule_pos"),
            rule_key.alias("_rule_key"),
            "event_time",
            F.col("user_name").isNull().alias("_by_ip"),
            F.coalesce("user_name", "client_ip").alias("counter_key"),
            F.col("_h.window_s").alias("window_s"),
            F.col("_h.window_s").alias("_w"),
            F.col("_h.threshold").alias("threshold"),
        )

    @cached_property
    def sensitive_counts(self) -> DataFrame:
        """Counter per rule and user (or address when the user is unknown), one row per flow and rule."""
        counted = expiring_counter(
            self.sensitive_operations.dropDuplicates(["flow_id", "rule_pos"]),
            ["_rule_key", "_by_ip", "counter_key"],
            "_w",
            "threshold",
            reset=True,
            open_windows=self._open_windows.get("sensitive"),
        )
        return (
            counted.select(
                "flow_id", "rule_pos", "_rule_key", "_by_ip", "counter_key", "event_time", "window_start", "count",
                "burst", "window_s",
            )
        )

    def shared_sensitive_counts(self) -> DataFrame:
        """One counter per user over all rules (and one for all unknown users), one row per flow and rule.

        The operation that opens a window sets its length; each is held against its own rule's threshold.
        """
        operations = (
            self._attributed_hits.select("flow_id", "event_time", "user_name", F.explode("_hits").alias("_h"))
            .select(
                "flow_id",
                "event_time",
                "user_name",
                F.col("user_name").isNull().alias("_unknown"),
                F.coalesce("user_name", F.lit("")).alias("_user"),
                F.col("_h.rule_pos").alias("rule_pos"),
                F.col("_h.window_s").alias("_w"),
                F.col("_h.threshold").alias("threshold"),
            )
            .dropDuplicates(["flow_id", "rule_pos"])
        )
        return expiring_counter(
            operations, ["_unknown", "_user"], "_w", "threshold", tie_cols=("flow_id", "rule_pos"), opener_sets_window=True
        ).drop("_unknown", "_user")

    def business_sensitivity(self) -> DataFrame:
        """Each business flow once: ``flow_id, client_ip, event_time`` and whether a sensitive rule names its request."""
        flows = self._sensitive_hits(self.business)
        return flows.select("flow_id", "client_ip", "event_time", (F.size("_hits") > 0).alias("sensitive")).distinct()

    @cached_property
    def sensitive_records(self) -> DataFrame:
        self.once("attributed")  # read for the counter and for the records
        rows = self._attributed_hits.select(*self.attributed.columns, F.explode("_hits").alias("_h")).withColumn(
            "rule_pos", F.col("_h.rule_pos")
        )
        if self.s.counter_scope not in ("rule", "user"):
            raise ValueError(f"counter_scope must be 'rule' or 'user', not {self.s.counter_scope!r}")
        counts = self.sensitive_counts if self.s.counter_scope == "rule" else self.shared_sensitive_counts()
        rows = rows.join(counts.select("flow_id", "rule_pos", "burst"), ["flow_id", "rule_pos"], "left")
        burst = F.coalesce(F.col("burst"), F.lit(False))
        return to_records(
            rows,
            F.when(burst, F.lit(SENSITIVE_BURST)).otherwise(F.lit(NORMAL)),
            F.when(burst, F.col("_h.level")).otherwise(F.lit(0)),
            F.when(burst, F.lit(1)).otherwise(F.lit(0)),
            rule_pos=F.col("rule_pos"),
        )

    @cached_property
    def business_trail(self) -> DataFrame:
        rows = self._attributed_hits.filter(F.col("request").isNotNull() & (F.size("_hits") == 0))
        return to_records(rows, NORMAL, 0, 0)

    @cached_property
    def business_records(self) -> DataFrame:
        """Every business-branch record."""
        return self.sensitive_records.unionByName(self.business_trail)

    # ---- outputs ------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Every audit record of the run."""
        for step in ("monitored", "login_rows", "attributed"):
            self.once(step)
        return self.login_audit.unionByName(self.business_records)

    @cached_property
    def alarms(self) -> DataFrame:
        return alarm_messages(self.records, self.s.alarm_types)
