"""Named audit queries over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
(``flow_messages``, ``devices``, ``systems``, ``models``, ``model_versions``,
``geo``, ``state_keys``, one Parquet dataset each) and returns a DataFrame.
Nothing is collected; callers decide whether to write, count or show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentinel.operators import ranges, rules
from flowsentinel.operators.records import RECORD_COLUMNS, audit_documents
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.sources.tables import AuditTables


def _audit(spark: SparkSession, base_dir: str, **settings) -> Audit:
    return Audit.from_dir(spark, base_dir, AuditSettings(**settings))


# ---- decoding ----------------------------------------------------------------
def flow_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed HTTP flows, one per distinct valid queue message."""
    return _audit(spark, base_dir).flows


def flow_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot become flows, with the first reason they fail."""
    return _audit(spark, base_dir).quarantine


# ---- rules -------------------------------------------------------------------
def latest_rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).latest_rules


def allow_list_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).allow_entries


def login_endpoint_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).login_endpoints


def login_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).login_sets


def forbidden_hour_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).forbidden_windows


def failure_threshold_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).failure_threshold


def sensitive_operation_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).sensitive_rules


def remote_login_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).remote_severity


def rule_entry_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.rule_entry_problems(_audit(spark, base_dir).latest_rules)


def rule_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = AuditTables.from_dir(spark, base_dir)
    return rules.rule_version_history(t.models, t.model_versions)


def monitored_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).endpoints


# ---- routing -----------------------------------------------------------------
def monitored_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).monitored


def enrich_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).enriched


def login_server_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).login_traffic


def allowed_login_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).allowed_traffic


def failed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).failed


def successful_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).successful


def business_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).business


def ordinary_business_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).ordinary


def sensitive_rule_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).sensitive_matches


# ---- lookups -----------------------------------------------------------------
def geolocate_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _audit(spark, base_dir)
    return ranges.geolocate(a.flows, a.t.geo)


def subnet_membership(spark: SparkSession, base_dir: str, inclusive: bool = False) -> DataFrame:
    """Client addresses against the CIDR blocks written in the newest allow-list."""
    a = _audit(spark, base_dir)
    blocks = (
        rules.rule_elements(a.latest_rules, rules.ALLOW_LIST_MODEL)
        .select(F.col("ipRange").alias("block"))
        .filter(F.col("block").rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/([0-9]|[12][0-9]|3[0-2])$"))
        .distinct()
    )
    return ranges.subnet_membership(a.flows, blocks, inclusive)


def forbidden_window_matches(spark: SparkSession, base_dir: str, wrap_midnight: bool = False) -> DataFrame:
    return _audit(spark, base_dir, wrap_midnight=wrap_midnight).forbidden_window_matches()


# ---- detectors ---------------------------------------------------------------
def unlisted_ip_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).unlisted_records


def unlisted_ip_lexical(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir, ip_order="lexical").unlisted_records


def failed_login_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).failure_counts


def failed_login_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).failed_records


def sustained_failed_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).sustained_failures()


def off_hours_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).off_hours_records


def remote_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).remote_records


def normal_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).normal_login_records


def login_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).login_audit


def latest_user_per_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).latest_user_per_ip


def attribute_business_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).attributed


def sensitive_operation_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).sensitive_records


def business_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).business_trail


# ---- whole audit and its outputs ---------------------------------------------
def audit_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit record of a batch run over all stored messages with the newest rules."""
    return _audit(spark, base_dir).records.select(*RECORD_COLUMNS)


def alarm_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).alarms


def record_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).records.select(
        "flow_id", "subsystem_id", "device_id", "record_type", "rule_pos", "record_id"
    )


def records_per_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audit(spark, base_dir).records.groupBy("client_ip").agg(F.count(F.lit(1)).alias("record_count"))


def audit_document_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_documents(_audit(spark, base_dir).records)


def audit_result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_documents(_audit(spark, base_dir).records).drop("url")


def unlisted_ip_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses outside the allow-list that reached the login server, by device area."""
    r = _audit(spark, base_dir).unlisted_records
    return r.groupBy("client_ip", "area").agg(
        F.countDistinct("flow_id").alias("flows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )



def state_store_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key/value store after the run: final address bindings upserted, other keys unchanged."""
    a = _audit(spark, base_dir)
    bindings = a.latest_user_per_ip.select(
        F.concat(F.lit("ip_"), F.col("client_ip")).alias("key_name"),
        F.col("user_name").alias("key_value"),
        F.lit(-1).cast("bigint").alias("ttl_s"),
    )
    others = a.t.state_keys.filter(~F.col("key_name").startswith("ip_")).select("key_name", "key_value", "ttl_s")
    return bindings.unionByName(others)


def audit_rules_at_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit record, each message judged by the rule versions in force when it arrived."""
    return _audit(spark, base_dir, rules_at_arrival=True).records.select(*RECORD_COLUMNS)
