"""Versioned audit rules, decoded into small typed tables.

A rule model has a severity (``models.level``) and a history of versions
(``model_versions``) whose ``rule_json`` is a JSON array of objects with text
values. The newest version (highest ``version_id``) is in force for batch
runs. Every decoded table is bounded by one JSON document, which is what makes
broadcasting them safe at any data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flowsentinel.functions.ipv4 import ipv4_to_long
from flowsentinel.functions.timecols import TIME_OF_DAY

# Model ids and codes of the shipped rule set.
ALLOW_LIST_MODEL = 1
FORBIDDEN_HOURS_MODEL = 3
LOGIN_ENDPOINT_MODEL = 4
SENSITIVE_OPERATION_MODEL = 5
FAILURE_THRESHOLD_MODEL = 6
REMOTE_LOGIN_CODE = "zhyddl"

_S = T.StringType()

# Fields of one rule element, per model; every value is read as text.
RULE_FIELDS = {
    ALLOW_LIST_MODEL: ["ip", "ipRange"],
    FORBIDDEN_HOURS_MODEL: ["starttime", "endtime"],
    LOGIN_ENDPOINT_MODEL: ["ip", "port", "url", "error"],
    SENSITIVE_OPERATION_MODEL: ["name", "url", "time", "amount"],
    FAILURE_THRESHOLD_MODEL: ["time", "error"],
}

INTEGER_TEXT = r"^-?[0-9]+$"


def latest_rule_versions(models: DataFrame, model_versions: DataFrame) -> DataFrame:
    """One row per model with its newest version, or null version fields when it has none."""
    newest = (
        model_versions.join(models.select("model_id"), "model_id", "left_semi")
        .groupBy("model_id")
        .agg(F.max(F.struct("version_id", "rule_json", "created_at")).alias("v"))
        .select("model_id", "v.version_id", "v.rule_json", "v.created_at")
    )
    return models.select("model_id", "model_code", "level").join(newest, "model_id", "left").select(
        "model_id", "model_code", "level", "version_id", "rule_json", "created_at"
    )


def rule_elements(latest: DataFrame, model_id: int, fields: list[str] | None = None) -> DataFrame:
    """The elements of the newest rule of ``model_id``: ``entry_pos``, ``level`` and one text column per field.

    Null, unparsable and non-array JSON give no rows.
    """
    fields = fields or RULE_FIELDS[model_id]
    schema = T.ArrayType(T.StructType([T.StructField(f, _S) for f in fields]))
    text = F.col("rule_json")
    arr = F.when(F.ltrim(text).startswith("["), F.from_json(text, schema))
    return (
        latest.filter(F.col("model_id") == model_id)
        .select("model_id", "version_id", "level", F.posexplode(arr).alias("entry_pos", "e"))
        .select(
            "model_id",
            "version_id",
            "level",
            F.col("entry_pos").cast("int").alias("entry_pos"),
            *[F.col("e")[f].alias(f) for f in fields],
        )
    )


def _absent(c: Column) -> Column:
    return c.isNull() | (c == "") | (c == "null")


def _to_int(c: Column, kind: str = "int") -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(kind))


# ---- decoders: one rule text in, an array of typed entries out ------------
ALLOW_ENTRY = (
    "struct<entry_pos:int,ip:string,range_start:string,range_end:string,range_valid:boolean,"
    "raw_range:string,lo:bigint,hi:bigint>"
)
LOGIN_ENTRY = "struct<entry_pos:int,ip:string,port:int,url:string,error:int,level:int>"
WINDOW_ENTRY = "struct<window_pos:int,start_time:string,end_time:string,level:int>"
SENSITIVE_ENTRY = "struct<rule_pos:int,name:string,url:string,window_s:bigint,threshold:int,level:int>"


def rule_array(text: Column, model_id: int) -> Column:
    """The rule text as an array of structs of text fields; null unless it is a JSON array."""
    schema = T.ArrayType(T.StructType([T.StructField(f, _S) for f in RULE_FIELDS[model_id]]))
    return F.when(F.ltrim(text).startswith("["), F.from_json(text, schema))


def _or_empty(arr: Column, entry: str) -> Column:
    return F.coalesce(arr, F.array().cast(f"array<{entry}>"))


def allow_array(text: Column) -> Column:
    """Allow-list entries: exact ``ip`` and an inclusive IPv4 range split at the first ``-``."""

    def entry(e, i):
        rng = e["ipRange"]
        has_dash = F.instr(rng, "-") > 0
        start = F.when(has_dash, F.substring_index(rng, "-", 1))
        end = F.when(has_dash, F.substr(rng, F.instr(rng, "-") + 1))
        valid = F.coalesce(
            ~_absent(rng) & ipv4_to_long(start).isNotNull() & ipv4_to_long(end).isNotNull(), F.lit(False)
        )
        return F.struct(
            i.cast("int").alias("entry_pos"),
            F.when(~_absent(e["ip"]), e["ip"]).alias("ip"),
            F.when(valid, start).alias("range_start"),
            F.when(valid, end).alias("range_end"),
            valid.alias("range_valid"),
            rng.alias("raw_range"),
            F.when(valid, ipv4_to_long(start)).alias("lo"),
            F.when(valid, ipv4_to_long(end)).alias("hi"),
        )

    return _or_empty(F.transform(rule_array(text, ALLOW_LIST_MODEL), entry), ALLOW_ENTRY)


def login_array(text: Column, level: Column) -> Column:
    """Login endpoints: server address, port, login URL and failure status code."""

    def entry(e, i):
        return F.struct(
            i.cast("int").alias("entry_pos"),
            e["ip"].alias("ip"),
            _to_int(e["port"]).alias("port"),
            e["url"].alias("url"),
            _to_int(e["error"]).alias("error"),
            level.cast("int").alias("level"),
        )

    return _or_empty(F.transform(rule_array(text, LOGIN_ENDPOINT_MODEL), entry), LOGIN_ENTRY)


def window_array(text: Column, level: Column) -> Column:
    """Forbidden local time windows; elements without two ``HH:mm:ss`` times are left out."""

    def entry(e, i):
        return F.struct(
            i.cast("int").alias("window_pos"),
            e["starttime"].alias("start_time"),
            e["endtime"].alias("end_time"),
            level.cast("int").alias("level"),
        )

    def usable(w):
        return F.coalesce(w["start_time"].rlike(TIME_OF_DAY) & w["end_time"].rlike(TIME_OF_DAY), F.lit(False))

    windows = F.filter(F.transform(rule_array(text, FORBIDDEN_HOURS_MODEL), entry), usable)
    return _or_empty(windows, WINDOW_ENTRY)


def sensitive_array(text: Column, level: Column) -> Column:
    """Sensitive operations: URL, window seconds and threshold per element; every element applies."""

    def entry(e, i):
        return F.struct(
            i.cast("int").alias("rule_pos"),
            e["name"].alias("name"),
            e["url"].alias("url"),
            _to_int(e["time"], "bigint").alias("window_s"),
            _to_int(e["amount"]).alias("threshold"),
            level.cast("int").alias("level"),
        )

    return _or_empty(F.transform(rule_array(text, SENSITIVE_OPERATION_MODEL), entry), SENSITIVE_ENTRY)


def threshold_of(text: Column) -> Column:
    """Window seconds and failure count from the last element of the repeated-failure rule, or null."""
    last = F.try_element_at(rule_array(text, FAILURE_THRESHOLD_MODEL), F.lit(-1))
    return F.when(
        last.isNotNull(),
        F.struct(_to_int(last["time"], "bigint").alias("window_s"), _to_int(last["error"]).alias("threshold")),
    )


def _newest(latest: DataFrame, model_id: int) -> DataFrame:
    return latest.filter(F.col("model_id") == model_id)


def _decode_allow_list(latest: DataFrame) -> DataFrame:
    return _newest(latest, ALLOW_LIST_MODEL).select(
        "model_id", "version_id", F.explode(allow_array(F.col("rule_json"))).alias("e")
    ).select("model_id", "version_id", "e.*")


def allow_list_entries(latest: DataFrame) -> DataFrame:
    """Allow-list elements: exact ``ip`` and an inclusive IPv4 range split at the first ``-``."""
    return _decode_allow_list(latest).select("entry_pos", "ip", "range_start", "range_end", "range_valid")


def login_endpoint_rules(latest: DataFrame) -> DataFrame:
    return _newest(latest, LOGIN_ENDPOINT_MODEL).select(
        F.explode(login_array(F.col("rule_json"), F.col("level"))).alias("e")
    ).select("e.*")


def _sorted_set(c: str) -> Column:
    return F.sort_array(F.collect_set(F.col(c)))


def login_rule_sets(endpoints: DataFrame) -> DataFrame:
    """Four independent sets; the pairing of fields inside one rule element is not kept."""
    return endpoints.agg(
        _sorted_set("url").alias("login_urls"),
        _sorted_set("error").alias("error_codes"),
        _sorted_set("ip").alias("server_ips"),
        _sorted_set("port").alias("server_ports"),
    )


def forbidden_hour_rules(latest: DataFrame) -> DataFrame:
    return _newest(latest, FORBIDDEN_HOURS_MODEL).select(
        F.explode(window_array(F.col("rule_json"), F.col("level"))).alias("e")
    ).select("e.*")


def failure_threshold_rule(latest: DataFrame) -> DataFrame:
    """The last element of the repeated-failure rule: window length and failure count, with both severities."""
    fail_level = F.max(F.when(F.col("model_id") == LOGIN_ENDPOINT_MODEL, F.col("level")))
    row = latest.agg(
        F.max(F.when(F.col("model_id") == FAILURE_THRESHOLD_MODEL, threshold_of(F.col("rule_json")))).alias("t"),
        F.max(F.when(F.col("model_id") == FAILURE_THRESHOLD_MODEL, F.col("level"))).alias("burst_level"),
        fail_level.alias("fail_level"),
    )
    return row.filter(F.col("t").isNotNull()).select(
        F.col("t.window_s").alias("window_s"), F.col("t.threshold").alias("threshold"), "burst_level", "fail_level"
    )


def sensitive_operation_rules(latest: DataFrame) -> DataFrame:
    return _newest(latest, SENSITIVE_OPERATION_MODEL).select(
        F.explode(sensitive_array(F.col("rule_json"), F.col("level"))).alias("e")
    ).select("e.*")


def remote_login_severity(models: DataFrame, code: str = REMOTE_LOGIN_CODE) -> DataFrame:
    """Severity of the model found by its code; exactly one row, null when the code is unknown."""
    return models.filter(F.col("model_code") == code).agg(F.max("level").alias("level"))


def rule_entry_problems(latest: DataFrame) -> DataFrame:
    """Newest rules and elements that are missing, unreadable or malformed."""
    checked = [ALLOW_LIST_MODEL, FORBIDDEN_HOURS_MODEL, LOGIN_ENDPOINT_MODEL, SENSITIVE_OPERATION_MODEL,
               FAILURE_THRESHOLD_MODEL]
    rules = latest.filter(F.col("model_id").isin(checked))
    text = F.col("rule_json")
    is_array = F.coalesce(
        F.ltrim(text).startswith("[") & F.from_json(text, T.ArrayType(T.MapType(_S, _S))).isNotNull(),
        F.lit(False),
    )
    whole = rules.select(
        "model_id",
        "version_id",
        F.lit(None).cast("int").alias("entry_pos"),
        F.when(F.col("version_id").isNull(), F.lit("no_version")).when(~is_array, F.lit("bad_json")).alias("problem"),
    ).filter(F.col("problem").isNotNull())

    def problems(model_id: int, checks: list[tuple[str, Column]]) -> DataFrame:
        e = rule_elements(latest, model_id)
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
        return e.select(
            "model_id", "version_id", "entry_pos", F.explode(F.array_compact(arr)).alias("problem")
        )

    def bad_int(c: str) -> Column:
        return F.coalesce(_to_int(F.col(c), "bigint").isNull(), F.lit(True))

    allow = _decode_allow_list(latest).select(
        "model_id",
        "version_id",
        "entry_pos",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~_absent(F.col("raw_range")) & ~F.col("range_valid"), F.lit("bad_range")),
                    F.when(F.col("ip").isNull() & ~F.col("range_valid"), F.lit("empty_entry")),
                )
            )
        ).alias("problem"),
    )
    bad_time = ~F.coalesce(F.col("starttime").rlike(TIME_OF_DAY) & F.col("endtime").rlike(TIME_OF_DAY), F.lit(False))
    hours = problems(FORBIDDEN_HOURS_MODEL, [("bad_time", bad_time)])
    login = problems(LOGIN_ENDPOINT_MODEL, [("bad_number", bad_int("port") | bad_int("error"))])
    sensitive = problems(SENSITIVE_OPERATION_MODEL, [("bad_number", bad_int("time") | bad_int("amount"))])
    threshold = problems(FAILURE_THRESHOLD_MODEL, [("bad_number", bad_int("time") | bad_int("error"))])
    out = whole
    for part in (allow, hours, login, sensitive, threshold):
        out = out.unionByName(part)
    return out.select(
        F.col("model_id").cast("int"), F.col("version_id").cast("int"), F.col("entry_pos").cast("int"), "problem"
    )


def rule_version_history(models: DataFrame, model_versions: DataFrame) -> DataFrame:
    """When each version was in force: from its save time to the first save of a higher version."""
    v = model_versions.join(models.select("model_id", "model_code"), "model_id")
    later = Window.partitionBy("model_id").orderBy(F.col("version_id").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        v.withColumn("valid_to", F.min("created_at").over(later))
        .withColumn("valid_from", F.col("created_at"))
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
        .select("model_id", "model_code", "version_id", "valid_from", "valid_to")
    )
