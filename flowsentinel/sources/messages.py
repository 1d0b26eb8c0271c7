"""Decoding raw queue messages into typed HTTP flows.

Each message value is one JSON object describing a captured HTTP transaction.
It is parsed once with a declared schema (never inferred), so decoding is a
single projection that Spark keeps inside generated code. Redelivered copies
share ``(topic, kafka_partition, kafka_offset)`` and are counted once; a message
produced twice has a new offset and stays a separate flow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.functions.ids import flow_id
from flowsentinel.functions.timecols import parse_iso_millis_utc

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

_STR = T.StringType()
# A string field would also take the text of numbers and objects.
_ANY = T.VariantType()

# Only the fields the audit reads; everything else in a message is ignored.
FLOW_JSON_SCHEMA = T.StructType(
    [
        T.StructField("@timestamp", _STR),
        T.StructField("source", T.StructType([T.StructField("ip", _ANY)])),
        T.StructField(
            "destination",
            T.StructType([T.StructField("ip", _ANY), T.StructField("port", T.IntegerType())]),
        ),
        T.StructField("query", _ANY),
        T.StructField("url", T.StructType([T.StructField("full", _STR)])),
        T.StructField(
            "http",
            T.StructType(
                [T.StructField("response", T.StructType([T.StructField("status_code", T.IntegerType())]))]
            ),
        ),
        T.StructField("_corrupt_record", _STR),
    ]
)

FLOW_COLUMNS = [
    "flow_id",
    "event_time",
    "client_ip",
    "server_ip",
    "server_port",
    "request",
    "full_url",
    "status_code",
    "kafka_ts",
]

QUARANTINE_COLUMNS = ["flow_id", "kafka_ts", "value", "reason"]

REJECT_REASONS = [
    "corrupt_json",
    "bad_time",
    "missing_query",
    "missing_http",
    "missing_source",
    "missing_destination",
]


def _is_json_object(value: Column) -> Column:
    """Whether the whole text is one JSON object.

    JSON functions stop reading at the end of the first value, so the text is framed:
    if anything followed its value, the frame's last key would not be reached.
    """
    framed = F.json_object_keys(F.concat(F.lit('{"message":'), value, F.lit(',"end of message":0}')))
    whole = framed == F.array(F.lit("message"), F.lit("end of message"))
    return F.coalesce(value.rlike(r"^\s*\{") & whole, F.lit(False))


def _text(field: Column) -> Column:
    """A JSON string's text; null for any other kind of value."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _picked(parsed: DataFrame, valid: bool, columns: list[str]) -> DataFrame:
    """``columns`` of the valid or of the rejected messages.

    A filter would move below the parsing and repeat it for every field it tests;
    unpacking arrays of one row or none parses each message once.
    """
    row = F.array(F.struct(*columns))
    wanted = F.col("reason").isNull() if valid else F.col("reason").isNotNull()
    return parsed.select(F.inline(F.when(wanted, row)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed fields, its ``flow_id`` and a ``reason`` (null when valid).

    Copies of one message are not removed here; see :func:`valid_flows` and
    :func:`quarantined_messages`.
    """
    parsed = F.from_json(F.col("value"), FLOW_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    j = F.col("_j")
    # Each field is read once here; the checks below only look whether it is there.
    fields = messages.withColumn("_j", parsed).select(
        *MESSAGE_KEY,
        flow_id().alias("flow_id"),
        parse_iso_millis_utc(j["@timestamp"]).alias("event_time"),
        _text(j["source"]["ip"]).alias("client_ip"),
        _text(j["destination"]["ip"]).alias("server_ip"),
        j["destination"]["port"].alias("server_port"),
        _text(j["query"]).alias("request"),
        j["url"]["full"].alias("full_url"),
        j["http"]["response"]["status_code"].alias("status_code"),
        F.col("kafka_ts").cast("timestamp").alias("kafka_ts"),
        F.col("value"),
        j["http"].isNull().alias("_no_http"),
    )
    reason = (
        F.when(F.col("value").isNull() | ~_is_json_object(F.col("value")), F.lit("corrupt_json"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("request").isNull(), F.lit("missing_query"))
        .when(F.col("_no_http"), F.lit("missing_http"))
        .when(F.col("client_ip").isNull(), F.lit("missing_source"))
        .when(F.col("server_ip").isNull() | F.col("server_port").isNull(), F.lit("missing_destination"))
    )
    return fields.withColumn("reason", reason).drop("_no_http")


def valid_flows(messages: DataFrame) -> DataFrame:
    """One typed flow per distinct valid message.

    The value text is dropped before copies are merged, so the shuffle that
    removes redeliveries carries only the narrow flow columns; copies are
    identical rows, so any one of them stands for the message.
    """
    return _picked(parse_messages(messages), True, FLOW_COLUMNS).distinct()


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message that cannot become a flow, with the first failing check."""
    return _picked(parse_messages(messages), False, QUARANTINE_COLUMNS).dropDuplicates(["flow_id"])


def raw_event_times(messages: DataFrame) -> DataFrame:
    """``@timestamp`` text of each distinct message whose value is a JSON object."""
    parsed = F.from_json(F.col("value"), FLOW_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    j = F.col("_j")
    return (
        messages.withColumn("_j", parsed)
        .filter(_is_json_object(F.col("value")))
        .select(flow_id().alias("flow_id"), j["@timestamp"].alias("raw_time"))
        .dropDuplicates(["flow_id"])
    )
