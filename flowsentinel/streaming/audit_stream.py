"""The audit as a Structured Streaming job whose record table follows event time.

Messages arrive out of order, and a late login or failure changes records of
flows already processed. Each micro-batch therefore:

1. decodes its messages (declared schema), sets invalid ones aside, and drops
   messages the flow store already holds (redelivered copies);
2. appends the new flows and the bindings of their successful logins to the
   flow and binding stores (one partition per batch, replaced on retry);
3. finds what the new flows can change. A failed login changes its counter's failures
   from its time on. A successful login may rename later flows of its address; those
   whose user stays the same go no further. A sensitive operation that is new or has
   another user changes its users' counters from its time on;
4. runs the login and the business branch of the audit over these flows alone, each
   counter going on from the window that its last unchanged event left open, and
   replaces their records, counts and users;
5. publishes alarms for records that became abnormal and withdrawals for
   alarms whose record disappeared;
6. writes the current user of every address that got a login to the key/value store.

A message three days late thus recomputes the later events of its own user or address,
not three days of traffic. All state lives in tables under ``state_dir``
plus the stream's checkpoint, so a restart resumes where the last finished
batch left off and a retried batch rewrites the same partitions. Days whose rows change
are replaced as a whole (:mod:`flowsentinel.streaming.day_table`), so a kill loses none.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowsentinel.operators.records import RECORD_COLUMNS, alarm_messages
from flowsentinel.plans.audit import Audit, AuditSettings
from flowsentinel.session import cut_lineage
from flowsentinel.sources import messages
from flowsentinel.sources.tables import AuditTables
from flowsentinel.streaming.day_table import PLAIN_COLUMNS, DayTable, NewDays

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

STORES = ("flows", "bindings", "records", "failure_counts", "sensitive_counts", "attributed", "quarantine", "alarms", "current_users")
#: Stores whose rows change with late messages, with what their rows are replaced by: a flow, or
#: a flow's records of one branch. The others only grow by a batch's own rows.
REPLACED = {
    "records": ["flow_id", "login_branch"],
    "failure_counts": ["flow_id"],
    "sensitive_counts": ["flow_id"],
    "attributed": ["flow_id"],
}


def read_message_files(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Queue messages landed as Parquet files, read as a stream with a declared schema.

    ``path`` is a folder that files arrive in, or a pattern of files.
    """
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_message_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Queue messages from a Kafka topic; a fresh start begins at the earliest retained offsets."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def _day(ts="event_time"):
    """The UTC date of an instant."""
    us, a_day = F.unix_micros(ts), 86_400_000_000
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(a_day))) / a_day).cast("int"))


def _with_since(rows: DataFrame, since: DataFrame) -> DataFrame:
    """``rows`` of the keys in ``since``, with the time from which each key changes."""
    keys = [c for c in since.columns if c != "since"]
    s = since.select("since", *(F.col(k).alias(f"_since_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_since_{k}")) for k in keys]
    return rows.join(s, reduce(and_, same)).select(*rows.columns, "since")


def _by_branch(login: DataFrame, business: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of both branches' rows, marked by branch."""
    return login.select(*columns, F.lit(True).alias("login_branch")).unionByName(
        business.select(*columns, F.lit(False).alias("login_branch"))
    )


class StreamingAudit:
    """State and per-batch logic of the streaming audit.

    ``tables_dir`` holds the dimension, rule and key/value tables; they are
    read again when ``refresh_s`` seconds of wall clock have passed and a
    non-empty batch arrives (never, when ``refresh_s`` is None).
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        state_dir: str,
        settings: AuditSettings | None = None,
        refresh_s: float | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.state_dir = state_dir
        self.settings = settings or AuditSettings()
        if self.settings.counter_scope != "rule":
            raise ValueError("the stream keeps its sensitive-operation counters per rule")
        self.refresh_s = refresh_s
        self._dims: AuditTables | None = None
        self._rule_row: DataFrame | None = None
        self._longest_s: int | None = None
        self._loaded_at = 0.0
        self.reloads = 0
        self._days = {store: DayTable(spark, self.path(store)) for store in REPLACED}
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(os.path.join(state_dir, "lineage"))

    # ---- stores ---------------------------------------------------------
    def path(self, store: str) -> str:
        return os.path.join(self.state_dir, store)

    def read(self, store: str) -> DataFrame | None:
        if store in self._days:
            return self._days[store].read()
        try:
            return self.spark.read.parquet(self.path(store))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _write_batch(self, df: DataFrame, store: str, batch_id: int, by_day: bool = True) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        parts = ["batch_id"]
        if by_day:
            out = out.withColumn("event_day", _day())
            parts = ["event_day", "batch_id"]
        writer = out.write.options(**PLAIN_COLUMNS).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(self.path(store))

    def _touched(self, store: DataFrame, flows: DataFrame) -> DataFrame:
        """The days of a day-partitioned store that hold these flows."""
        days = flows.select(_day().cast(store.schema["event_day"].dataType).alias("event_day")).distinct()
        return store.join(F.broadcast(days), "event_day", "left_semi")

    def _stored(self, store: str, flows: DataFrame) -> DataFrame | None:
        """The rows that ``store`` has for ``flows``, kept as they are now."""
        old = self.read(store)
        if old is None:
            return None
        keys = REPLACED.get(store, ["flow_id"])
        return cut_lineage(self.spark, self._touched(old, flows).join(flows.select(*keys), keys, "left_semi"))

    def _upsert(
        self, store: str, new_rows: DataFrame, flows: DataFrame, tell: Callable[[NewDays], None] | None = None
    ) -> None:
        """Replace the rows of ``flows`` in the day-partitioned ``store`` by ``new_rows``.

        ``tell`` is given the written days before they take the place of the old ones.
        """
        new_rows = new_rows.withColumn("event_day", _day())
        old = self.read(store)
        days = []  # there are none to replace yet
        if old is not None:
            keys = REPLACED[store]
            kept = self._touched(old, flows).join(flows.select(*keys), keys, "left_anti").withColumn("event_day", _day())
            new_rows = kept.unionByName(new_rows.select(*old.columns))
            days = [str(r.event_day) for r in flows.select(_day().alias("event_day")).distinct().collect()]
        written = self._days[store].write(new_rows, days)
        if tell:
            tell(written)
        self._days[store].switch(written)

    def dims(self, nonempty: bool) -> AuditTables:
        now = time.time()
        due = self.refresh_s is not None and nonempty and now - self._loaded_at >= self.refresh_s
        if self._dims is None or due:
            self._dims = AuditTables.from_dir(self.spark, self.tables_dir)
            self._rule_row = cut_lineage(self.spark, Audit(self._dims, self.settings).rule_row)
            self._longest_s = self._longest_window()
            self._loaded_at = now
            self.reloads += 1
        return self._dims

    # ---- one micro-batch --------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        for table in self._days.values():
            table.tidy()
        # Only rejected messages are stored with their text, which is most of a message.
        text = F.when(F.col("reason").isNotNull(), F.col("value"))
        parsed = messages.parse_messages(batch).withColumn("value", text).drop(*messages.MESSAGE_KEY)
        # Dealt out by flow first, messages are sorted once to find copies, not on both sides of the shuffle.
        parsed = parsed.withColumn("_valid", F.col("reason").isNull()).repartition("flow_id")
        self._process(cut_lineage(self.spark, parsed.dropDuplicates(["flow_id", "_valid"])), batch_id)

    def _later(self, store: str, since: DataFrame, t_min) -> DataFrame | None:
        """The rows of ``store`` from each key's ``since`` on; no key changes before ``t_min``."""
        rows = self.read(store)
        if rows is None:
            return None
        recent = rows.filter(F.col("event_day") >= _day(t_min))
        return _with_since(recent, since).filter(F.col("event_time") >= F.col("since")).drop("since")

    def _open_windows(self, store: str, keys: list[str], count: str, since: DataFrame, t_min) -> DataFrame | None:
        """Per counter, start and count of the window left open before its key's ``since``.

        A window still open then began at most the longest rule window earlier, so only
        those days are read; with a window that never expires the whole store is read.
        """
        counts = self.read(store)
        if counts is None:
            return None
        longest_s = self._longest_s
        if longest_s is not None:
            counts = counts.filter(F.col("event_day") >= _day(F.timestamp_micros(F.unix_micros(t_min) - longest_s * 1_000_000)))
        before = _with_since(counts, since).filter(F.col("event_time") < F.col("since"))
        if longest_s is not None:
            before = before.filter(F.unix_micros("event_time") >= F.unix_micros("since") - longest_s * 1_000_000)
        last = before.groupBy(*keys).agg(
            F.max(F.struct("event_time", "flow_id", "window_start", F.col(count).alias("count"), "burst")).alias("_l")
        )
        still = last.filter(~F.col("_l.burst")).select(*keys, "_l.window_start", "_l.count")
        return cut_lineage(self.spark, still)  # the store is replaced later in the batch

    def _audit(self, **given) -> Audit:
        return Audit(self._dims, self.settings, rule_row=self._rule_row, **given)

    def _login_part(self, newly: Audit, fresh: DataFrame, t_min) -> tuple[Audit, DataFrame]:
        """The login branch over the new flows and the stored failures they may change; and those flows."""
        if self.read("failure_counts") is None:
            return newly, fresh
        key = F.coalesce("user_name", "client_ip").alias("counter_key")
        since = cut_lineage(self.spark, newly.failed.groupBy(key).agg(F.min("event_time").alias("since")))
        later = self._later("failure_counts", since, t_min)
        flows = fresh
        if later is not None:
            again = self._stored("flows", cut_lineage(self.spark, later.select("flow_id", "event_time")))
            # What a batch stored before it was cut short is among both.
            flows = fresh.unionByName(again.select(*fresh.columns)).dropDuplicates(["flow_id"])
            flows = cut_lineage(self.spark, flows)
        left_open = self._open_windows("failure_counts", ["counter_key"], "fail_count", since, t_min)
        return self._audit(flows=flows, open_windows={"failures": left_open}), flows

    def _business_part(self, newly: Audit, fresh: DataFrame, bindings: DataFrame, t_min) -> tuple[Audit, DataFrame]:
        """The business branch over the flows whose user or counter may change; and the rows with a new user."""
        traffic = newly.business.select("*", F.lit(True).alias("_fresh"), F.lit(None).cast("string").alias("_was"))
        bound = newly.login_bindings_seen().groupBy("client_ip").agg(F.min("event_time").alias("since"))
        later = self._later("attributed", bound, t_min)
        if later is not None:
            later = later.join(fresh.select("flow_id"), "flow_id", "left_anti")
            later = later.select("*", F.lit(False).alias("_fresh"), F.col("user_name").alias("_was"))
            traffic = traffic.unionByName(later.select(*traffic.columns))
        named = self._audit(steps={"business": traffic, "bindings": bindings}).attributed
        named = cut_lineage(self.spark, named.filter(F.col("_fresh") | ~F.col("user_name").eqNullSafe(F.col("_was"))))
        renamed = named.drop("_fresh", "_was")
        if self.read("sensitive_counts") is None:
            return self._audit(steps={"attributed": renamed}), renamed

        # A renamed operation leaves one user's counter and enters another's.
        left = named.filter(~F.col("_fresh")).withColumn("user_name", F.col("_was")).select(*renamed.columns)
        moved = self._audit(steps={"attributed": renamed.unionByName(left)}).sensitive_operations
        since = cut_lineage(self.spark, moved.groupBy("_by_ip", "counter_key").agg(F.min("event_time").alias("since")))
        later = self._later("sensitive_counts", since, t_min)
        rows = renamed
        if later is not None:
            again = self._stored("attributed", cut_lineage(self.spark, later.select("flow_id", "event_time")))
            if again is not None:
                again = again.join(renamed.select("flow_id"), "flow_id", "left_anti")
                rows = cut_lineage(self.spark, renamed.unionByName(again.select(*renamed.columns)))
        left_open = self._open_windows("sensitive_counts", ["_rule_key", "_by_ip", "counter_key"], "count", since, t_min)
        return self._audit(steps={"attributed": rows}, open_windows={"sensitive": left_open}), renamed

    def _process(self, parsed: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rejected = parsed.filter(F.col("reason").isNotNull()).select(*messages.QUARANTINE_COLUMNS)
        self._write_batch(rejected, "quarantine", batch_id, by_day=False)
        fresh = parsed.filter(F.col("reason").isNull()).select(*messages.FLOW_COLUMNS)
        stored = self.read("flows")
        if stored is not None:
            # A copy has its original's event time, so only the days of new flows are read.
            days = F.broadcast(fresh.select(_day().alias("event_day")).distinct())
            # What this batch stored before it was cut short must be processed again.
            earlier = stored.filter(F.col("batch_id") != batch_id)
            seen = earlier.join(days, "event_day", "left_semi").select("flow_id")
            fresh = cut_lineage(spark, fresh.join(seen, "flow_id", "left_anti"))
        first_us = fresh.agg(F.min(F.unix_micros("event_time"))).first()[0]
        self.dims(nonempty=first_us is not None)
        if first_us is None:
            return
        t_min = F.timestamp_micros(F.lit(first_us))
        self._write_batch(fresh, "flows", batch_id)
        newly = self._audit(flows=fresh)
        newly.once("login_rows")
        self._write_batch(newly.login_bindings_seen(), "bindings", batch_id)
        known = self.read("bindings")
        if known is None:
            known = spark.createDataFrame([], newly.login_bindings_seen().schema).withColumn("batch_id", F.lit(batch_id))
        seen = self._audit(login_bindings=known.select("client_ip", "user_name", "event_time", "flow_id"))
        # Only addresses of new flows can get another user.
        here = fresh.select("client_ip").distinct()
        bindings = cut_lineage(spark, seen.bindings.join(here, "client_ip", "left_semi"))

        login, login_flows = self._login_part(newly, fresh, t_min)
        business, renamed = self._business_part(newly, fresh, bindings, t_min)
        flows = _by_branch(login_flows, business.attributed, ["flow_id", "event_time"])
        records = _by_branch(login.login_audit, business.business_records, RECORD_COLUMNS)
        self._upsert("failure_counts", login.failure_counted, login_flows)
        self._upsert("sensitive_counts", business.sensitive_counts, business.attributed)
        # Alarms come from what records change, so they go out before the new records count. The
        # users are replaced last: a retried batch finds by them whose counters it changes.
        self._upsert("records", records, flows, lambda written: self._publish(written, batch_id))
        self._upsert("attributed", renamed, renamed)
        bound = known.filter(F.col("batch_id") == batch_id).select("client_ip").distinct()
        users = self._audit(steps={"bindings": bindings}).latest_user_per_ip.join(bound, "client_ip", "left_semi")
        self._write_batch(users, "current_users", batch_id, by_day=False)

    def _longest_window(self) -> int | None:
        """Longest counter window of the loaded rules in seconds; None when some window never expires."""
        r = self._rule_row.select(
            F.greatest(
                F.coalesce(F.col("fail_window_s"), F.lit(-1)),
                F.coalesce(F.array_max(F.transform("sensitive", lambda e: F.coalesce(e["window_s"], F.lit(-1)))), F.lit(-1)),
            ).alias("longest"),
            (F.col("fail_window_s").isNull() | F.exists("sensitive", lambda e: e["window_s"].isNull())).alias("endless"),
        ).agg(F.max("longest").alias("longest"), F.max(F.col("endless").cast("int")).alias("endless")).first()
        if r.endless:
            return None
        return max(int(r.longest), 0)

    def _publish(self, written: NewDays, batch_id: int) -> None:
        """Send what the newly written days of records raise and withdraw; records on both sides cancel out."""
        sent = self.read("alarms")
        if sent is not None and not sent.filter(F.col("batch_id") == batch_id).isEmpty():
            return  # a retried batch had already sent them
        table = self._days["records"]
        now = alarm_messages(table.read_new(written), self.settings.alarm_types)
        previous = table.read(written.days)
        if previous is not None:
            before = previous.filter(F.col("record_type").isin(list(self.settings.alarm_types))).select(F.col("record_id").alias("pid"))
            raised = now.join(before, "pid", "left_anti").withColumn("action", F.lit("raise"))
            withdrawn = (
                before.join(now.select("pid"), "pid", "left_anti")
                .join(previous.select(F.col("record_id").alias("pid"), F.col("user_name").alias("username"),
                                      F.col("level").cast("int").alias("level"), "flow_id", "record_type"), "pid")
                .withColumn("message", F.to_json(F.struct("pid", "username", "level"), {"ignoreNullFields": "false"}))
                .withColumn("action", F.lit("withdraw"))
            )
            out = raised.unionByName(withdrawn)
        else:
            out = now.withColumn("action", F.lit("raise"))
        out.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.path("alarms"))

    # ---- running ------------------------------------------------------------
    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` as for ``DataStreamWriter.trigger`` (default: every 10 s)."""
        w = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(**(trigger or {"processingTime": "10 seconds"}))
        return w.start()

    def record_table(self) -> DataFrame:
        return self.read("records").select(*RECORD_COLUMNS)

    def state_keys(self) -> DataFrame:
        """The key/value store's ``ip_`` entries that the stream has set: the newest user of each address."""
        users = self.read("current_users").groupBy("client_ip").agg(F.max_by("user_name", "batch_id").alias("key_value"))
        return users.select(F.concat(F.lit("ip_"), "client_ip").alias("key_name"), "key_value")

    def table(self, store: str) -> DataFrame:
        return self.read(store).drop("event_day", "batch_id")
