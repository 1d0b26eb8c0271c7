"""A streaming batch that is cut short and run again leaves the same records and alarms."""

import pytest
from pyspark.sql import functions as F

from flowsentinel.plans import queries
from flowsentinel.sources.tables import read_table
from flowsentinel.streaming import queries as stream_queries
from flowsentinel.streaming.audit_stream import StreamingAudit
from flowsentinel.streaming.day_table import DayTable


@pytest.mark.parametrize("written", [False, True])
def test_killed_batch_is_processed_again(spark, data_dir, tmp_path, monkeypatch, written):
    """The second batch is killed before the records are replaced, or (``written``) with their new files half in place."""
    tables = f"{data_dir}/sf0.001"
    messages = read_table(spark, tables, "flow_messages").withColumn("kafka_ts", F.col("kafka_ts").cast("timestamp"))
    late = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(2)) == 0
    stream = StreamingAudit(spark, tables, str(tmp_path))
    stream.process_batch(messages.filter(~late), 0)
    owner, name = (DayTable, "_switch") if written else (StreamingAudit, "_upsert")
    step = getattr(owner, name)

    def killed(self, *given):
        if written and self.path.endswith("records") or given[0] == "records":
            raise RuntimeError("killed")
        step(self, *given)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="killed"):
        m.setattr(owner, name, killed)
        stream.process_batch(messages.filter(late), 1)
    restarted = StreamingAudit(spark, tables, str(tmp_path))
    restarted.process_batch(messages.filter(late), 1)
    expected = {r.record_id for r in queries.audit_backfill(spark, tables).select("record_id").collect()}
    found = [r.record_id for r in restarted.record_table().select("record_id").collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert restarted.table("alarms").count() > 0


def test_restart_with_later_messages_equals_one_run(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = [r.record_id for r in stream_queries.resume_after_restart(spark, tables).select("record_id").collect()]
    assert sorted(found) == sorted(r.record_id for r in queries.audit_backfill(spark, tables).select("record_id").collect())
