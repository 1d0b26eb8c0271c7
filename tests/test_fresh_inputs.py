"""Files that another process adds while a session runs count from the next query or batch on."""

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsentinel.plans import queries
from flowsentinel.sources.tables import TABLE_NAMES, read_table
from flowsentinel.streaming.audit_stream import StreamingAudit


@pytest.fixture
def tables(data_dir, tmp_path):
    """The smallest tables, with messages and rule versions as folders of files; half of the messages are there."""
    for name in TABLE_NAMES:
        source = f"{data_dir}/sf0.001/{name}.parquet"
        if name in ("flow_messages", "model_versions"):
            (tmp_path / f"{name}.parquet").mkdir()
            table = pq.read_table(source)
            half = len(table) // 2 if name == "flow_messages" else len(table)
            pq.write_table(table.slice(0, half), tmp_path / f"{name}.parquet" / "1.parquet")
        else:
            shutil.copy(source, tmp_path / f"{name}.parquet")
    return tmp_path


def add_rest(data_dir, tables):
    table = pq.read_table(f"{data_dir}/sf0.001/flow_messages.parquet")
    pq.write_table(table.slice(len(table) // 2), tables / "flow_messages.parquet" / "2.parquet")


def drop_sensitive_rules(tables):
    """A newer version of the sensitive-operation rule, with no entries."""
    schema = pq.read_schema(tables / "model_versions.parquet" / "1.parquet")
    row = {"version_id": 10_000, "model_id": 5, "created_at": dt.datetime(2024, 3, 5), "rule_json": "[]"}
    pq.write_table(pa.Table.from_pylist([row], schema), tables / "model_versions.parquet" / "2.parquet")


def test_queries_read_new_messages_and_rules(spark, data_dir, tables):
    names = ("monitored_flows", "attribute_business_users", "failed_login_counter", "sensitive_operation_records")
    before = {n: getattr(queries, n)(spark, str(tables)).count() for n in names}
    add_rest(data_dir, tables)
    whole = {n: getattr(queries, n)(spark, f"{data_dir}/sf0.001").count() for n in names}
    assert {n: getattr(queries, n)(spark, str(tables)).count() for n in names} == whole
    assert all(before[n] < whole[n] for n in names)
    drop_sensitive_rules(tables)
    assert queries.sensitive_operation_records(spark, str(tables)).count() == 0


def test_stream_reloads_rules_saved_by_others(spark, tables, tmp_path):
    stream = StreamingAudit(spark, str(tables), str(tmp_path / "state"), refresh_s=0)
    stream.dims(nonempty=True)
    assert len(stream._rule_row.first().sensitive) > 0
    drop_sensitive_rules(tables)
    stream.dims(nonempty=True)
    assert stream._rule_row.first().sensitive in (None, [])
