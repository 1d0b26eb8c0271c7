"""Days are replaced as a whole or not at all."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from flowsentinel.streaming.audit_stream import _day
from flowsentinel.streaming.day_table import DayTable


def rows(spark, *given):
    return spark.createDataFrame(given, "event_day string, n int")


def content(table):
    return sorted((r.event_day, r.n) for r in table.read().collect())


def test_days_are_replaced_and_others_stay(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.replace(rows(spark, ("2024-03-04", 1), ("2024-03-05", 2)), ["2024-03-04", "2024-03-05"])
    table.replace(rows(spark, ("2024-03-05", 3)), ["2024-03-05"])
    assert content(table) == [("2024-03-04", 1), ("2024-03-05", 3)]
    table.tidy()
    assert content(DayTable(spark, str(tmp_path / "t"))) == [("2024-03-04", 1), ("2024-03-05", 3)]
    table.replace(rows(spark), ["2024-03-04", "2024-03-05"])
    assert content(table) == []
    table.tidy()
    assert not list((tmp_path / "t").glob("version=*"))


def test_kill_inside_a_write_changes_nothing(spark, tmp_path, monkeypatch):
    table = DayTable(spark, str(tmp_path / "t"))
    table.replace(rows(spark, ("2024-03-04", 1)), ["2024-03-04"])

    def killed(*_):
        raise RuntimeError("killed")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="killed"):
        m.setattr(DayTable, "_switch", killed)
        table.replace(rows(spark, ("2024-03-04", 2)), ["2024-03-04"])
    assert content(table) == [("2024-03-04", 1)]
    table.replace(rows(spark, ("2024-03-04", 2)), ["2024-03-04"])
    assert content(table) == [("2024-03-04", 2)]


def test_only_repeating_values_are_looked_up_in_dictionaries(spark, tmp_path):
    given = spark.range(1000).selectExpr("'2024-03-04' event_day", "'NORMAL' record_type", "sha2(string(id % 500), 256) record_id")
    DayTable(spark, str(tmp_path / "t")).replace(given.coalesce(1), ["2024-03-04"])
    (file,) = (tmp_path / "t").glob("version=*/event_day=*/*.parquet")
    group = pq.ParquetFile(file).metadata.row_group(0)
    by_name = {c["path_in_schema"]: c["has_dictionary_page"] for c in group.to_dict()["columns"]}
    assert by_name == {"record_type": True, "record_id": False}


def test_day_of_an_instant_is_its_utc_date(spark):
    times = ["1969-12-31T23:59:59.999999", "1970-01-01T00:00:00", "2024-02-29T23:59:59.999999", "2024-03-01T00:00:00", "9999-12-31T23:59:59.999999"]
    micros = [(datetime.fromisoformat(t).replace(tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)) for t in times]
    rows = [(t[:10], d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds) for t, d in zip(times, micros)]
    found = spark.createDataFrame(rows, "day string, us long").selectExpr("day", "timestamp_micros(us) event_time").select("day", _day().alias("found"))
    assert all(r.found == date.fromisoformat(r.day) for r in found.collect())
