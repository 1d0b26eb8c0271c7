"""Local times are the same in a session whose own zone has daylight saving."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from flowsentinel.functions.timecols import from_wallclock, local_text, parse_local_seconds, shift_local_days, to_wallclock

FORM = "%Y-%m-%d %H:%M:%S"
#: Around New York's repeated hour (5:00 to 7:00 UTC) and its skipped one (7:00 UTC), and before 1970.
TIMES = [dt.datetime(2024, 11, 3, h, 30, tzinfo=dt.timezone.utc) for h in range(4, 9)]
TIMES += [dt.datetime(2024, 3, 10, h, 15, tzinfo=dt.timezone.utc) for h in range(0, 9)] + [dt.datetime(1969, 12, 31, 23, 59, 58, tzinfo=dt.timezone.utc)]


@pytest.fixture(params=["America/New_York", "UTC"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "Europe/Rome"])
def test_local_times_do_not_depend_on_the_session(spark, session_zone, zone):
    rows = [(int(t.timestamp()), t.astimezone(ZoneInfo(zone)).strftime(FORM)) for t in TIMES]
    df = spark.createDataFrame(rows, "s bigint, text string").withColumn("t", F.timestamp_seconds("s"))
    found = df.select(
        "s",
        "text",
        local_text("t", "yyyy-MM-dd HH:mm:ss", zone).alias("shown"),
        F.unix_seconds(from_wallclock(to_wallclock("t", zone), zone)).alias("back"),
        F.unix_seconds(parse_local_seconds("text", zone)).alias("parsed"),
        local_text(shift_local_days("t", 1, "Asia/Shanghai"), "HH:mm:ss", "Asia/Shanghai").alias("next_day"),
        local_text("t", "HH:mm:ss", "Asia/Shanghai").alias("this_day"),
    ).collect()
    assert len(found) == len(TIMES)
    for r in found:
        assert (r.shown, r.back, r.parsed, r.next_day) == (r.text, r.s, r.s, r.this_day)
