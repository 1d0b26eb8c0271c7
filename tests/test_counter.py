"""The expiring counter against a plain Python loop."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsentinel.operators.counters import expiring_counter

BASE = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def brute(events, window_s, threshold, reset):
    out = {}
    by_key = {}
    for e in events:
        by_key.setdefault(e[1], []).append(e)
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e[2], e[0]))
        start, count, is_open = None, 0, False
        for fid, _, t in evs:
            if not is_open or t >= start + window_s:
                start, count, is_open = t, 0, True
            count += 1
            burst = count >= threshold
            if burst and reset:
                is_open = False
            out[fid] = (start, count, burst)
    return out


events_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", ""]), st.integers(min_value=0, max_value=400)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, window_s=st.integers(1, 120), threshold=st.integers(1, 6), reset=st.booleans())
def test_counter_matches_loop(spark, events, window_s, threshold, reset):
    rows = [(f"f{i:04d}", k, t) for i, (k, t) in enumerate(events)]
    df = spark.createDataFrame(
        [(fid, k, BASE + dt.timedelta(seconds=t), window_s, threshold) for fid, k, t in rows],
        "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
    )
    got = {
        r.flow_id: (int((r.window_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r["count"], r.burst)
        for r in expiring_counter(df, ["counter_key"], "window_s", "threshold", reset=reset).collect()
    }
    assert got == brute(rows, window_s, threshold, reset)


def test_counter_ties_break_by_flow_id_and_window_end_is_open(spark):
    # Three failures at one instant, then one exactly at the window's end.
    rows = [("f2", "u", 0), ("f1", "u", 0), ("f3", "u", 0), ("f4", "u", 10)]
    df = spark.createDataFrame(
        [(f, k, BASE + dt.timedelta(seconds=t), 10, 5) for f, k, t in rows],
        "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
    )
    got = {r.flow_id: r["count"] for r in expiring_counter(df, ["counter_key"], "window_s", "threshold").collect()}
    assert got == {"f1": 1, "f2": 2, "f3": 3, "f4": 1}


def test_null_threshold_never_bursts(spark):
    df = spark.createDataFrame(
        [(f"f{i}", "u", BASE + dt.timedelta(seconds=i), None, None) for i in range(5)],
        "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
    )
    rows = expiring_counter(df, ["counter_key"], "window_s", "threshold").collect()
    assert sorted(r["count"] for r in rows) == [1, 2, 3, 4, 5]
    assert not any(r.burst for r in rows)


def test_counter_state_carries_across_arrow_batches(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        key = rnd.choice(["hot", "hot", "hot", "warm", "x"])
        rows.append((f"f{i:04d}", key, rnd.randrange(0, 3000)))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        for reset in (True, False):
            for window_s, threshold in ((90, 4), (400, 7)):
                df = spark.createDataFrame(
                    [(f, k, BASE + dt.timedelta(seconds=t), window_s, threshold) for f, k, t in rows],
                    "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
                ).repartition(3)
                got = {
                    r.flow_id: (
                        int((r.window_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()),
                        r["count"],
                        r.burst,
                    )
                    for r in expiring_counter(df, ["counter_key"], "window_s", "threshold", reset=reset).collect()
                }
                assert got == brute(rows, window_s, threshold, reset)
        # Window and threshold that change from row to row take the event-by-event path.
        varying = [(f, k, t, 60 + (t % 3) * 60, 3 + t % 2) for f, k, t in rows]
        df = spark.createDataFrame(
            [(f, k, BASE + dt.timedelta(seconds=t), w, n) for f, k, t, w, n in varying],
            "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
        )
        got = {r.flow_id: (r["count"], r.burst) for r in expiring_counter(df, ["counter_key"], "window_s", "threshold").collect()}
        want = {}
        by_key = {}
        for f, k, t, w, n in varying:
            by_key.setdefault(k, []).append((t, f, w, n))
        for evs in by_key.values():
            evs.sort()
            start, count, is_open = None, 0, False
            for t, f, w, n in evs:
                if not is_open or t >= start + w:
                    start, count, is_open = t, 0, True
                count += 1
                if count >= n:
                    is_open = False
                want[f] = (count, count >= n)
        assert got == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_window_of_no_length_with_a_high_threshold(spark):
    rows = [(f"f{i:02}", "a", BASE + dt.timedelta(seconds=i // 3), 0, 20) for i in range(30)]
    events = spark.createDataFrame(rows, "flow_id string, k string, event_time timestamp, w int, n int")
    found = expiring_counter(events, ["k"], "w", "n").select("count", "burst").distinct().collect()
    assert [tuple(r) for r in found] == [(1, False)]


@pytest.mark.parametrize(
    ("n", "window_s", "threshold", "reset"),
    [(600, 90, 4, True), (600, 400, 7, False), (600, 50, 1000, True), (12_000, 1_700, 5, False), (12_000, 1_700, 2_500, True)],
)
def test_one_busy_key_is_counted_by_several_tasks(spark, n, window_s, threshold, reset):
    rnd = random.Random(n + threshold)
    rows = [(f"f{i:05d}", "a" if i == 0 else "z" if i == 1 else "busy", rnd.randrange(0, n)) for i in range(n)]
    df = spark.createDataFrame(
        [(f, k, BASE + dt.timedelta(seconds=t), window_s, threshold) for f, k, t in rows],
        "flow_id string, counter_key string, event_time timestamp, window_s bigint, threshold int",
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        counted = expiring_counter(df, ["counter_key"], "window_s", "threshold", reset=reset)
        found = counted.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    assert len({r.task for r in found if r.counter_key == "busy"}) > 4
    got = {
        r.flow_id: (int((r.window_start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r["count"], r.burst) for r in found
    }
    assert got == brute(rows, window_s, threshold, reset)


def test_busy_key_with_changing_rules(spark):
    """Windows whose length is set by each event or by the one that opens them, over several tasks."""
    rnd = random.Random(9)
    rows = [(f"f{i:05d}", rnd.randrange(0, 900), rnd.choice([30, 60, 200]), rnd.choice([3, 5, None])) for i in range(900)]
    df = spark.createDataFrame(
        [(f, "k", BASE + dt.timedelta(seconds=t), w, n) for f, t, w, n in rows],
        "flow_id string, k string, event_time timestamp, w bigint, n int",
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        for by_opener in (False, True):
            want, start, count, length = {}, None, 0, 0
            for f, t, w, n in sorted(rows, key=lambda r: (r[1], r[0])):
                if start is None or t >= start + (length if by_opener else w):
                    start, count, length = t, 0, w
                count += 1
                want[f] = (count, n is not None and count >= n)
                if want[f][1]:
                    start = None
            found = expiring_counter(df, ["k"], "w", "n", opener_sets_window=by_opener).collect()
            assert {r.flow_id: (r["count"], r.burst) for r in found} == want
    finally:
        spark.conf.unset(setting)
