"""Bucketed as-of and previous-value lookups against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowsentinel.operators.asof import asof_latest, previous_value

BASE = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

bindings_s = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 300), st.integers(0, 3), st.sampled_from(["u", "v", "w"])),
    max_size=25,
)
rows_s = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 300)), max_size=25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bindings=bindings_s, rows=rows_s, bucket=st.sampled_from([7, 60, 1000]))
def test_asof_matches_brute_force(spark, bindings, rows, bucket):
    vals = spark.createDataFrame(
        [(k, BASE + dt.timedelta(seconds=t), r, u) for k, t, r, u in bindings],
        "client_ip string, v_time timestamp, v_rank int, user_name string",
    )
    data = spark.createDataFrame(
        [(f"r{i}", k, BASE + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(rows)],
        "row_id string, client_ip string, event_time timestamp",
    )
    got = {
        r.row_id: r.user_name
        for r in asof_latest(data, vals, "client_ip", "user_name", "user_name", bucket_s=bucket).collect()
    }
    want = {}
    for i, (k, t) in enumerate(rows):
        cands = [(bt, br, u) for bk, bt, br, u in bindings if bk == k and bt <= t]
        want[f"r{i}"] = max(cands)[2] if cands else None
    # Ties on (time, rank) are resolved arbitrarily by both sides only when users differ; avoid them.
    keyed = {}
    for bk, bt, br, u in bindings:
        keyed.setdefault((bk, bt, br), set()).add(u)
    if all(len(v) == 1 for v in keyed.values()):
        assert got == want


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 500)), max_size=30),
       bucket=st.sampled_from([5, 50, 10000]))
def test_previous_value_matches_brute_force(spark, rows, bucket):
    data = [(f"f{i:03d}", k, BASE + dt.timedelta(seconds=t), f"v{i}") for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "flow_id string, key string, event_time timestamp, val string")
    got = {r.flow_id: r.prev for r in previous_value(df, "key", ["event_time", "flow_id"], "val", "prev",
                                                      bucket_s=bucket).collect()}
    want = {}
    for k in {"a", "b"}:
        ordered = sorted((t, f, v) for f, kk, t, v in data if kk == k)
        for i, (t, f, v) in enumerate(ordered):
            want[f] = ordered[i - 1][2] if i else None
    assert got == want
