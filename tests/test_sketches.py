"""Bounded-error summaries against exact answers."""

import math
import random
from collections import Counter

from flowsentinel.operators.sketches import heavy_hitters, relative_quantiles


def test_heavy_hitters_bound(spark):
    rnd = random.Random(7)
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(150)] + [str(rnd.random()) for _ in range(4000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "ip string").repartition(6)
    k = 50
    est = {r.item: (r.est, r.n) for r in heavy_hitters(df, "ip", k).collect()}
    exact = Counter(items)
    n = len(items)
    for item, (e, nn) in est.items():
        assert nn == n
        assert exact[item] - n / (k + 1) <= e <= exact[item]
    for item, f in exact.items():
        if f > n / (k + 1):
            assert item in est


def test_relative_quantiles_within_alpha(spark):
    rnd = random.Random(3)
    vals = [rnd.lognormvariate(0, 2) for _ in range(5000)] + [-rnd.random() for _ in range(100)] + [0.0] * 10
    df = spark.createDataFrame([("d", v) for v in vals], "day string, lag double")
    alpha = 0.01
    got = relative_quantiles(df, ["day"], "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p01": 0.01}, alpha).first()
    s = sorted(vals)
    for name, q in {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p01": 0.01}.items():
        exact = s[math.ceil(q * len(s)) - 1]
        assert abs(got[name] - exact) <= alpha * abs(exact) + 1e-12, name
