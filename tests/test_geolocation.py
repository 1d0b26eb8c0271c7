"""Address ranges of any width, overlapping and touching, give what a plain loop over them gives."""

import random
from ipaddress import IPv4Address

from pyspark.sql import functions as F

from flowsentinel.operators.ranges import geo_buckets, geolocate

LAST = 2**32 - 1


def test_lookup_equals_a_plain_loop(spark):
    rng = random.Random(5)
    spans = [(0, LAST), (2**24, 2**25 - 1), (2**24 + 256, 2**24 + 511), (2**24 + 512, 2**24 + 512), (9, 3)]
    spans += [(2**16 * 7 + 1, 2**16 * 263), (2**16 * 7 + 1, 2**16 * 8), (LAST, LAST)]
    for _ in range(150):
        lo = rng.randrange(2**28)
        spans.append((lo, min(LAST, lo + rng.randrange(2 ** rng.randrange(1, 30)))))
    rows = [(str(IPv4Address(lo)), str(IPv4Address(hi)), f"land|0|region|town{i}|isp") for i, (lo, hi) in enumerate(spans)]
    odd = [(None, "1.0.0.0", "x"), ("1.0.0.0", None, "x"), ("1.0.0", "2.0.0.0", "x")]
    for ranges in (rows[1:], rows):  # without and with a range that holds every address
        edges = {n + d for lo, hi in spans for n in (lo, hi) for d in (-1, 0, 1) if 0 <= n + d <= LAST}
        ips = {str(IPv4Address(n)): n for n in edges}
        table = spark.createDataFrame(ranges + odd, "ip_start string, ip_end string, region string")
        asked = spark.createDataFrame([(ip,) for ip in [*ips, *ips, None, " 1.0.0.1", "::1"]], "client_ip string")
        found = {r.client_ip: (r.region, r.geo_city) for r in geolocate(asked, table).collect()}
        numbers = [(int(IPv4Address(lo)), -int(IPv4Address(hi)), region) for lo, hi, region in ranges]
        for ip, n in ips.items():
            best = max((r for r in numbers if r[0] <= n <= -r[1]), default=None)
            assert found.pop(ip) == ((best[2], best[2].split("|")[-2]) if best else (None, None))
        assert found == {None: (None, None), " 1.0.0.1": (None, None), "::1": (None, None)}


def test_a_range_takes_few_buckets(spark):
    table = spark.createDataFrame(
        [("0.0.0.0", "255.255.255.255", "all"), ("1.0.0.0", "1.255.255.255", "wide"), ("1.2.3.4", "1.2.3.9", "narrow")],
        "ip_start string, ip_end string, region string",
    )
    copies = {r.region: r.n for r in geo_buckets(table).groupBy("region").agg(F.count("*").alias("n")).collect()}
    assert copies == {"all": 256, "wide": 256, "narrow": 1}
