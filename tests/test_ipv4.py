"""IPv4 expressions against Python's ipaddress module."""

import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowsentinel.functions.ipv4 import cidr_bounds, ipv4_to_long

ODD = ["", " 10.0.0.1", "10.0.0.1 ", "10.0.0", "10.0.0.256", "1.2.3.4.5", "fd00::1", "a.b.c.d", None, "010.1.1.1"]


def test_dotted_addresses(spark):
    addrs = ["0.0.0.0", "255.255.255.255", "10.107.41.3", "192.0.2.1"] + ODD
    df = spark.createDataFrame([(a,) for a in addrs], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ipv4_to_long("ip").alias("n")).collect()}
    for a in addrs:
        if a in ("0.0.0.0", "255.255.255.255", "10.107.41.3", "192.0.2.1"):
            assert got[a] == int(ipaddress.IPv4Address(a))
        elif a == "010.1.1.1":
            assert got[a] == 10 * 2**24 + 2**16 + 2**8 + 1
        else:
            assert got[a] is None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(addr=st.integers(0, 2**32 - 1), bits=st.integers(0, 32))
def test_cidr_bounds(spark, addr, bits):
    block = f"{ipaddress.IPv4Address(addr)}/{bits}"
    net = ipaddress.IPv4Network(block, strict=False)
    lo, hi = cidr_bounds("b")
    r = spark.createDataFrame([(block,)], "b string").select(lo.alias("lo"), hi.alias("hi")).first()
    assert (r.lo, r.hi) == (int(net.network_address), int(net.broadcast_address))


def test_subnet_membership_against_ipaddress(spark):
    from flowsentinel.operators.ranges import subnet_membership

    addrs = ["10.79.0.0", "10.79.0.1", "10.79.255.254", "10.79.255.255", "10.80.0.1", "192.168.1.7", "fd00::1", " 10.79.0.9"]
    blocks = ["10.79.0.0/16", "192.168.1.7/32", "192.168.1.6/31", "10.79.3.4/24", "10.0.0.0/33", "junk"]
    a = spark.createDataFrame([(x,) for x in addrs], "client_ip string")
    b = spark.createDataFrame([(x,) for x in blocks], "block string")
    for inclusive in (False, True):
        got = {(r.client_ip, r.block): r.in_subnet for r in subnet_membership(a, b, inclusive).collect()}
        want = {}
        for x in addrs:
            try:
                ip = ipaddress.IPv4Address(x)
            except ValueError:
                continue
            for blk in blocks:
                try:
                    net = ipaddress.IPv4Network(blk, strict=False)
                except ValueError:
                    continue
                lo, hi = int(net.network_address), int(net.broadcast_address)
                want[(x, blk)] = lo <= int(ip) <= hi if inclusive else lo < int(ip) < hi
        assert got == want
