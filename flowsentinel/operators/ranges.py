"""Address-range lookups: geolocation and CIDR blocks.

A bare ``between`` join is a nested loop in Spark. The geolocation table is
turned into an equi-join: each range is keyed by the buckets it covers, and addresses
join on the bucket before the exact ``between`` test, so the plan is a hash join
whatever the table's size. Buckets are /24, /16 or /8 blocks, by the width of the
range: a wide range is copied to few buckets, and an address meets few ranges that
do not hold it. Rule-sized range lists
(the allow-list, CIDR blocks) are tested as arrays on one broadcast row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentinel.functions.ipv4 import cidr_bounds, ipv4_to_long

#: Address bits below a bucket: /24, /16 and /8 blocks.
BUCKET_BITS = (8, 16, 24)


def geo_buckets(geo: DataFrame) -> DataFrame:
    """Geolocation ranges keyed by the buckets they cover, at most 256 each: ``bits`` and ``bucket``."""
    g = geo.select(ipv4_to_long("ip_start").alias("g_lo"), ipv4_to_long("ip_end").alias("g_hi"), "region").filter(
        F.col("g_lo") <= F.col("g_hi")
    )

    def covered(bits: int) -> Column:
        return F.sequence(F.shiftright("g_lo", bits), F.shiftright("g_hi", bits))

    def fits(bits: int) -> Column:
        return F.shiftright("g_hi", bits) - F.shiftright("g_lo", bits) < 256

    fine, middle, coarse = BUCKET_BITS
    bits = F.when(fits(fine), fine).when(fits(middle), middle).otherwise(coarse)
    buckets = F.when(fits(fine), covered(fine)).when(fits(middle), covered(middle)).otherwise(covered(coarse))
    return g.select("*", bits.alias("bits"), F.explode(buckets).alias("bucket"))


def city_of_region(region: Column) -> Column:
    """Second-to-last ``|``-separated field of a region string."""
    return F.try_element_at(F.split(region, r"\|"), F.lit(-2))


def geolocate(addresses: DataFrame, geo: DataFrame) -> DataFrame:
    """``region`` and ``geo_city`` for each distinct ``client_ip`` of ``addresses``.

    When ranges overlap the one with the greatest start wins, and of those the shortest. Spark
    broadcasts the geolocation table if its measured size allows, and else shuffles by bucket.
    """
    ips = addresses.select("client_ip").distinct().withColumn("ip_num", ipv4_to_long("client_ip"))
    keys = F.array(*(F.struct(F.lit(b).alias("bits"), F.shiftright("ip_num", b).alias("bucket")) for b in BUCKET_BITS))
    found = (
        ips.select("client_ip", "ip_num", F.inline(keys))
        .join(geo_buckets(geo), ["bits", "bucket"], "left")
        .withColumn("_holds", F.col("ip_num").between(F.col("g_lo"), F.col("g_hi")))
        .groupBy("client_ip")
        .agg(F.max(F.when(F.col("_holds"), F.struct("g_lo", -F.col("g_hi"), "region"))).alias("_m"))
    )
    region = F.col("_m.region")
    return found.select("client_ip", region.alias("region"), city_of_region(region).alias("geo_city"))


def subnet_membership(addresses: DataFrame, blocks: DataFrame, inclusive: bool = False) -> DataFrame:
    """Every distinct dotted-IPv4 ``client_ip`` tested against each CIDR ``block`` of a rule.

    The block list comes from one rule document; it is folded into a single
    row of ``(block, first, last)`` entries and attached to the addresses by a
    one-row broadcast join, so each address tests the whole list in one
    expression. By default the network and broadcast addresses are outside
    the block.
    """
    ips = (
        addresses.select("client_ip")
        .distinct()
        .withColumn("ip_num", ipv4_to_long("client_ip"))
        .filter(F.col("ip_num").isNotNull())
    )
    first, last = cidr_bounds("block")
    listed = (
        blocks.select(F.struct("block", first.alias("lo"), last.alias("hi")).alias("b"))
        .filter(F.col("b.lo").isNotNull())
        .agg(F.collect_set("b").alias("_blocks"))
        .withColumn("_one", F.lit(1))
    )
    ip = F.col("ip_num")

    def tested(b):
        inside = ip.between(b["lo"], b["hi"]) if inclusive else (ip > b["lo"]) & (ip < b["hi"])
        return F.struct(b["block"].alias("block"), inside.alias("in_subnet"))

    with_list = ips.withColumn("_one", F.lit(1)).join(F.broadcast(listed), "_one")
    return with_list.select("client_ip", F.explode(F.transform("_blocks", tested)).alias("t")).select(
        "client_ip", "t.block", "t.in_subnet"
    )
