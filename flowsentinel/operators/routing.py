"""Enrichment and branch selection shared by the audit steps.

The service table is fixed and broadcast. The device table grows with the
data, so its join carries no hint: Spark broadcasts it when its measured size
allows and otherwise uses a shuffled join, which adaptive execution splits
when an address is hot. Rule tests themselves are expressions on the rule row
(see :mod:`flowsentinel.plans.audit`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.sources.messages import FLOW_COLUMNS

ENRICHED_COLUMNS = FLOW_COLUMNS + ["subsystem_id", "device_id", "area"]
LOGIN_COLUMNS = ENRICHED_COLUMNS + ["user_name"]


def monitored_endpoints(systems: DataFrame) -> DataFrame:
    """The monitored service addresses and ports as two sorted sets (every address kept)."""
    return systems.agg(
        F.sort_array(F.collect_set("server_ip")).alias("server_ips"),
        F.sort_array(F.collect_set("server_port")).alias("server_ports"),
    )


def attach_devices(flows: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per matching device (exact address text), or one row with null device fields."""
    d = devices.select(F.col("client_ip").alias("_dip"), "device_id", "area").filter(F.col("_dip").isNotNull())
    return flows.join(d, flows["client_ip"] == d["_dip"], "left").drop("_dip")


def enrich_flows(
    monitored: DataFrame, systems: DataFrame, devices: DataFrame, system_key: tuple[str, ...] = ("server_port",)
) -> DataFrame:
    """Add the subsystem by destination (its port alone, unless told otherwise) and the device area by client address."""
    s = F.broadcast(systems.select(*system_key, "subsystem_id").dropna(subset=list(system_key)))
    with_system = monitored.join(s, list(system_key), "inner")
    return attach_devices(with_system, devices).select(*ENRICHED_COLUMNS)


def user_from_url(full_url: str = "full_url"):
    """Text after the last ``=`` of the URL; the whole URL without one; null for null."""
    return F.substring_index(F.col(full_url), "=", -1)


def url_parameter(full_url: str, name: str):
    """Undecoded value of the first query parameter ``name`` of a URL; null without one."""
    url = F.col(full_url)
    query = F.when(F.contains(url, F.lit("?")), F.substring_index(F.regexp_replace(url, r"^[^?]*\?", ""), "#", 1))
    found = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith(f"{name}=")), 0)
    return F.substring(found, len(name) + 2, 2**31 - 1)


def business_traffic(enriched: DataFrame, login_subsystem: int = 1) -> DataFrame:
    """Enriched rows of any subsystem other than the login server; a null subsystem is dropped."""
    return enriched.filter(F.col("subsystem_id").isNotNull() & (F.col("subsystem_id") != login_subsystem))
