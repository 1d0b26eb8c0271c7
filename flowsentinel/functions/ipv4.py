"""IPv4 address expressions built from Spark's own column functions.

Spark has no ``inet_aton``; these helpers turn dotted IPv4 text into a
``bigint`` so that address ranges compare numerically and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimal parts of one to three digits, nothing around them.
DOTTED_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
CIDR_BLOCK = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(c: Column | str) -> Column:
    """The address as a number, or null unless ``c`` is dotted IPv4 with parts 0-255."""
    c = _as_col(c)
    parts = [F.regexp_extract(c, DOTTED_IPV4, i).try_cast("bigint") for i in range(1, 5)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(c.rlike(DOTTED_IPV4) & in_range, number)


def is_ipv4(c: Column | str) -> Column:
    """True when ``c`` is a dotted IPv4 address, false otherwise (never null)."""
    return F.coalesce(ipv4_to_long(c).isNotNull(), F.lit(False))


def cidr_bounds(block: Column | str) -> tuple[Column, Column]:
    """First and last address number of an ``a.b.c.d/n`` block (host bits ignored)."""
    block = _as_col(block)
    base = ipv4_to_long(F.regexp_extract(block, CIDR_BLOCK, 1))
    bits = F.regexp_extract(block, CIDR_BLOCK, 2).try_cast("int")
    valid = block.rlike(CIDR_BLOCK) & (bits <= 32) & base.isNotNull()
    size = F.pow(F.lit(2), F.lit(32) - bits).cast("bigint")
    first = F.when(valid, base - F.pmod(base, size))
    return first, F.when(valid, first + size - 1)
