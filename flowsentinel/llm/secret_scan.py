"""Secrets in texts: known formats, and random-looking strings by sliding-window entropy.

Only SQL functions are used. Known formats are regular expressions. For other
secrets, every long unbroken string is read with a window of ``WINDOW`` characters:
as one enters and one leaves, their counts change by one, and with them the
window's Shannon entropy. Windows above the limit of the string's character class
form a span, unless the string is on the allow list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats, in the order that spans at one place are listed.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")
LEAST_ASSIGNED = 6

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes by pattern, with the bits per character from which a window looks random.
#: Letters of one case: nine in ten random strings of 32 reach 3.65, long words stay below 3.6.
#: Short words joined by signs mix more letters: one in fifty names in source code reaches 3.9.
CLASSES = (
    (r"^[0-9]+$", 3.2),
    (r"^[0-9a-fA-F]+$", 3.3),
    (r"^[A-Z]?[a-z]+$|^[a-z_=/+-]*[a-z]{20}[a-z_=/+-]*$|^[A-Z_=/+-]*[A-Z]{20}[A-Z_=/+-]*$", 3.65),
    (r"^[a-z_=/+-]+$|^[A-Z_=/+-]+$", 3.9),
    (r"", 3.8),
)
#: Strings that look random but are public: UUIDs, integrity hashes, placeholders and paths.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(256|384|512)-|example|placeholder|^[a-z_-]+(/[a-z_-]+)+/?$"

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: int, matches: Column) -> Column:
    """Where the matches of ``pattern`` stand, from the lengths of them and of the text between."""
    pairs = F.zip_with(matches, F.slice(F.split(text, pattern, -1), 1, F.size(matches)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    none = F.array().cast(_SPANS)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["m"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["m"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def random_stretch(value: Column) -> Column:
    """``(from, end)`` of the windows of an ASCII string whose entropy reaches its class's limit; ``end`` 0 if none."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    limit = F.coalesce(*(F.when(value.rlike(pattern), bits) for pattern, bits in CLASSES))
    # As a lambda variable they are worked out once, not for every character.
    once = F.array(F.struct(codes.alias("codes"), limit.alias("limit")))
    return F.get(F.transform(once, lambda s: _stretch(s["codes"], s["limit"])), F.lit(0))


def _stretch(codes: Column, limit: Column) -> Column:
    none = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("from"), F.lit(0).alias("end"))

    def counted(enters: Column, i: Column) -> Column:
        """How often the window before place ``i`` has the character that enters, and with it the one that leaves."""
        before = F.slice(codes, F.greatest(i - WINDOW, F.lit(0)) + 1, F.least(i, F.lit(WINDOW)))
        leaves = F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1)
        m = F.size(F.filter(before, lambda c: c == leaves)) + F.when(enters == leaves, 1).otherwise(0)
        return F.struct(F.size(F.filter(before, lambda c: c == enters)).alias("n"), m.alias("m"), (i + 1).alias("end"))

    def slide(s: Column, step: Column) -> Column:
        n, m, end = step["n"], step["m"], step["end"]
        total = s["sum"] + _weight(n + 1) - _weight(n) + F.when(end > WINDOW, _weight(m - 1) - _weight(m)).otherwise(0.0)
        high = (end >= WINDOW) & (math.log2(WINDOW) - total / WINDOW >= limit)
        return F.struct(
            total.alias("sum"),
            F.when(high & (s["from"] < 0), end - WINDOW).otherwise(s["from"]).alias("from"),
            F.when(high, end).otherwise(s["end"]).alias("end"),
        )

    return F.aggregate(F.transform(codes, counted), none, slide, lambda s: F.struct(s["from"].alias("from"), s["end"].alias("end")))


def _entropy_spans(candidates: Column) -> Column:
    tested = F.transform(
        F.filter(candidates, lambda c: ~c["value"].rlike(ALLOWED)), lambda c: F.struct(c.alias("c"), random_stretch(c["value"]).alias("r"))
    )
    return F.transform(
        F.filter(tested, lambda t: t["r"]["end"] > 0),
        lambda t: F.struct(
            (t["c"]["start"] + t["r"]["from"]).alias("start"),
            F.lit(3).alias("kind"),
            (t["c"]["start"] + t["r"]["end"]).alias("end"),
            F.substring(t["c"]["value"], t["r"]["from"] + 1, t["r"]["end"] - t["r"]["from"]).alias("value"),
        ),
    )


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``text`` and ``spans``.

    ``spans`` holds ``(start, kind, end, value)`` by start, then kind: character
    positions with the end exclusive, and ``kind`` a place in :data:`KINDS`. Spans of
    one kind never overlap; those of two kinds may. A null text is taken as empty.
    """
    text = F.col("text")
    found = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": CANDIDATE}
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()))
    found = found.select("row", "text", *(_spans(text, p, KINDS.index(k), F.col(k)).alias(k) for k, p in patterns.items()))
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= LEAST_ASSIGNED)
    return found.select(
        "row", "text", F.array_sort(F.concat(assigned, "access", "hex", _entropy_spans(F.col("entropy")))).alias("spans")
    )


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch of spans replaced by ``mask``; ``spans`` sorted by start."""

    def add(done: Column, s: Column) -> Column:
        begins = s["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.when(begins, F.concat(done["parts"], F.array(between, F.lit(mask)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate(
        spans, start, add, lambda d: F.array_join(F.array_append(d["parts"], F.substring(text, d["at"] + 1, F.length(text))), "")
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)
