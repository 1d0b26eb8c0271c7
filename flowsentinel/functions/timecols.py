"""Time expressions that do not depend on the session time zone.

Flow times are instants (``timestamp``). Local wall-clock values are
``timestamp_ntz`` obtained with ``convert_timezone``, so rendering and date
arithmetic give the same answer whatever ``spark.sql.session.timeZone`` is. A plain
cast between the two would pass through the session's local time, where one hour a
year comes twice and another never.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

# ISO-8601 UTC text with milliseconds, the only form a valid flow may carry.
ISO_MILLIS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
ISO_SECONDS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
LOCAL_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
LOCAL_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_millis_utc(text: Column | str) -> Column:
    """Instant of ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; null for any other text or impossible date."""
    text = _as_col(text)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(text.rlike(ISO_MILLIS_UTC), parsed)


def parse_iso_seconds_utc(text: Column | str) -> Column:
    text = _as_col(text)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(ISO_SECONDS_UTC), parsed)


def parse_local_seconds(text: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Instant of ``yyyy-MM-dd HH:mm:ss`` text read as wall-clock time in ``zone``."""
    return F.when(_as_col(text).rlike(LOCAL_SECONDS), parse_with_pattern(text, "yyyy-MM-dd HH:mm:ss", zone))


def utc_wallclock(ts: Column | str) -> Column:
    """UTC wall-clock time of instant ``ts``, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_as_col(ts).cast("timestamp")), F.lit("1970-01-01").cast("timestamp_ntz"))


def to_wallclock(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time of instant ``ts`` in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wallclock(ts))


def from_wallclock(wall: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Instant whose wall-clock time in ``zone`` is ``wall`` (a ``timestamp_ntz``)."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), _as_col(wall))
    minutes = (F.unix_date(F.to_date(utc)).cast("bigint") * 24 + F.hour(utc)) * 60 + F.minute(utc)
    return F.timestamp_micros(minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), utc) * 1_000_000).cast("bigint"))


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    return F.to_date(to_wallclock(ts, zone))


def local_text(ts: Column | str, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Local time as text; ``pattern`` is any stretch of :data:`LOCAL_PATTERN`."""
    # date_format would read the wall-clock time as one of the session's zone.
    text = to_wallclock(ts, zone).cast("string")
    whole = F.rpad(F.when(F.length(text) > 19, text).otherwise(F.concat(text, F.lit("."))), 23, "0")
    return F.substring(whole, LOCAL_PATTERN.index(pattern) + 1, len(pattern))


def time_of_day(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local ``HH:mm:ss`` with fractions of a second cut off."""
    return local_text(ts, "HH:mm:ss", zone)


def local_hour(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    return F.hour(to_wallclock(ts, zone))


def shift_local_days(ts: Column | str, days: int, zone: str = DEFAULT_ZONE) -> Column:
    """``ts`` moved by whole calendar days in ``zone``, keeping the local time of day."""
    wall = to_wallclock(ts, zone)
    return from_wallclock(F.timestamp_add("DAY", F.lit(days), wall), zone)


# Chinese weekday names, Monday first, as the audit reports print them.
WEEKDAY_NAMES = ["星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日"]


def chinese_weekday(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # weekday() is 0 for Monday.
    return F.element_at(names, F.weekday(to_wallclock(ts, zone)) + 1)


def from_epoch_millis(ms: Column | str) -> Column:
    """Instant of a count of milliseconds since 1970-01-01T00:00Z."""
    return F.timestamp_millis(_as_col(ms).cast("bigint"))


def from_day_number(day: Column | str) -> Column:
    """Date of an integer such as 20110101 (yyyyMMdd); null when it names no real day."""
    text = F.lpad(_as_col(day).cast("bigint").cast("string"), 8, "0")
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))


def parse_with_pattern(text: Column | str, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Instant of text in any datetime ``pattern`` read as wall-clock time in ``zone``; null when it does not fit."""
    # Read as UTC first: the session's own zone may lack the hour that the text names.
    as_utc = F.try_to_timestamp(F.concat(_as_col(text), F.lit("Z")), F.lit(f"{pattern}X"))
    return from_wallclock(utc_wallclock(as_utc), zone)
