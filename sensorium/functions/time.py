"""Event times: epoch milliseconds, validity and calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
#: the range of event times whose UTC date has a four-digit year.
MIN_TS_MS = -62135596800000
MAX_TS_MS = 253402300799999

_DAY_MS = 86400000


def valid_ts(ts_ms: Column) -> Column:
    """True when the UTC date of ``ts_ms`` lies in years 1-9999."""
    return ts_ms.between(MIN_TS_MS, MAX_TS_MS)


def day_of(ts_ms: Column, tz: str = "UTC") -> Column:
    """Calendar day ``yyyy-MM-dd`` of an epoch-millisecond time in time zone ``tz``.

    Independent of the session time zone.  For UTC it is pure integer
    arithmetic; other zones go through a zone-less timestamp and
    ``convert_timezone``.
    """
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        days = ((ts_ms - F.pmod(ts_ms, F.lit(_DAY_MS))) / F.lit(_DAY_MS)).cast("int")
        return F.date_from_unix_date(days).cast("string")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_ntz(ts_ms))
    return F.to_date(local).cast("string")


def epoch_ntz(ts_ms: Column) -> Column:
    """Zone-less timestamp of an epoch-millisecond time."""
    return F.timestamp_add("MILLISECOND", ts_ms, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
