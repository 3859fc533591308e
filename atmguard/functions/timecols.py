"""Time helpers: wire-time parsing, millisecond gaps and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atmguard.schemas import WIRE_TIME_FORMAT

# Text form of a wire time: date, time to the second, a space and a four-digit offset.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def parse_wire_time(text: Column) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss +HHMM`` string, or null if it is not exactly that
    form or names no real date and time (30 February, month 13, hour 24)."""
    return F.when(
        text.rlike(WIRE_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)),
    )


def millis_between(earlier: Column, later: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` wide bucket holding ``ts``, with floor semantics also
    before 1970 (exact integer arithmetic, no floating point)."""
    width = F.lit(int(width_seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.floor((micros - F.pmod(micros, width)) / width).cast("bigint")


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss +0000`` rendering of an instant in UTC, whatever the session zone.

    Built from epoch arithmetic rather than zone conversion, so daylight-saving changes in
    the session zone cannot shift it.
    """
    micros = F.unix_micros(ts)
    secs = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    sod = F.pmod(secs, F.lit(86400))
    days = ((secs - sod) / F.lit(86400)).cast("int")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        F.pmod((sod / 60).cast("int"), F.lit(60)),
        F.pmod(sod, F.lit(60)),
    )
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "), clock, F.lit(" +0000"))
