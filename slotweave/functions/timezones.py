"""Time-zone conversions that never depend on the session time zone.

Source timestamps are instants (``timestamp``).  The conversions first turn
an instant into its UTC wall-clock time as ``timestamp_ntz`` by epoch
arithmetic, then move it into the target zone with ``convert_timezone``,
which follows daylight saving from the zone database.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
INDIA = "Asia/Kolkata"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    # Decimals keep every microsecond, which doubles lose in far-off years.
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_to_zone(ts: Column | str, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def format_local_date(wall_clock: Column) -> Column:
    """A local wall-clock time's calendar date as ``yyyy-MM-dd`` text."""
    return F.date_format(wall_clock, DATE_FORMAT)


def business_date(ts: Column | str, zone: str = PACIFIC, rollover_after_hour: int | None = None) -> Column:
    """Calendar date of an instant in ``zone``.

    With ``rollover_after_hour`` h, a local time whose hour is greater than h
    counts as the next day (h = 20: 21:00 rolls over, 20:59:59 does not).
    """
    local = utc_to_zone(ts, zone)
    day = F.to_date(local)
    if rollover_after_hour is None:
        return day
    return F.when(F.hour(local) > F.lit(rollover_after_hour), F.date_add(day, 1)).otherwise(day)


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; null unless it is exactly that form
    and a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, DATE_FORMAT))
