"""Calendar days and instants that do not depend on the session time zone.

Spark renders timestamps, and parses timestamp text, in the session's zone.
The jobs define their days in UTC (or in an explicit zone), so days are
computed from epoch microseconds and literals are fixed instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(ts, tz: str = "UTC") -> Column:
    """The calendar date of a timestamp in ``tz``; the zone shift is applied to the instant itself."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return utc_date(ts if tz in ("UTC", "Etc/UTC") else F.from_utc_timestamp(ts, tz))


def month_start(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def week_start(ts) -> Column:
    """Monday of the UTC week."""
    return F.trunc(utc_date(ts), "week")


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text read as UTC ('2027-01-01' or '2027-01-01 00:00:00')."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_stamp(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a timestamp in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), two(F.floor(secs / 3600)), F.lit(":"),
                    two(F.floor((secs % 3600) / 60)), F.lit(":"), two(secs % 60))
