"""Timestamp parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions._col import as_col

# Text form of timestamps in the calendar file.
CALENDAR_TS = "MM-dd-yyyy HH:mm:ss"
# Text form of timestamps on the change stream and in the integrated tables.
STREAM_TS = "yyyy-MM-dd HH:mm:ss"
# Text form of dates in the rate file.
ISO_DATE = "yyyy-MM-dd"


def parse_ts(c, fmt: str = STREAM_TS) -> Column:
    """Parse text with an exact pattern; text that is not a valid time gives NULL."""
    return F.try_to_timestamp(as_col(c), F.lit(fmt))


def parse_date(c, fmt: str = ISO_DATE) -> Column:
    """Parse a date with an exact pattern; invalid text gives NULL."""
    return F.call_function("try_to_date", as_col(c), F.lit(fmt))


def reformat_timestamp(c, in_fmt: str = CALENDAR_TS, out_fmt: str = STREAM_TS) -> Column:
    """Re-print a timestamp text in another pattern; unparseable text gives NULL."""
    return F.date_format(parse_ts(c, in_fmt), out_fmt)


def day_key(c) -> Column:
    """Timestamp to an integer ``yyyyMMdd`` day key; NULL stays NULL."""
    return F.date_format(as_col(c), "yyyyMMdd").cast("int")


def since(now: str, days: int) -> Column:
    """The instant ``days`` before ``now`` (a literal timestamp text, never the clock)."""
    return F.to_timestamp(F.lit(now)) - F.make_dt_interval(F.lit(days))
