"""The fiscal calendar: raw text to the integrated period table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.temporal import CALENDAR_TS, STREAM_TS, reformat_timestamp
from starload.sources.tables import FISCAL_PERIODS_SCHEMA

CALENDAR_COLUMNS = [f.name for f in FISCAL_PERIODS_SCHEMA.fields]


def load_fiscal_periods(raw: DataFrame) -> DataFrame:
    """Reformat the three calendar times from ``MM-dd-yyyy HH:mm:ss`` to
    ``yyyy-MM-dd HH:mm:ss``; invalid times become NULL, everything else is copied."""
    return raw.select(*[
        reformat_timestamp(c, CALENDAR_TS, STREAM_TS).alias(c) if c in ("start_ts", "end_ts", "year_start") else F.col(c)
        for c in CALENDAR_COLUMNS
    ])
