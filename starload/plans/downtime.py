"""Downtime of configuration items, from the outages of two change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.intervals import merge_intervals
from starload.plans import escalations as esc


def item_outages(decoded: DataFrame, items: DataFrame) -> DataFrame:
    """``item_key, start_ts, end_ts`` of the current outage and device rows of known items."""
    outages = esc.newest_versions(esc.availability_rows(decoded), ["outage_id"]).select("item_name", "start_ts", "end_ts")
    devices = esc.newest_versions(esc.device_rows(decoded), ["device_id"]).select(
        "item_name", F.col("outage_start_ts").alias("start_ts"), F.col("outage_end_ts").alias("end_ts"))
    both = outages.unionByName(devices).where(F.col("end_ts") > F.col("start_ts")).withColumnRenamed("item_name", "_name")
    return esc.lookup_item(both, items, "_name").where(F.col("item_key") > 0).select("item_key", "start_ts", "end_ts")


def monthly_downtime(outages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Seconds that each item was down in each calendar month, and in how many stretches.

    Time that several outages cover counts once; a stretch across a month's end counts in both.
    """
    stretches = merge_intervals(outages, "item_key", "start_ts", "end_ts", partitions)
    first, last = F.trunc("start_ts", "month"), F.trunc(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"), "month")
    months = stretches.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    begin = F.greatest("start_ts", F.col("month").cast("timestamp"))
    end = F.least("end_ts", F.add_months("month", 1).cast("timestamp"))
    return months.groupBy("item_key", "month").agg(
        F.sum(F.unix_timestamp(end) - F.unix_timestamp(begin)).cast("long").alias("downtime_seconds"),
        F.count(F.lit(1)).cast("long").alias("stretches"))
