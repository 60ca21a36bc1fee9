"""Merging overlapping time intervals per key, however many one key has.

Intervals are range-partitioned by key and start. A partition sees only its own rows, so the
latest end among the earlier partitions of a key is carried over their borders, in a table
with one row for each partition. A key with most of the intervals therefore spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import materialize


def _running_max(rows: DataFrame, key: str, value: Column, order: list, out: str, include_current: bool) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the key's rows so far, in range partitions.

    ``rows`` has ``_range``, the number of its range partition. A key that goes on into the
    next partition is the last of its own, so only last keys are carried.
    """
    end = 0 if include_current else -1
    inside = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    ranges = rows.groupBy("_range", key).agg(F.max(value).alias("_most"))
    last = ranges.groupBy("_range").agg(F.max_by(F.struct(key, "_most"), F.col(key)).alias("_last")).select(
        "_range", f"_last.{key}", "_last._most")
    starts = ranges.groupBy("_range").agg(F.min(key).alias(key), F.lit(None).alias("_most"))
    before = Window.partitionBy(key).orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    borders = last.unionByName(starts).select("_range", key, F.max("_most").over(before).alias("_carried")).groupBy(
        "_range", key).agg(F.max("_carried").alias("_carried")).where(F.col("_carried").isNotNull())
    return rows.join(F.broadcast(borders), ["_range", key], "left").withColumn(
        out, F.greatest(F.max(value).over(inside), "_carried")).drop("_carried")


def merge_intervals(intervals: DataFrame, key: str, start: str, end: str, partitions: int | None = None) -> DataFrame:
    """``key, start, end`` of the stretches that a key's intervals cover.

    An interval covers its start up to but excluding its end; those that overlap or touch form
    one stretch. Rows with a NULL key or time, or without an end after the start, cover nothing.
    """
    rows = intervals.where(F.col(key).isNotNull() & (F.col(end) > F.col(start))).select(key, start, end)
    n = partitions or int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(rows.repartitionByRange(n, key, start).withColumn("_range", F.spark_partition_id()))
    order = [F.col(start), F.col(end)]
    rows = _running_max(rows, key, F.col(end), order, "_covered", include_current=False)
    fresh = F.when(F.col("_covered").isNull() | (F.col(start) > F.col("_covered")), F.col(start))
    rows = _running_max(rows.withColumn("_fresh", fresh), key, F.col("_fresh"), order, "_stretch", include_current=True)
    return rows.groupBy(key, F.col("_stretch").alias(start)).agg(F.max(end).alias(end))
