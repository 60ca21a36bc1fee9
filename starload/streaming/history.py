"""The status history of escalations, maintained by a stream of their header versions.

Two tables bucketed by escalation are kept: the versions seen so far and the spans of equal
status. A version that arrives late may split, join or move spans, so a micro-batch works out
the spans of its escalations anew from all their versions. Spans are published before the
versions: a batch that stops in between is repeated in full, and one that is delivered again
finds its versions stored and writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import bucket_of
from starload.operators.spans import value_spans
from starload.operators.versions import pick_per_key
from starload.plans.escalations import ARRIVAL, header_rows
from starload.session import materialize
from starload.streaming.decode import decoded_rows
from starload.streaming.mart import read_topics
from starload.streaming.merge import DEFAULT_BUCKETS, rewrite_buckets, table_exists, touched_buckets

VERSION = ["escalation_id", "modified_ts"]
VERSION_SCHEMA = "escalation_id string, modified_ts timestamp, status_code int, msg_offset long, row_no int, bucket int"
SPAN_SCHEMA = ("escalation_id string, span_no int, status_code int, valid_from timestamp, valid_to timestamp, "
               "duration_seconds long, versions long")


class StatusHistory:
    """The tables of one folder and the load of a micro-batch."""

    def __init__(self, spark: SparkSession, out_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.out, self.buckets = spark, out_dir, buckets

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.out, name)
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _publish(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rewrite_buckets(self.spark, os.path.join(self.out, name), rows, os.path.join(self.out, "_staging"), f"{name}-b{batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the header versions of a batch; of equal modification times the last arrival counts."""
        rows = header_rows(decoded_rows(batch)).where("modified_ts is not null").select(*VERSION, "status_code", *ARRIVAL)
        rows = pick_per_key(rows, VERSION, [F.col(c) for c in ARRIVAL]).withColumn("bucket", bucket_of("escalation_id", buckets=self.buckets))
        stored = self._stored("versions", VERSION_SCHEMA)
        known = stored.select(*VERSION, F.struct("status_code").alias("_status"), F.struct(*ARRIVAL).alias("_arrival"))
        later = F.col("_arrival").isNull() | (F.struct(*ARRIVAL) > F.col("_arrival"))
        fresh = materialize(rows.join(known, VERSION, "left").where(later).withColumn(
            "_moved", ~F.struct("status_code").eqNullSafe(F.col("_status"))).drop("_status", "_arrival"))
        touched = touched_buckets(fresh)
        if not touched:
            return
        new = fresh.drop("_moved")
        versions = materialize(stored.where(F.col("bucket").isin(touched)).join(new, VERSION, "left_anti").unionByName(new))
        moved = fresh.where("_moved").select("escalation_id", "bucket").distinct()
        if rewritten := touched_buckets(moved):
            spans = value_spans(versions.join(moved, "escalation_id", "left_semi"), "escalation_id", "modified_ts", "status_code")
            spans = spans.withColumn("duration_seconds", F.timestamp_diff("SECOND", F.col("valid_from"), F.col("valid_to"))).withColumn(
                "bucket", bucket_of("escalation_id", buckets=self.buckets))
            kept = self._stored("spans", f"{SPAN_SCHEMA}, bucket int").where(F.col("bucket").isin(rewritten)).join(
                moved, "escalation_id", "left_anti")
            self._publish("spans", kept.unionByName(spans), batch_id)
        self._publish("versions", versions, batch_id)

    def spans(self) -> DataFrame:
        """One row for each span of an escalation's status."""
        return self._stored("spans", f"{SPAN_SCHEMA}, bucket int").drop("bucket")


def run_status_history(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StatusHistory:
    """Read all messages that have arrived since the last run in ``out_dir``, then stop."""
    history = StatusHistory(spark, out_dir)
    read_topics(spark, source, max_files).writeStream.foreachBatch(history.process).option(
        "checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return history
