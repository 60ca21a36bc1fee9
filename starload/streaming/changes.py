"""Change classification of arriving rows against the stored version.

Unknown key: insert. Loses to the stored version: stale. Equal content checksum:
unchanged. Otherwise: update. Only inserts and updates need to be written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.keys import row_checksum
from starload.plans.escalations import DEVICE_COLUMNS

def _epoch():
    return F.lit(0).cast("timestamp")


def version_rank(ts: str = "modified_ts") -> list:
    """Version order: parsed modification time (unparseable lowest), then arrival."""
    return [F.col(ts).isNotNull(), F.coalesce(F.col(ts), _epoch()), F.col("msg_offset"), F.col("row_no")]


def classify_rows(rows: DataFrame, keys: list[str], content: list[str]) -> DataFrame:
    """Class of each row in arrival order against the winner among earlier rows.

    The stored version before a row is the running maximum of the version rank over
    earlier rows of its key, carried with a checksum of the content columns.
    """
    r = rows.withColumn("checksum", row_checksum(*content))
    rank = version_rank()
    stored = F.struct(*[x.alias(f"r{i}") for i, x in enumerate(rank)], F.col("checksum").alias("checksum"))
    w = Window.partitionBy(*keys).orderBy("msg_offset", "row_no").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_stored", F.max(stored).over(w))
    mine = F.struct(rank[0].alias("a"), rank[1].alias("b"))
    theirs = F.struct(F.col("_stored.r0").alias("a"), F.col("_stored.r1").alias("b"))
    cls = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(theirs > mine, F.lit("stale"))
        .when(F.col("_stored.checksum") == F.col("checksum"), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return r.withColumn("class", cls).drop("_stored")


def classify_device_rows(device_rows: DataFrame) -> DataFrame:
    """Classify typed device rows by device id."""
    return classify_rows(device_rows, ["device_id"], DEVICE_COLUMNS)
