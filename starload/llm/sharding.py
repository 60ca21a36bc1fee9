"""Proportional stratified interleaving: shards that all match the mixture of sources.

Rows of a source are shuffled by a seeded hash and ranked; the rank divided by the
source's row count spreads every source evenly over the interval from 0 to 1. All rows
sorted by that fraction form one interleaved sequence, which is cut into runs of equal
length. Both rankings number range partitions locally and add offsets, so a source with
a third of all rows is split like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.numbering import dense_number
from starload.session import store

SHARDS = 8


def interleave(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard).

    ``rows`` has ``source`` and ``place``, a seeded hash, and should be narrow. Row counts
    of shards, and of each source in them, differ by at most one and a few rows.
    """
    ranked = dense_number(rows, [F.col("source").asc_nulls_last(), "place", "doc_id"], out="position")
    sources = store(ranked.groupBy(F.col("source").alias("_s")).agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("rows")), "shard-sources")
    share = (F.col("position") - F.col("first") + 0.5) / F.col("rows")
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("_s"))).withColumn("fraction", share).drop(
        "_s", "first", "rows")
    total = rows.count()
    sequence = dense_number(spread, ["fraction", F.col("source").asc_nulls_last(), "position"], out="n")
    shard = F.floor((F.col("n") - 1) * shards / F.lit(max(total, 1)))
    start = F.ceil(shard * total / F.lit(shards))
    return sequence.withColumn("shard", shard.cast("int")).withColumn(
        "slot", (F.col("n") - 1 - start).cast("long")).drop("position", "fraction", "n")


def shard_assignments(docs: DataFrame, seed: int = 11, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, source, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus 1. NULL texts count as empty, and NULL is a
    source of its own. Repeated rows get slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"),
                         F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("place"))
    return interleave(store(narrow, "shard-rows"), shards).drop("place")


def shard_documents(docs: DataFrame, seed: int = 11, shards: int = SHARDS) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; clashing columns are replaced.

    The assignment is worked out on narrow rows and joined back once by the document and
    its copy number, so repeated rows keep slots of their own.
    """
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))
    copy = F.row_number().over(Window.partitionBy("place").orderBy(F.lit(0)))
    slots = interleave(store(docs.select("doc_id", "source", key.alias("place")), "shard-rows"), shards).select(
        "place", "shard", "slot").withColumn("copy", copy)
    rows = docs.select(F.struct("*").alias("row"), key.alias("place")).withColumn("copy", copy)
    return rows.join(slots, ["place", "copy"]).select("row.*", "shard", "slot")
