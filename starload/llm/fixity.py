"""Merkle fixity audit: find damaged records of archive replicas by comparing hash trees.

The records of an archive file are hashed, ranges of offsets are hashed over their
records, and ever larger ranges over the ranges inside them, up to one root for a file.
Ranges are fixed by offset, so a missing record changes only the branch it was in. An
audit compares the roots and reads further down only where hashes differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import store

RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hash(data: Column) -> Column:
    """Hash of a record's bytes; NULL counts as empty."""
    return F.sha2(F.coalesce(data.cast("binary"), F.lit(b"")), 256)


def hash_tree(records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """``level, file, place, hash`` of all ranges, from ``file, offset, length, hash`` of records.

    Level 1 holds ranges of ``range_bytes``; each further level joins ``fanout`` ranges,
    until a file has one. Repeated records change the hash of their range.
    """
    def node(rows: DataFrame, place: Column, parts: list[str], level: int) -> DataFrame:
        content = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*parts))), lambda r: F.concat_ws(
            ":", *[r[p].cast("string") for p in parts])), ",")
        return rows.groupBy("file", place.cast("long").alias("place")).agg(F.sha2(content, 256).alias("hash")).select(
            F.lit(level).alias("level"), "file", "place", "hash")

    last = records.agg(F.max("offset")).first()[0] or 0
    tree = rows = store(node(records, F.floor(F.col("offset") / range_bytes), ["offset", "length", "hash"], 1), "hash-tree")
    width, level = last // range_bytes, 1
    while width > 0:
        level, width = level + 1, width // fanout
        rows = store(node(rows, F.floor(F.col("place") / fanout), ["place", "hash"], level), "hash-tree")
        tree = tree.unionByName(rows)
    return tree


def audit(records: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """``file, offset, length, state`` of the records in which a replica differs.

    Both sides have ``file, offset, length, hash``. ``state`` is ``changed``, ``missing``
    (not in the replica) or ``extra`` (only there). Equal replicas give no rows.
    """
    ours, theirs = store(records.select("file", "offset", "length", "hash"), "records"), store(
        replica.select("file", "offset", "length", "hash"), "records")
    trees = [hash_tree(x, range_bytes, fanout) for x in (ours, theirs)]
    top = max((t.agg(F.max("level")).first()[0] or 0) for t in trees)
    differing = None
    for level in range(top, 0, -1):
        left, right = (t.where(F.col("level") == level).select("file", "place", "hash") for t in trees)
        if differing is not None:
            left, right = (x.withColumn("above", F.floor(F.col("place") / fanout)).join(
                differing, ["file", "above"], "left_semi").drop("above") for x in (left, right))
        both = left.join(right.withColumnRenamed("hash", "other"), ["file", "place"], "full")
        differing = store(both.where(~F.col("hash").eqNullSafe(F.col("other"))).select(
            "file", F.col("place").alias("above")), "differing-ranges")
    if differing is None:
        return ours.select("file", "offset", "length", F.lit("").alias("state")).limit(0)
    left, right = (x.withColumn("above", F.floor(F.col("offset") / range_bytes)).join(
        differing, ["file", "above"], "left_semi").drop("above") for x in (ours, theirs))
    both = left.join(right.select("file", "offset", F.col("length").alias("their_length"), F.col("hash").alias("other")),
                     ["file", "offset"], "full")
    state = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return both.where(~F.col("hash").eqNullSafe(F.col("other"))).select(
        "file", "offset", F.coalesce("length", "their_length").alias("length"), state.alias("state"))
