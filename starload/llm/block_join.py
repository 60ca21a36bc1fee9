"""Joining blocks' own lists of distinct entries to a table, and back into the blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_entries(blocks: DataFrame, entries: str, table: DataFrame, key: str) -> DataFrame:
    """``blocks`` (column ``block`` names each) with ``found``: for every entry of the array
    ``entries``, in its order, the other columns of the row that ``table`` has for it.

    ``table`` has one row for each entry in use. A common entry is one row for each block.
    ``found`` is NULL in blocks without entries, and ``entries`` goes.
    """
    values = [c for c in table.columns if c != key]
    found = blocks.select("block", F.posexplode(entries).alias("at", key)).join(table, key).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("at", *values))).alias("found"))
    return blocks.drop(entries).join(found, "block", "left")
