"""Spans of equal values in the history of a key, however long one key's history is.

Versions are numbered over range partitions, and neighbours meet by joins on key and number,
so the history of one key spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.numbering import dense_number


def value_spans(versions: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``key, span_no, value, valid_from, valid_to, versions`` of the key's spans in time order.

    A span is a run of versions with the same value, NULL being equal to NULL. It ends where the
    next one starts; the last has no end. ``at`` is never NULL and unique within a key.
    """
    placed = dense_number(versions.select(key, at, value), [at], "_n", group=[key])
    before = placed.select(key, (F.col("_n") + 1).alias("_n"), F.struct(value).alias("_before"))
    changes = placed.join(before, [key, "_n"], "left").where(~F.struct(value).eqNullSafe(F.col("_before")))
    spans = dense_number(changes.select(key, value, F.col(at).alias("valid_from"), "_n"), ["valid_from"], "span_no", group=[key])
    following = spans.select(key, (F.col("span_no") - 1).alias("span_no"), F.col("valid_from").alias("valid_to"), F.col("_n").alias("_end"))
    ends = placed.groupBy(key).agg((F.max("_n") + 1).alias("_last"))
    return spans.join(following, [key, "span_no"], "left").join(ends, key).select(
        key, F.col("span_no").cast("int").alias("span_no"), value, "valid_from", "valid_to",
        (F.coalesce("_end", "_last") - F.col("_n")).alias("versions"))
