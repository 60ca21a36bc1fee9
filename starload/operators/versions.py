"""Pick one row per key by an explicit ranking, skew-safe.

``max_by``/``min_by`` are partial aggregates: each map task reduces its share of a hot
key before the shuffle, so a key holding a third of all rows never lands whole in one
task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions._col import as_col


def nulls_low(c) -> list[Column]:
    """Ranking fields that make NULL the lowest value of ``c``."""
    c = as_col(c)
    return [c.isNotNull(), c]


def nulls_high(c) -> list[Column]:
    """Ranking fields that make NULL the highest value of ``c``."""
    c = as_col(c)
    return [c.isNull(), c]


def pick_per_key(df: DataFrame, keys: list[str], rank: list, pick: str = "max", extra_aggs: list | None = None,
                 exclude: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest (``max``) or least (``min``) ``rank``.

    ``rank`` is a list of expressions compared left to right; it must break all ties.
    The ranking struct's fields are never NULL when built with ``nulls_low``/``nulls_high``.
    """
    others = [c for c in df.columns if c not in keys and c not in (exclude or [])]
    rank_struct = F.struct(*[as_col(r).alias(f"r{i}") for i, r in enumerate(rank)])
    agg = F.max_by if pick == "max" else F.min_by
    aggs = [agg(F.struct(*others), rank_struct).alias("_pick")] + list(extra_aggs or [])
    out = df.groupBy(*keys).agg(*aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_pick"]
    return out.select(*keys, *[F.col("_pick").getField(c).alias(c) for c in others], *extra_names)
