"""Shaping rows to a target: spec-driven type coercion, audit columns, unknown members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions._col import try_cast
from starload.functions.temporal import day_key, parse_ts

# Spec types of a column spec and how text is coerced to them.
SPEC_TYPES = ("number", "char", "date", "day")


def _coerce(c: Column, spec_type: str) -> Column:
    text = F.when(c != F.lit("NULL"), c)
    if spec_type == "number":
        return try_cast(text, "decimal(38,10)")
    if spec_type == "date":
        return parse_ts(text)
    if spec_type == "day":
        return day_key(parse_ts(text))
    return text


def conform_to_spec(df: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Columns in spec order, coerced from text: ``number`` to decimal, ``date`` to a
    timestamp (``yyyy-MM-dd HH:mm:ss``), ``day`` to a ``yyyyMMdd`` key, ``char`` kept;
    the token ``NULL`` and unparseable values become NULL."""
    for _, t in spec:
        if t not in SPEC_TYPES:
            raise ValueError(f"unknown spec type {t}")
    return df.select(*[_coerce(F.col(name).cast("string"), t).alias(name) for name, t in spec])


def audit_columns(df: DataFrame, source: str, job: str, run_ts: str | None = None,
                  earlier: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """Source, creating and updating job, create and update times and a delete flag ``n``.
    ``run_ts`` (text) pins the times; without it the current time is used.

    ``earlier`` is a former result, unique on ``keys``: its rows keep their creating job and
    time, and also the updating ones if their ``row_checksum`` has not changed.
    """
    ts = F.to_timestamp(F.lit(run_ts)) if run_ts else F.current_timestamp()
    values = {"created_by": F.lit(job), "created_ts": ts, "job_id": F.lit(job), "updated_ts": ts}
    if earlier is not None:
        old = earlier.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in ["row_checksum", *values]])
        df = df.join(old, keys, "left")
        same = F.col("row_checksum") == F.col("_old_row_checksum")
        kept = {c: F.lit(True) if c.startswith("created") else same for c in values}
        values = {c: F.coalesce(F.when(kept[c], F.col(f"_old_{c}")), new) for c, new in values.items()}
    out = df.withColumns({"source_name": F.lit(source), **values, "deleted": F.lit("n")})
    return out.drop("_old_row_checksum", *[f"_old_{c}" for c in values])


def add_unknown_member(dim: DataFrame, key_col: str, source_col: str, codes: list[str], labels: list[str],
                       code_value: str = "?", label_value: str = "NO VALUE") -> DataFrame:
    """Append one unknown member per source present: key minus the source code, codes
    ``'?'`` and labels ``'NO VALUE'``; other columns NULL."""
    sources = dim.select(source_col).distinct()
    cols = []
    for f in dim.schema.fields:
        if f.name == key_col:
            cols.append((-F.col(source_col).cast("long")).cast(f.dataType).alias(f.name))
        elif f.name == source_col:
            cols.append(F.col(source_col))
        elif f.name in codes:
            cols.append(F.lit(code_value).cast(f.dataType).alias(f.name))
        elif f.name in labels:
            cols.append(F.lit(label_value).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return dim.unionByName(sources.select(*cols))
