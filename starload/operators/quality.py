"""Load checks: reconciliation against a report and lookup audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(actual: DataFrame, expected: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Count equal, different, missing and extra rows between a load and a report.

    Full outer join on ``key``; compared columns use NULL-safe equality. Returns one row
    per status present: ``status, row_count``.
    """
    a = actual.select(key, *[F.col(c).alias(f"_a_{c}") for c in compare], F.lit(True).alias("_in_a"))
    e = expected.select(key, *[F.col(c).alias(f"_e_{c}") for c in compare], F.lit(True).alias("_in_e"))
    j = a.join(e, key, "full")
    same = reduce(lambda x, y: x & y, [F.col(f"_a_{c}").eqNullSafe(F.col(f"_e_{c}")) for c in compare])
    status = (
        F.when(F.col("_in_a").isNull(), F.lit("missing"))
        .when(F.col("_in_e").isNull(), F.lit("extra"))
        .when(same, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def lookup_audit(df: DataFrame, rules: list[tuple[str, str]], sentinels=(0, -2)) -> DataFrame:
    """Per target key column: rows matched, rows with NULL or empty input, and rows whose
    input was present but got a sentinel key.

    ``rules`` pairs each target column with its source field.
    """
    aggs = []
    for target, source in rules:
        src = F.col(source).cast("string")
        null_input = src.isNull() | (src == F.lit(""))
        sentinel = F.col(target).isin(*sentinels)
        aggs += [
            F.count_if(~sentinel).alias(f"{target}__matched"),
            F.count_if(null_input).alias(f"{target}__null"),
            F.count_if(~null_input & sentinel).alias(f"{target}__missed"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("target_column"), F.lit(s).alias("source_field"),
            F.col(f"{t}__matched").cast("long").alias("matched"), F.col(f"{t}__null").cast("long").alias("null_input"),
            F.col(f"{t}__missed").cast("long").alias("missed"),
        ) for t, s in rules
    ]))
    return one.select(rows.alias("_r")).select("_r.*")
