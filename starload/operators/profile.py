"""Column profiles: exact distinct and NULL counts, and cheap distinct estimates.

Both unpivot the table to ``(column_name, value)`` pairs so a single distinct
aggregate handles every column; map-side partial aggregation collapses repeated
values before the shuffle, so a column dominated by one value costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the entries of a distinct-count sketch. Up to that many values are
# counted exactly; beyond it the estimate's standard deviation is below 1%.
SKETCH_LOG_ENTRIES = 14


def _as_values(df: DataFrame, columns: list[str]) -> DataFrame:
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return text.unpivot([], columns, "column_name", "value")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL, and the table's row count."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(columns)],
    )
    stacked = agg.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("null_count")) for i, c in enumerate(columns)
        ])).alias("_s"),
    )
    return stacked.select("_s.column_name", F.col("_s.null_count").cast("long").alias("null_count"),
                          F.col("_rows").cast("long").alias("row_count"))


def distinct_value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value when present."""
    columns = columns or df.columns
    distinct = _as_values(df, columns).distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_count"))
    return null_counts(df, columns).join(distinct, "column_name").select(
        "column_name", "distinct_count", "null_count", "row_count")


def distinct_value_estimates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Estimated distinct non-NULL values and exact NULL counts per column, in one pass.

    A theta sketch counts exactly until it is full, so columns with few values get exact
    answers from the same sketch. An empty table gives zeros.
    """
    columns = columns or df.columns
    # grouping the unpivoted values keeps one sketch, not one per column, in a buffer
    value = F.concat(F.lit("="), F.col("value"))  # sketches leave out empty text
    found = _as_values(df, columns).groupBy("column_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LOG_ENTRIES)).cast("double").alias("estimate"),
        F.count_if(F.col("value").isNull()).alias("null_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("estimate", F.lit(0.0)).alias("estimate"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"))
