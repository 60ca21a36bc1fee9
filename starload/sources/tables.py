"""Reading the raw input tables of a load from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw calendar: every field is text, bound by name.
FISCAL_PERIODS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in [
        "period_id", "source_system", "period_no", "period_type", "period_name", "description",
        "start_ts", "end_ts", "fiscal_year", "year_start", "half", "quarter", "month", "variant",
    ]
])

# Staged rate file: every field is text.
FX_RATES_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in [
        "rate_type", "from_ccy", "to_ccy", "ratio", "valid_from", "valid_to", "rate", "factor",
        "factor_from", "factor_to", "derived_rate",
    ]
])

# Consumed messages of the change topics.
CHANGE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_ts", T.TimestampType()),
])

EXPLICIT_SCHEMAS = {
    "fiscal_periods": FISCAL_PERIODS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "change_messages": CHANGE_MESSAGES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; raw text tables use their explicit schema."""
    reader = spark.read
    if name in EXPLICIT_SCHEMAS:
        reader = reader.schema(EXPLICIT_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, folder).ledger_items``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def scan_partition(spark: SparkSession, path: str, source: str, column: str = "source_system") -> DataFrame:
    """One source system's slice of a table partitioned by source; the equality on the
    partition column prunes the other partitions' files."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).where(F.col(column) == F.lit(source))


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None,
            params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over named intermediate results."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})
