"""Partitioned table writes: replace only the partitions present, or one named partition."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_dynamic(df: DataFrame, path: str, partitions: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``partitions``, replacing only the partitions present
    in ``df``; other partitions keep their files. Returns the table read back."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )
    return read_partitioned(df, path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole unpartitioned table. Returns the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_static(df: DataFrame, path: str, partition: dict[str, str]) -> DataFrame:
    """Replace exactly one named partition (``{"source_system": "2204103"}``).

    Only rows of that partition are written, whatever else ``df`` holds; the other
    partitions are untouched, and without such rows it ends up empty. Returns the table read back.
    """
    cond = reduce(lambda x, y: x & y, [F.col(k) == F.lit(v) for k, v in partition.items()])
    folder = "/".join([path, *(f"{k}={quote(str(v), safe=' ')}" for k, v in partition.items())])
    df.where(cond).drop(*partition).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return read_partitioned(df, path)


def read_partitioned(written: DataFrame, path: str) -> DataFrame:
    """Read a partitioned table back with the schema it was written with, so partition
    values such as source codes stay text instead of being inferred as numbers."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def materialize_lookup(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write a lookup in keyed form (clustered and sorted by its keys) so repeated
    lookups read compact, key-ordered files. Returns the table read back."""
    df.repartition(*keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
