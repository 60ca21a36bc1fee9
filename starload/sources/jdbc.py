"""Relational database connectors over JDBC.

These need a reachable database and its driver on the classpath; they are plain
``spark.read.jdbc`` / ``df.write.jdbc`` calls plus one keyed ``MERGE`` statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a whole table, split into ``partitions`` range reads on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "error", properties: dict | None = None) -> None:
    """Bulk-write a table; with ``mode="error"`` an existing table fails the write."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A keyed ``MERGE``: update every non-key column of matched rows, insert the rest."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_upsert(spark: SparkSession, df: DataFrame, url: str, target: str, keys: list[str], batch_id: int,
                properties: dict | None = None) -> None:
    """Stage a batch in a database table named after the batch, then apply one keyed
    merge; a retried batch re-stages the same rows and merges to the same result."""
    staging = f"{target}_stage_{batch_id}"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties or {})
    jvm = spark.sparkContext._jvm
    login = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        login.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, keys, df.columns))
        stmt.close()
    finally:
        conn.close()


def jdbc_extract(spark: SparkSession, url: str, manifest: list[dict], properties: dict | None = None) -> DataFrame:
    """Run each ``{"topic": ..., "sql": ...}`` entry of a manifest as a pushed-down
    subquery and tag its rows with the topic; rows are returned as text arrays so
    tables of different shapes stack into one frame of ``topic, fields``."""
    from pyspark.sql import functions as F

    out = None
    for entry in manifest:
        df = spark.read.jdbc(url, f"({entry['sql']}) extract_q", properties=properties or {})
        tagged = df.select(F.lit(entry["topic"]).alias("topic"),
                           F.array(*[F.col(c).cast("string") for c in df.columns]).alias("fields"))
        out = tagged if out is None else out.unionByName(tagged)
    return out
