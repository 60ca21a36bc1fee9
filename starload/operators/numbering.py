"""Dense surrogate keys without a single-task window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id`` leaves
gaps. Instead rows are range-partitioned on the order, sorted inside each partition,
numbered locally, and shifted by the row counts of the partitions before them. The
per-partition counts table has one row per partition, so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions._col import as_col
from starload.session import materialize

# Bits of monotonically_increasing_id holding the row position inside a partition.
_LOCAL_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_number(
    df: DataFrame,
    order: list,
    out: str = "n",
    group: list | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` (within each ``group`` when given).

    ``order`` holds column names or sort expressions (``F.col(c).desc()`` and so on) and
    must be a total order over the rows (within a group), so numbering does not depend
    on partitioning or task timing.

    The range-partitioned, position-tagged rows are materialised once (a reliable
    checkpoint) and both the per-partition counts and the numbered rows read them, so
    the input is computed once and both see the same partitions.
    """
    group = [as_col(g) for g in (group or [])]
    order = [as_col(o) for o in order]
    full = group + order
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *full).sortWithinPartitions(*full)
    tagged = ranged.withColumn("_dn_pid", F.spark_partition_id()).withColumn(
        "_dn_pos",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS),
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_dn_pid").agg(F.count(F.lit(1)).alias("_dn_cnt"))
    before = Window.orderBy("_dn_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_dn_pid", F.coalesce(F.sum("_dn_cnt").over(before), F.lit(0)).alias("_dn_off"))
    numbered = tagged.join(F.broadcast(offsets), "_dn_pid").withColumn(
        "_dn_global", F.col("_dn_off") + F.col("_dn_pos") + F.lit(1)
    )
    if not group:
        return numbered.withColumn(out, F.col("_dn_global").cast("long")).drop(
            "_dn_pid", "_dn_pos", "_dn_off", "_dn_global"
        )
    gnames = [f"_dn_g{i}" for i in range(len(group))]
    fnames = [f"_dn_f{i}" for i in range(len(group))]
    with_g = numbered
    for name, g in zip(gnames, group):
        with_g = with_g.withColumn(name, g)
    firsts = with_g.groupBy(*[F.col(g).alias(f) for g, f in zip(gnames, fnames)]).agg(
        F.min("_dn_global").alias("_dn_first"))
    cond = None
    for g, f in zip(gnames, fnames):
        c = F.col(g).eqNullSafe(F.col(f))
        cond = c if cond is None else cond & c
    joined = with_g.join(firsts, cond)
    result = joined.withColumn(out, (F.col("_dn_global") - F.col("_dn_first") + F.lit(1)).cast("long"))
    return result.drop("_dn_pid", "_dn_pos", "_dn_off", "_dn_global", "_dn_first", *gnames, *fnames)


def surrogate_keys(df: DataFrame, order: list, out: str, base: Column | int = 0, group: list | None = None) -> DataFrame:
    """Keys ``base + 1, base + 2, ...`` in ``order``; ``base`` may be a column such as a
    per-source key range."""
    numbered = dense_number(df, order, out="_sk_n", group=group)
    base_col = base if isinstance(base, Column) else F.lit(base).cast("long")
    return numbered.withColumn(out, (base_col + F.col("_sk_n")).cast("long")).drop("_sk_n")
