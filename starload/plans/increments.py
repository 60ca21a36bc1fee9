"""Applying later deliveries of document headers to the loaded accounting transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import composite_key
from starload.plans import finance as fin
from starload.sources.versioned import VersionedTable


def split_deliveries(doc_headers: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """``first, later``: each document's earliest version if it changed before ``cutoff``, and all
    other versions. Copies of a version go with it."""
    earliest = doc_headers.groupBy(*fin.DOC_KEY).agg(F.min("changed_at").alias("_earliest"))
    marked = doc_headers.join(earliest, fin.DOC_KEY)
    first = (F.col("changed_at") == F.col("_earliest")) & (F.col("changed_at") < F.to_timestamp(F.lit(cutoff)))
    return marked.where(first).drop("_earliest"), marked.where(~first).drop("_earliest")


def load_transactions(table: VersionedTable, doc_headers: DataFrame, companies: DataFrame, fiscal_periods: DataFrame) -> int:
    """Load the transactions of a first delivery as the table's whole content."""
    rows = fin.accounting_transactions(doc_headers, companies, fiscal_periods)
    return table.replace(rows, _sources(rows, table.read()))


def apply_increment(table: VersionedTable, doc_headers: DataFrame, companies: DataFrame, fiscal_periods: DataFrame) -> int:
    """Let the newest delivered version of each document replace the loaded one.

    Documents whose newest version isn't posted leave the table; those that weren't delivered
    stay. Only partitions of source systems that gain, change or lose rows are written.
    """
    delivered = doc_headers.select(composite_key(*fin.DOC_KEY).alias("transaction_id")).distinct()
    new = fin.accounting_transactions(doc_headers, companies, fiscal_periods)
    touched = _sources(new, table.read().join(delivered, "transaction_id", "left_semi"))
    if not touched:
        return table.version()
    kept = table.read(only=touched).join(delivered, "transaction_id", "left_anti")
    return table.replace(kept.unionByName(new), touched)


def _sources(*rows: DataFrame) -> list[str]:
    """The source systems of some rows: a handful, as each is a partition."""
    found = set()
    for r in rows:
        found |= {x[0] for x in r.select("source_system").distinct().collect()}
    return sorted(found)


def transaction_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What happened to each transaction between two versions of the table."""
    columns = [c for c in before.columns if c != "transaction_id"]
    old = before.select("transaction_id", F.struct(*columns).alias("old"))
    new = after.select("transaction_id", F.struct(*columns).alias("new"))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed")
              .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated"))
    return old.join(new, "transaction_id", "full").select(
        "transaction_id", F.coalesce("new.source_system", "old.source_system").alias("source_system"), action.alias("action"))
