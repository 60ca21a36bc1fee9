"""Natural key to surrogate key lookups with sentinel keys.

A lookup never changes the row count: each dimension is reduced to one row per lookup
key (the lowest value) before a left join. An input that is NULL gets ``null_key`` and
an input without a match gets ``miss_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions._col import as_col
from starload.functions.text import strip_pad

# Sentinel keys of the stream lookups: NULL input and no match.
NULL_INPUT_KEY = -2
NO_MATCH_KEY = 0


def unique_dim(dim: DataFrame, key: Column, value: Column, name: str) -> DataFrame:
    """Reduce a dimension to one row per lookup key, keeping the lowest value."""
    return dim.where(key.isNotNull()).groupBy(key.alias(f"_lk_{name}")).agg(F.min(value).alias(f"_lv_{name}"))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left: Column | str,
    right: Column | str,
    value: Column | str,
    out: str,
    null_key: int | None = NULL_INPUT_KEY,
    miss_key: int | None = NO_MATCH_KEY,
    null_input: Column | None = None,
    small: bool = False,
) -> DataFrame:
    """Add ``out``: the lowest ``value`` of ``dim`` whose ``right`` equals ``left``.

    ``null_input`` (default: ``left`` is NULL) marks rows that get ``null_key``; rows
    with no match get ``miss_key``. ``small`` broadcasts a dimension of bounded size;
    otherwise adaptive execution picks the join from runtime sizes.
    """
    left, right, value = as_col(left), as_col(right), as_col(value)
    u = unique_dim(dim, right, value, out)
    if small:
        u = F.broadcast(u)
    probe = df.withColumn(f"_lp_{out}", left)
    joined = probe.join(u, F.col(f"_lp_{out}") == F.col(f"_lk_{out}"), "left")
    is_null = null_input if null_input is not None else F.col(f"_lp_{out}").isNull()
    found = F.col(f"_lv_{out}")
    result = F.when(is_null, F.lit(null_key)).otherwise(F.coalesce(found, F.lit(miss_key)))
    return joined.withColumn(out, result.cast("long")).drop(f"_lp_{out}", f"_lk_{out}", f"_lv_{out}")


def lookup_code(df: DataFrame, codes: DataFrame, domain: str, code: Column | str, out: str) -> DataFrame:
    """Look a code up in the shared code table: lowest ``code_key`` of ``domain`` whose
    code equals the value as text. NULL or empty input gives -2, no match 0."""
    c = as_col(code).cast("string")
    dim = codes.where(F.col("domain") == F.lit(domain))
    return lookup_key(df, dim, c, F.col("code"), F.col("code_key"), out,
                      null_input=c.isNull() | (c == F.lit("")), small=True)


def lookup_live(df: DataFrame, dim: DataFrame, left, right, value, out: str, deleted: str = "deleted") -> DataFrame:
    """``lookup_key`` where only dimension rows whose delete flag is exactly ``n`` match."""
    return lookup_key(df, dim.where(F.col(deleted) == F.lit("n")), left, right, value, out)


def company_aliases(companies: DataFrame) -> DataFrame:
    """Every alias of a company (code, name, short name, city), trimmed, with its id."""
    alias_cols = ["company", "name", "short_name", "city"]
    return companies.select(
        F.col("company_id"), F.col("company").alias("company_code"),
        F.explode(F.array(*[strip_pad(c) for c in alias_cols])).alias("alias"),
    ).where(F.col("alias").isNotNull())


def lookup_any_column(df: DataFrame, companies: DataFrame, text: Column | str, out: str = "company_id") -> DataFrame:
    """Company id of a free-text company field: the lowest id among companies with any
    alias equal to the text exactly. NULL or no match gives -2."""
    aliases = company_aliases(companies)
    return lookup_key(df, aliases, as_col(text), F.col("alias"), F.col("company_id"), out,
                      null_key=NULL_INPUT_KEY, miss_key=NULL_INPUT_KEY, small=True)


def item_name_key(c) -> Column:
    """Normalised configuration item name: trimmed and lower-cased."""
    return F.lower(strip_pad(c))


def email_key(c) -> Column:
    """Normalised email: trimmed and lower-cased."""
    return F.lower(strip_pad(c))
