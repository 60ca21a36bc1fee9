"""Key-building expressions: per-source key ranges, key segments, checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions._col import as_col

# Width of a surrogate key range: the source code padded with zeros to 18 digits.
KEY_WIDTH = 18


def key_base(source) -> Column:
    """``rpad(source, 18, '0')`` read as a long, so each source owns its own key range.

    The value exceeds 2^53, so it stays a long and never passes through a double.
    """
    return F.rpad(as_col(source).cast("string"), KEY_WIDTH, "0").cast("long")


def unknown_key(source) -> Column:
    """Key of a source's unknown member: minus the source code."""
    return -as_col(source).cast("long")


def key_segment(c, sep: str, index: int) -> Column:
    """Part ``index`` (0-based) of a composite id split on a literal separator; NULL if absent."""
    import re

    return F.get(F.split(as_col(c), re.escape(sep)), index)


def row_checksum(*cols) -> Column:
    """MD5 over a length-prefixed encoding of the columns.

    Each field is written as ``<length>:<value>`` and NULL as ``~``, so ``("ab", "c")``
    and ``("a", "bc")`` differ and NULL differs from the empty string.
    """
    parts = []
    for c in cols:
        v = as_col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("~")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    return F.md5(F.concat_ws("|", *parts))


def bucket_of(*cols, buckets: int) -> Column:
    """Non-negative hash bucket of the key columns."""
    return F.pmod(F.xxhash64(*[as_col(c) for c in cols]), F.lit(buckets)).cast("int")
