"""Text predicates and cleaning expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions._col import as_col

# Characters stripped from both ends of a raw field: space and tab.
PAD = " \t"
# Characters stripped from both ends of a decoded message field.
MESSAGE_PAD = " \t\r\n"


def strip_pad(c, chars: str = PAD) -> Column:
    """Remove surrounding padding; plain ``trim`` would leave tabs in place."""
    return F.btrim(as_col(c), F.lit(chars))


def is_blank(c) -> Column:
    """True for NULL, empty and all-space-or-tab text."""
    c = as_col(c)
    return c.isNull() | (strip_pad(c) == F.lit(""))


def default_if_blank(c, default) -> Column:
    """A blank value becomes ``default`` (a literal or NULL); others pass through."""
    c = as_col(c)
    value = F.lit(default) if not isinstance(default, Column) else default
    return F.when(is_blank(c), value).otherwise(c)


def guarded_concat(a, b) -> Column:
    """``a || b`` unless either part is blank, in which case NULL."""
    a, b = as_col(a), as_col(b)
    return F.when(~is_blank(a) & ~is_blank(b), F.concat(a, b))


def composite_key(*parts, sep: str = "", suffix: str = "") -> Column:
    """Concatenate key parts; any NULL part makes the key NULL (unlike concat_ws)."""
    cols = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(as_col(p).cast("string"))
    if suffix:
        cols.append(F.lit(suffix))
    return F.concat(*cols)


def fallback_label(*cols, default: str = "NO VALUE") -> Column:
    """First non-NULL of the columns, else a constant label."""
    return F.coalesce(*[as_col(c) for c in cols], F.lit(default))


def decode_codes(c, mapping: dict, default=None, keep_others: bool = True) -> Column:
    """Recode exact values through ``mapping``; others pass through or become ``default``."""
    c = as_col(c)
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(c if keep_others else F.lit(default))


def normalize_flag(c, style: str = "stream") -> Column:
    """Normalise a flag.

    ``stream``: ``t`` gives ``y``, ``f`` gives ``n``, anything else NULL.
    ``batch``: exactly ``X`` gives ``Y``, anything else ``N``.
    """
    c = as_col(c)
    if style == "batch":
        return F.when(c == F.lit("X"), F.lit("Y")).otherwise(F.lit("N"))
    return F.when(c == F.lit("t"), F.lit("y")).when(c == F.lit("f"), F.lit("n"))


def classify_like(c, patterns: list[tuple[str, str]]) -> Column:
    """The first SQL LIKE pattern that matches gives the class; otherwise keep the value."""
    c = as_col(c)
    expr = None
    for pattern, value in patterns:
        expr = (F.when if expr is None else expr.when)(c.like(pattern), F.lit(value))
    return expr.otherwise(c)


def sanitize_text(c, max_len: int | None = None, unit_sep_to_space: bool = False) -> Column:
    """Each LF and each CR becomes ``$#$``; optionally U+001F becomes a space and the
    text is cut to ``max_len`` characters."""
    c = as_col(c)
    out = F.replace(F.replace(c, F.lit("\n"), F.lit("$#$")), F.lit("\r"), F.lit("$#$"))
    if unit_sep_to_space:
        out = F.replace(out, F.lit("\x1f"), F.lit(" "))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def flatten_for_text(c, chars: str = "\n\r\x01") -> Column:
    """Replace each of ``chars`` by a space, so a value fits on one delimited line."""
    out = as_col(c)
    for ch in chars:
        out = F.replace(out, F.lit(ch), F.lit(" "))
    return out


def clean_message_field(c) -> Column:
    """Strip spaces, tabs, CR and LF around a message field; the token ``NULL`` is NULL."""
    stripped = strip_pad(c, MESSAGE_PAD)
    return F.when(stripped != F.lit("NULL"), stripped)


def any_equals(cols, values) -> Column:
    """True when any of ``cols`` equals any of ``values`` exactly (NULL equals nothing)."""
    vals = [F.lit(v) for v in values]
    return reduce(lambda a, b: a | b, [as_col(c).isin(*vals) for c in cols]).eqNullSafe(F.lit(True))
