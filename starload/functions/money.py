"""Rate and amount expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions._col import as_col

RATE = "decimal(18,9)"
AMOUNT = "decimal(18,2)"
DERIVED_AMOUNT = "decimal(38,6)"


def identity_rate(rate, from_ccy, to_ccy, only_if_missing: bool = False) -> Column:
    """Rate 1 for equal currencies.

    With ``only_if_missing`` the rule applies only to a NULL or zero rate; otherwise
    equal currencies always give 1.
    """
    rate, a, b = as_col(rate), as_col(from_ccy), as_col(to_ccy)
    one = F.lit(1).cast(RATE)
    same = (a == b).eqNullSafe(F.lit(True))
    if only_if_missing:
        return F.when(same & (rate.isNull() | (rate == 0)), one).otherwise(rate).cast(RATE)
    return F.when(same, one).otherwise(rate).cast(RATE)


def invert_negative_rate(rate, absolute: bool = False) -> Column:
    """A negative (indirectly quoted) rate r becomes 1/r, rounded half up to 9 places.

    The inverted rate stays negative unless ``absolute`` is set.
    """
    r = as_col(rate)
    inv = F.round(F.try_divide(F.lit(1), r), 9)
    if absolute:
        inv = F.abs(inv)
    return F.when(r < 0, inv).otherwise(r).cast(RATE)


def times_rate(amount, rate) -> Column:
    """Exact product rounded half up to 6 places; a NULL factor gives NULL."""
    return F.round(as_col(amount).cast("decimal(18,2)") * as_col(rate).cast(RATE), 6).cast(DERIVED_AMOUNT)


def missing_or_zero(c) -> Column:
    c = as_col(c)
    return c.isNull() | (c == 0)


def derive_amounts(local_amt, txn_amt, group_amt, txn_to_local, txn_to_group, local_to_group):
    """Derived group and local amounts.

    Group: when the stated group amount is missing or 0, local times local-to-group if
    local is non-zero, else transaction times transaction-to-group. Local: when the
    stated local amount is missing or 0, transaction times transaction-to-local.
    Otherwise the derived value is NULL.
    """
    local_amt, txn_amt, group_amt = as_col(local_amt), as_col(txn_amt), as_col(group_amt)
    group = F.when(
        missing_or_zero(group_amt),
        F.when(~missing_or_zero(local_amt), times_rate(local_amt, local_to_group)).otherwise(
            times_rate(txn_amt, txn_to_group)
        ),
    ).cast(DERIVED_AMOUNT)
    local = F.when(missing_or_zero(local_amt), times_rate(txn_amt, txn_to_local)).cast(DERIVED_AMOUNT)
    return group, local
