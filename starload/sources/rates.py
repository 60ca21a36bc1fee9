"""The staged exchange-rate file: text fields to typed rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions._col import try_cast

from starload.functions.money import RATE
from starload.functions.temporal import parse_date
from starload.functions.text import strip_pad

RATE_COLUMNS = [
    "rate_type", "from_ccy", "to_ccy", "ratio", "valid_from", "valid_to", "rate", "factor",
    "factor_from", "factor_to", "derived_rate",
]


def load_rates(raw: DataFrame) -> DataFrame:
    """Trim the codes, parse four ``yyyy-MM-dd`` dates and four decimals; anything that
    does not parse becomes NULL. Negative and repeated rates are kept."""
    out = []
    for c in RATE_COLUMNS:
        if c in ("rate_type", "from_ccy", "to_ccy"):
            out.append(strip_pad(c).alias(c))
        elif c in ("valid_from", "valid_to", "factor_from", "factor_to"):
            out.append(parse_date(c).alias(c))
        else:
            out.append(try_cast(F.col(c), RATE).alias(c))
    return raw.select(*out)
