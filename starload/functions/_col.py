"""Accept column names or Column objects alike."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def try_cast(c, data_type: str) -> Column:
    """Cast that gives NULL instead of failing on text that does not convert."""
    return as_col(c).try_cast(data_type)
