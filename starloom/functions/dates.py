"""Year arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decade(year: str | Column) -> Column:
    """Decade label: floor(year / 10) * 10 followed by 's' (2019 -> '2010s')."""
    col = F.col(year) if isinstance(year, str) else year
    return F.concat((F.floor(col / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def age(year: str | Column, as_of_year: int) -> Column:
    """Age in whole years against a fixed year of reference."""
    col = F.col(year) if isinstance(year, str) else year
    return (F.lit(as_of_year) - col).cast("int")
