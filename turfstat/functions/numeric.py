"""Numeric expressions: report decimals, ratios and non-finite cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Every report ratio and total is a DECIMAL(16, 2).
DEC = DecimalType(16, 2)
# Wide decimal used to add money exactly before rounding to DEC.
EXACT = DecimalType(28, 10)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c) -> Column:
    """Round to 2 places, half away from zero, as DECIMAL(16, 2)."""
    return _col(c).cast(DEC)


def ratio(a, b) -> Column:
    """dec(dec(a) / dec(b)); NULL when b is 0 or NULL."""
    return F.try_divide(dec(a), dec(b)).cast(DEC)


def exact_sum(c) -> Column:
    """Sum of a money column as an exact decimal (each value taken at its decimal spelling)."""
    return F.sum(_col(c).cast(EXACT))


def mean_dec(value: Column, cond: Column) -> Column:
    """Exact mean of dec(value) over rows where ``cond`` holds and value is non-NULL."""
    picked = F.when(cond & value.isNotNull(), dec(value))
    return F.try_divide(F.sum(picked), F.count(picked).cast(DecimalType(20, 0)))


def is_non_finite(c) -> Column:
    c = _col(c)
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def null_non_finite(c) -> Column:
    """NaN and both infinities become NULL."""
    c = _col(c)
    return F.when(is_non_finite(c), F.lit(None)).otherwise(c)


def fill_zero_numeric(c, fractional: bool = True) -> Column:
    """NULL (and, for floating columns, NaN and infinities) become 0."""
    c = _col(c)
    if fractional:
        return F.when(c.isNull() | is_non_finite(c), F.lit(0.0)).otherwise(c)
    return F.coalesce(c, F.lit(0))
