"""Cleaning of monthly finance exports: non-finite and missing numbers, missing text, text measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, DecimalType, StringType

from turfstat.functions.numeric import fill_zero_numeric

# A text measure, surrounding spaces removed: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def zero_fill(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """NULL, NaN and infinities in numeric columns become 0; NULL text becomes '0'.

    Dates and other types are left as they are.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(fill_zero_numeric(c).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (IntegralType, DecimalType)):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def cast_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    return df.withColumns({m: F.col(m).cast("double") for m in measures})


def present(c: Column, numeric: bool) -> Column:
    """A cell that is neither NULL nor NaN (infinities count as present)."""
    return c.isNotNull() & ~F.isnan(c) if numeric else c.isNotNull()


def parse_text_measure(c: Column) -> tuple[Column, Column]:
    """(value, is_bad) for a measure delivered as text: NULL is 0, else a plain decimal number."""
    t = F.trim(c)
    ok = F.regexp_like(t, F.lit(PLAIN_DECIMAL))
    value = F.when(c.isNull(), F.lit(0.0)).when(ok, t.try_cast("double"))
    return value, c.isNotNull() & ~ok