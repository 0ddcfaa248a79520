"""Parsing cell text into numbers without letting odd text through.

``try_cast`` alone accepts ``NaN``, ``inf``, ``1d`` and overflowing exponents,
so a text pattern comes first and a finiteness check after.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Optionally signed integer text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_INF = float("inf")


def to_double(cell: Column) -> Column:
    """Trimmed cell read as a finite double, else NULL (``NA``, ``x``, ``1e309``)."""
    t = F.trim(cell)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(_INF)), v)


def to_long(cell: Column) -> Column:
    """Trimmed cell read as a BIGINT if it is integer text, else NULL."""
    t = F.trim(cell)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def rint6(x: Column) -> Column:
    """Rounds half to even at six decimals."""
    return F.rint(x * F.lit(1e6)) / F.lit(1e6)
