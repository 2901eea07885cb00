"""Exact numeric conversions.

Counts arrive as doubles and may be fractional or absurd; amounts are doubles
that must be summed without the partition-dependent rounding of floating
point.  Dollars therefore travel as decimals (exact to the cent) and become
doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# Amounts are held with 11 decimals, which a multiplier of a billion turns into whole
# cents; multipliers are decimal(10, 0).  Their product is rounded to the cent, and sums of it
# fit decimal(38, 2).  Amounts from 1e16 on don't fit and read as unknown (null).
AMOUNT_TYPE = "decimal(27,11)"
DOLLAR_TYPE = "decimal(31,2)"
MULTIPLIER_TYPE = "decimal(10,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_int(value: Column | str) -> Column:
    """Truncate a double toward zero into an int; null when it cannot be held.

    A value strictly between INT_MIN - 1 and INT_MAX + 1 truncates into range.
    NaN, infinities and null fail the test and give null.
    """
    v = _col(value)
    in_range = (v > F.lit(float(INT_MIN) - 1.0)) & (v < F.lit(float(INT_MAX) + 1.0))
    return F.when(in_range, v.cast("int"))


def exact_amount(amount: Column | str, multiplier: Column | str) -> Column:
    """``amount * multiplier`` as a decimal, rounded to the cent after multiplying.

    Null for null amounts and for those of 1e16 and more, which no damage reaches.
    """
    return (_col(amount).try_cast(AMOUNT_TYPE) * _col(multiplier).cast(MULTIPLIER_TYPE)).cast(DOLLAR_TYPE)


def strict_sum(value: Column | str) -> Column:
    """Sum that is null when any input value is null, as an unguarded sum in R is.

    Over an empty group it gives null as well, like ``sum``.
    """
    v = _col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def to_double(value: Column | str) -> Column:
    return _col(value).cast("double")
