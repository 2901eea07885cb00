"""Column expressions used across the operators.  All are built-in Spark
expressions, so they run inside whole-stage generated code."""

from squall.functions.dates import parse_mdy_date, parse_mdy_timestamp
from squall.functions.numbers import (
    exact_amount,
    strict_sum,
    to_double,
    truncate_to_int,
)

__all__ = [
    "parse_mdy_timestamp",
    "parse_mdy_date",
    "truncate_to_int",
    "exact_amount",
    "strict_sum",
    "to_double",
]
