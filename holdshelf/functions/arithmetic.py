"""Exact integer arithmetic with no floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit


def coalesce_zero(column: str) -> Column:
    """Replace nulls in ``column`` with 0, preserving the column name."""
    return coalesce(column, lit(0)).alias(column)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative ``dividend`` by a positive ``divisor``, rounding down."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative ``dividend`` by a positive ``divisor``, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a decimal wide enough for products of up to 38 digits."""
    return value.cast("decimal(38, 0)")


def fraction_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return exact sort keys for non-negative fractions with denominators below 10**18.

    The keys hold the integer part and 36 decimal places, enough to distinguish any two such
    fractions.
    """
    keys = [floor_div(numerator, denominator)]
    for _ in range(2):
        numerator = to_wide_decimal(numerator % denominator) * 10**18
        keys.append(floor_div(numerator, denominator))
    return keys
