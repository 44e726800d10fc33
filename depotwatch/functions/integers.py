"""Exact integer arithmetic that avoids floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Return ``value // divisor``, rounding toward negative infinity as in Python."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def bit_length(value: Column) -> Column:
    """Return the number of binary digits in a non-negative integer, or 1 for zero."""
    return F.length(F.bin(value))


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def buckets_between(start: Column, end: Column, width: int) -> Column:
    """Return an array of the indices of all ``width``-sized buckets overlapping ``start`` to ``end``, inclusive."""
    return F.sequence(floor_div(start, width), floor_div(end, width))
