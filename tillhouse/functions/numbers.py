"""Numeric helpers shared by the cleaning rules and the reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def round_to_integer(value: Column) -> Column:
    """Round half away from zero, returning null on 32-bit overflow."""
    return F.round(value).try_cast("int")


def clamp_non_negative(value: Column) -> Column:
    """Replace null and negative values with 0."""
    return F.when(value > 0, value).otherwise(0)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(value))


def sum_money(amount_col: str) -> Column:
    """Return the exact sum of amounts rounded to cents, treating null and non-finite values as 0.

    Floating-point sums depend on row order, so they are unsafe for ranking or detecting ties.
    A finite amount of 1e36 or more overflows the decimal type and fails the job.
    """
    value = F.col(amount_col)
    on_overflow = F.when(
        is_finite(value), F.raise_error(f"{amount_col} is too large to be money")
    )
    return total(F.coalesce(value.try_cast("decimal(38,2)"), on_overflow))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    operands = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))


def single_bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only bit `index` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), index.bitwiseAND(63).cast("int")
    )
