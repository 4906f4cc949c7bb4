"""Arithmetic with explicit rules for missing values and zero denominators.

Spark in ANSI mode raises on a zero divisor and ``try_divide`` turns every
zero divisor into NULL.  Feature tables need a third behaviour: a non-zero
value over zero is an infinity with the numerator's sign, ``0 / 0`` and any
missing operand are missing.  All helpers return plain Spark ``Column``
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

POSITIVE_INFINITY = float("inf")
NEGATIVE_INFINITY = float("-inf")


def as_column(value: ColumnLike) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: ColumnLike, denominator: ColumnLike, offset: float | None = None) -> Column:
    """``numerator / (denominator + offset)`` as a double.

    A non-zero numerator over zero gives +/-Infinity by the numerator's sign;
    ``0 / 0`` and a missing operand give NULL.  NaN is never produced.
    """
    a = as_column(numerator).cast("double")
    b = as_column(denominator).cast("double")
    if offset is not None:
        b = F.lit(offset).cast("double") + b
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(POSITIVE_INFINITY))
        .when(a < 0, F.lit(NEGATIVE_INFINITY))
    )


def fraction(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Like :func:`ratio`, but ``0 / 0`` and missing operands give 0.0."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def difference(left: ColumnLike, right: ColumnLike) -> Column:
    """``left - right``; NULL if either side is missing."""
    return as_column(left) - as_column(right)


def weighted_sum(weights: dict[str, float]) -> Column:
    """Sum of ``column * weight``, evaluated left to right; NULL if any input is."""
    terms = [as_column(name) * F.lit(weight) for name, weight in weights.items()]
    return reduce(lambda acc, term: acc + term, terms)


def product(columns: list[ColumnLike]) -> Column:
    """Product of the columns, left to right; NULL if any factor is."""
    return reduce(lambda acc, term: acc * term, [as_column(c) for c in columns])


def flag_below(value: ColumnLike, threshold: float) -> Column:
    """1 if ``value < threshold`` else 0; a missing value compares false."""
    return F.coalesce((as_column(value) < F.lit(threshold)).cast("int"), F.lit(0))


def flag_equal(value: ColumnLike, target: str | int | float) -> Column:
    """1 if ``value == target`` else 0; a missing value compares false."""
    return as_column(value).eqNullSafe(F.lit(target)).cast("int")


def is_missing(value: ColumnLike) -> Column:
    """True when the value is NULL; never NULL itself."""
    return as_column(value).isNull()


def nan_to_null(value: ColumnLike) -> Column:
    """Read a floating-point NaN as a missing value."""
    return F.nanvl(as_column(value), F.lit(None).cast("double"))
