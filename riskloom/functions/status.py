"""Decoding of monthly credit statuses.

A monthly status is a string code: ``'0'`` no days past due, ``'1'`` to ``'5'``
increasing delinquency buckets, ``'C'`` closed and ``'X'`` unknown.  The
delinquency level is the integer value of a digit code and 0 for ``'C'`` and
``'X'``; the unknown flag is 1 exactly for ``'X'``.  Any other code cannot be
decoded and fails the job instead of silently becoming a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import ColumnLike, as_column

# Status codes that carry no delinquency and decode to level 0.
ZERO_LEVEL_CODES = ("X", "C")
# The status code meaning "status unknown".
UNKNOWN_CODE = "X"
# Codes of the standard status alphabet, used to set rows aside before decoding.
STANDARD_CODES = ("0", "1", "2", "3", "4", "5", "C", "X")

_DIGITS = r"\A[0-9]+\z"


def is_decodable(status: ColumnLike) -> Column:
    """True for a missing status, a zero-level code or a string of ASCII digits."""
    s = as_column(status)
    return s.isNull() | s.isin(*ZERO_LEVEL_CODES) | s.rlike(_DIGITS)


def delinquency_level(status: ColumnLike) -> Column:
    """Integer delinquency level; NULL for a missing status; raises on junk."""
    s = as_column(status)
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(s.isin(*ZERO_LEVEL_CODES), F.lit(0))
        .when(s.rlike(_DIGITS), s.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("undecodable monthly STATUS: "), s)).cast("int"))
    )


def unknown_flag(status: ColumnLike) -> Column:
    """1 if the status is exactly the unknown code, else 0 (never NULL)."""
    return as_column(status).eqNullSafe(F.lit(UNKNOWN_CODE)).cast("int")


def require_decodable(balance: DataFrame, status: str = "STATUS") -> None:
    """Fail fast if any row of ``balance`` holds a status that cannot be decoded.

    Jobs that only aggregate recent months prune old rows before decoding; this
    check scans the status column alone so that an undecodable code anywhere
    in the table still fails the job.  At most one row reaches the driver.
    """
    bad = balance.select(status).where(~is_decodable(status)).limit(1).collect()
    if bad:
        raise ValueError(f"undecodable monthly {status}: {bad[0][0]!r}")
