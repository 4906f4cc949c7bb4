"""Moments and least-squares slopes from exact integer power sums.

Delinquency levels are small integers, so a group's statistics can be built
from ``n`` and the power sums ``S1..S4`` (all BIGINT, summed map-side before
any shuffle).  With ``D = n*S2 - S1^2``:

* sample standard deviation  ``sqrt(D / (n (n - 1)))``
* population skewness        ``(n^2 S3 - 3 n S1 S2 + 2 S1^3) / D^1.5``
* population excess kurtosis ``(n^3 S4 - 4 n^2 S1 S3 + 6 n S1^2 S2 - 3 S1^4 - 3 D^2) / D^2``

The numerators are evaluated exactly in ``DECIMAL(38,0)`` and only the final
quotient is rounded, so a statistic that is mathematically zero comes out as
exactly zero.  That matters downstream, where a ratio of two statistics turns
a spurious ``1e-17`` into a huge number instead of 0 or an infinity.  If a
numerator would not fit in 38 digits (windows of hundreds of millions of
rows), the ``try_`` arithmetic yields NULL and the statistic is evaluated in
floating point around an integer pivot next to the mean instead, which keeps
cancellation small.  Whether such a numerator is zero is still told exactly: it
is if it leaves no remainder for any of nine primes, whose product is larger
than a numerator can be.

A window whose values are all equal (one value included) has ``D = 0``.  Its
skewness and kurtosis are 0 and -3 by default (the convention of the SciPy
releases the features were designed with) or NULL with
``degenerate="null"``.

The formulas are built as Spark SQL expression text over named columns and
evaluated in two projections (:func:`moment_terms`, then
:func:`moment_statistics`), so each exact term is computed once and the plan
is built with a handful of calls into the JVM.
"""

from __future__ import annotations

DECIMAL = "decimal(38,0)"

#: The nine largest primes below 2^31: products of two remainders fit in a BIGINT, and the product of all
#: (2^278) exceeds every numerator of BIGINT sums (2^258).
PRIMES = (
    2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549, 2147483543, 2147483497, 2147483489,
)


def _d(name: str) -> str:
    return f"CAST({name} AS {DECIMAL})"


def _mul(*terms: str) -> str:
    out = terms[0]
    for t in terms[1:]:
        out = f"try_multiply({out}, {t})"
    return out


def _add(a: str, b: str) -> str:
    return f"try_add({a}, {b})"


def _sub(a: str, b: str) -> str:
    return f"try_subtract({a}, {b})"


def _k(value: int) -> str:
    return f"CAST({value} AS {DECIMAL})"


def _rest(expression: str) -> str:
    return f"pmod({expression}, r.p)"


def _leaves_no_rest(numerator: str, prefix: str) -> str:
    """SQL: whether a numerator, written with the remainders ``r.n`` and ``r.s1..s4``, is exactly zero."""
    primes = ", ".join(f"{p}L" for p in PRIMES)
    rests = ", ".join(f"'{name}', pmod({prefix}{name}, p)" for name in ("n", "s1", "s2", "s3", "s4"))
    return f"forall(transform(array({primes}), p -> named_struct('p', p, {rests})), r -> {_rest(numerator)} = 0)"


def zero_tests(prefix: str) -> tuple[str, str]:
    """SQL: whether skewness and excess kurtosis of the sums ``{prefix}n`` and ``{prefix}s1..s4`` are exactly zero."""
    square = _rest("r.s1 * r.s1")
    inner = _rest(f"{_rest('r.n * r.s3')} - 3 * {_rest('r.s1 * r.s2')}")
    third = f"{_rest(f'r.n * {inner}')} + 2 * {_rest(f'r.s1 * {square}')}"
    inner = _rest(f"{_rest('r.n * r.s4')} - 4 * {_rest('r.s1 * r.s3')}")
    inner = _rest(f"{_rest(f'r.n * {inner}')} + 6 * {_rest(f'{square} * r.s2')}")
    d = _rest(f"{_rest('r.n * r.s2')} - {square}")
    fourth = f"{_rest(f'r.n * {inner}')} - 3 * {_rest(f'{square} * {square}')} - 3 * {_rest(f'{d} * {d}')}"
    return _leaves_no_rest(third, prefix), _leaves_no_rest(fourth, prefix)


def moment_terms(n: str, s1: str, s2: str, s3: str, s4: str, prefix: str) -> dict[str, str]:
    """First stage: exact numerators (Horner form) and pivot-centred sums.

    Returns SQL expressions for columns ``{prefix}d``, ``{prefix}num3``,
    ``{prefix}num4``, ``{prefix}nn1`` and ``{prefix}t1..t4``.
    """
    N, S1, S2, S3, S4 = (_d(x) for x in (n, s1, s2, s3, s4))
    s1sq = _mul(S1, S1)
    d = _sub(_mul(N, S2), s1sq)
    # n (n S3 - 3 S1 S2) + 2 S1^3
    num3 = _add(_mul(N, _sub(_mul(N, S3), _mul(_k(3), S1, S2))), _mul(_k(2), s1sq, S1))
    # n (n (n S4 - 4 S1 S3) + 6 S1^2 S2) - 3 S1^4
    num4 = _sub(
        _mul(N, _add(_mul(N, _sub(_mul(N, S4), _mul(_k(4), S1, S3))), _mul(_k(6), s1sq, S2))),
        _mul(_k(3), s1sq, s1sq),
    )
    nn1 = _mul(N, _sub(N, _k(1)))
    fn, f1, f2, f3, f4 = (f"CAST({x} AS DOUBLE)" for x in (n, s1, s2, s3, s4))
    a = f"round(try_divide({f1}, {fn}))"
    terms = {
        f"{prefix}d": d,
        f"{prefix}num3": num3,
        f"{prefix}num4": num4,
        f"{prefix}nn1": nn1,
        f"{prefix}t1": f"try_divide({f1} - {a} * {fn}, {fn})",
        f"{prefix}t2": f"try_divide({f2} - 2 * {a} * {f1} + {a} * {a} * {fn}, {fn})",
        f"{prefix}t3": f"try_divide({f3} - 3 * {a} * {f2} + 3 * {a} * {a} * {f1} - {a} * {a} * {a} * {fn}, {fn})",
        f"{prefix}t4": (
            f"try_divide({f4} - 4 * {a} * {f3} + 6 * {a} * {a} * {f2} - 4 * {a} * {a} * {a} * {f1}"
            f" + {a} * {a} * {a} * {a} * {fn}, {fn})"
        ),
    }
    return terms


def moment_statistics(n: str, vmin: str, vmax: str, prefix: str, degenerate: str = "zero") -> dict[str, str]:
    """Second stage: SQL for sample ``std``, population ``skew`` and excess ``kurt``.

    Reads the columns of :func:`moment_terms` with the same prefix, and the BIGINT sums
    ``{prefix}n`` and ``{prefix}s1..s4`` they were made of.  Empty groups give NULL for all three; std is NULL below two values.
    """
    if degenerate not in ("zero", "null"):
        raise ValueError("degenerate must be 'zero' or 'null'")
    p = prefix
    count = f"coalesce({n}, 0)"
    dd = f"CAST({p}d AS DOUBLE)"
    num4 = _sub(f"{p}num4", _mul(_k(3), f"{p}d", f"{p}d"))
    m2 = f"({p}t2 - {p}t1 * {p}t1)"
    m3 = f"({p}t3 - 3 * {p}t1 * {p}t2 + 2 * {p}t1 * {p}t1 * {p}t1)"
    m4 = f"({p}t4 - 4 * {p}t1 * {p}t3 + 6 * {p}t1 * {p}t1 * {p}t2 - 3 * {p}t1 * {p}t1 * {p}t1 * {p}t1)"
    fn = f"CAST({n} AS DOUBLE)"
    const_skew, const_kurt = ("0.0D", "-3.0D") if degenerate == "zero" else ("CAST(NULL AS DOUBLE)",) * 2
    no_skew, no_kurt = zero_tests(p)
    std = (
        f"CASE WHEN {count} < 2 THEN CAST(NULL AS DOUBLE)"
        f" WHEN {p}d IS NOT NULL AND {p}nn1 IS NOT NULL THEN sqrt({dd} / CAST({p}nn1 AS DOUBLE))"
        f" ELSE sqrt(greatest({m2}, 0.0D) * {fn} / ({fn} - 1)) END"
    )
    skew = (
        f"CASE WHEN {count} <= 0 THEN CAST(NULL AS DOUBLE)"
        f" WHEN {vmin} = {vmax} THEN {const_skew}"
        f" WHEN {p}num3 IS NOT NULL AND {p}d IS NOT NULL THEN CAST({p}num3 AS DOUBLE) / ({dd} * sqrt({dd}))"
        f" WHEN {no_skew} THEN 0.0D"
        f" ELSE {m3} / power({m2}, 1.5D) END"
    )
    kurt = (
        f"CASE WHEN {count} <= 0 THEN CAST(NULL AS DOUBLE)"
        f" WHEN {vmin} = {vmax} THEN {const_kurt}"
        f" WHEN {num4} IS NOT NULL AND {p}d IS NOT NULL THEN CAST({num4} AS DOUBLE) / ({dd} * {dd})"
        f" WHEN {no_kurt} THEN 0.0D"
        f" ELSE {m4} / ({m2} * {m2}) - 3.0D END"
    )
    return {"std": std, "skew": skew, "kurt": kurt}


def slope_terms(n: str, s1: str, sum_xy: str, prefix: str) -> dict[str, str]:
    """First stage of :func:`recency_slope`: exact numerator and denominator.

    With ``sum x = n(n-1)/2`` and ``sum x^2 = (n-1)n(2n-1)/6`` the slope of
    ``y`` on positions ``x = 0..n-1`` is ``(12 sum_xy - 6 S1 (n - 1)) / (n (n^2 - 1))``.
    """
    N, S1, XY = _d(n), _d(s1), _d(sum_xy)
    numerator = _sub(_mul(_k(12), XY), _mul(_k(6), S1, _sub(N, _k(1))))
    denominator = _mul(N, _sub(_mul(N, N), _k(1)))
    return {f"{prefix}slope_num": numerator, f"{prefix}slope_den": denominator}


def recency_slope(n: str, s1: str, sum_xy: str, prefix: str) -> str:
    """SQL for the least-squares slope; one value gives 0, none gives NULL."""
    p = prefix
    fn, f1, fxy = (f"CAST({x} AS DOUBLE)" for x in (n, s1, sum_xy))
    return (
        f"CASE WHEN coalesce({n}, 0) <= 0 THEN CAST(NULL AS DOUBLE)"
        f" WHEN {n} = 1 THEN 0.0D"
        f" WHEN {p}slope_num IS NOT NULL AND {p}slope_den IS NOT NULL"
        f" THEN CAST({p}slope_num AS DOUBLE) / CAST({p}slope_den AS DOUBLE)"
        f" ELSE (12.0D * {fxy} - 6.0D * {f1} * ({fn} - 1.0D)) / ({fn} * ({fn} * {fn} - 1.0D)) END"
    )
