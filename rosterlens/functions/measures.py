"""Shared Column expressions for roster measures.

Every rounded measure in the reports is a ratio of exact quantities (a decimal
or integer sum over a count). Rounding a double such as ``23 / 80 * 100`` can
land on the wrong side of a half, and Spark's ``avg`` of a decimal rounds its
own result before a report rounds it again. These helpers keep the numerator
and denominator exact and round once, half away from zero, so the result is
the decimal answer a person would write down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names as stored in the calendar, Monday first, numbered 1 to 7.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_quotient(a: Column, b: Column) -> Column:
    """Integral quotient ``floor(a / b)`` of two non-negative exact numbers, as long.

    Spark's ``/`` turns integers into doubles, which are exact up to 2**53 only.
    """
    return F.call_function("div", a, b)


def round_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as double.

    Both sides must be exact (integral or decimal) and the denominator
    non-negative. NULL when either is NULL or the denominator is zero.
    """
    n = _col(numerator)
    d = _col(denominator)
    p = 10**places
    # floor((2|n|p + d) / 2d) is |n|/d rounded half up, in exact arithmetic.
    magnitude = exact_quotient(F.abs(n) * (2 * p) + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(float(p)))


def exact_mean(c: Column | str, places: int) -> Column:
    """Aggregate: mean of the non-NULL values of an exact column, rounded once."""
    x = _col(c)
    return round_ratio(F.sum(x), F.count(x), places)


def pct(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return round_ratio(_col(part) * 100, whole, places)


def count_true(c: Column | str) -> Column:
    """Aggregate: rows where a boolean is true (NULL counts as not true), as long."""
    return F.count_if(F.coalesce(_col(c), F.lit(False))).cast("long")


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Aggregate: population Pearson r over rows where both are non-NULL.

    NULL with fewer than two such rows or when either side is constant, where
    the built-in ``corr`` divides by zero.
    """
    ys, xs = _col(y).cast("double"), _col(x).cast("double")
    return F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))


def weekday_number(day_name: Column | str) -> Column:
    """1 for Monday through 7 for Sunday, matched exactly; NULL otherwise."""
    pairs = []
    for i, name in enumerate(WEEKDAYS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(day_name))


def exact_std(n: Column | str, s1: Column | str, s2: Column | str, sample: bool) -> Column:
    """Standard deviation from exact moments: count, sum and sum of squares.

    The variance ``(n*s2 - s1^2) / (n^2)`` (or ``n(n-1)`` for the sample form)
    is formed from exact integers before the square root, so pooled partial
    moments give the same answer however the rows were split.
    """
    cnt, a, b = (_col(c).cast("decimal(38,0)") for c in (n, s1, s2))  # 64-bit products overflow from sums of 3e9 on
    num = (cnt * b - a * a).cast("double")
    den = (cnt * (cnt - 1) if sample else cnt * cnt).cast("double")
    ok = (cnt > 1) if sample else (cnt > 0)
    return F.when(ok, F.sqrt(F.greatest(num, F.lit(0.0)) / den))


def sql_round_ratio(numerator: str, denominator: str, places: int) -> str:
    """SQL text of ``round_ratio`` for engines with integral ``//`` on integers (DuckDB).

    Both operands must be integral expressions; scale decimals to integers first.
    """
    p = 10**places
    n, d = f"({numerator})", f"({denominator})"
    return f"(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) * {p} + {d}) // (2 * {d})) / {p}.0 END)"
