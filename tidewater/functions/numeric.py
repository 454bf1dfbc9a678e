"""Numeric expressions: strict integer parsing, rounding, recoding and banding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str) -> tuple[Column, Column]:
    """Parse a text as a 32-bit integer the way a strict bulk loader does.

    Returns ``(value, ok)``. NULL and the empty text are valid and give NULL. Otherwise
    the text, with surrounding spaces trimmed, must be an optional minus sign and digits
    within the int range; anything else (``'34.5'``, ``'#N/A'``, ``'n/a'``) is not ok.
    """
    c = _c(col)
    trimmed = F.trim(c)
    parsed = F.when(trimmed.rlike(r"^-?[0-9]+\z"), trimmed.try_cast("int"))
    missing = c.isNull() | (c == "")
    ok = missing | parsed.isNotNull()
    return F.when(~missing, parsed).cast("int"), ok


def round_half_even(col: Column | str, scale: int = 2) -> Column:
    """Round half to even (banker's rounding), as Python's ``round`` is documented to."""
    return F.bround(_c(col), scale)


def div_round_half_away(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact ``round(numerator / denominator)`` with halves away from zero, for integer
    columns and a positive denominator; no floating point is involved."""
    n, d = _c(numerator).cast("long"), _c(denominator).cast("long")
    whole = F.call_function("div", F.lit(2) * F.abs(n) + d, F.lit(2) * d)
    return F.when(n >= 0, whole).otherwise(-whole).cast("long")


def negate_between(col: Column | str, lo: float, hi: float) -> Column:
    """Flip the sign of values strictly between ``lo`` and ``hi``; NULL stays NULL."""
    c = _c(col)
    return F.when((c > lo) & (c < hi), -c).otherwise(c)


def recode(col: Column | str, cases: Sequence[tuple[object, object]], default: object = None,
           keep_others: bool = False) -> Column:
    """First-match CASE over literal values. Unmatched values pass through when
    ``keep_others`` is set, else become ``default``."""
    c = _c(col)
    expr = None
    for match, value in cases:
        cond = c == F.lit(match)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = c if keep_others else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str], other: str) -> Column:
    """Label a value by the half-open band ``(edges[i], edges[i+1]]`` it falls in; the
    first band also includes its lower edge. Values outside every band and NULL get
    ``other``. With edges ``[16, 35, 70, 100]``: 16..35 young, 36..70 adult, 71..100
    retiree."""
    c = _c(col)
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per band")
    expr = F.when((c >= edges[0]) & (c <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((c > lo) & (c <= hi), F.lit(label))
    return expr.otherwise(F.lit(other))
