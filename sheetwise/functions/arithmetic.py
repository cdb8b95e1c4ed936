"""Ratios, linear rescaling and parameter-chosen measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rescale(value: Column, from_range: tuple[float, float], to_range: tuple[float, float]) -> Column:
    """Map ``value`` linearly from ``from_range`` onto ``to_range``, without clamping."""
    (f_lo, f_hi), (t_lo, t_hi) = from_range, to_range
    if f_hi == f_lo:
        raise ValueError("from_range must not be empty")
    factor = (t_hi - t_lo) / (f_hi - f_lo)
    return F.lit(float(t_lo)) + (value.cast("double") - F.lit(float(f_lo))) * F.lit(factor)


def capped_ratio(numerator: Column, denominator: Column, lo: float, hi: float) -> Column:
    """Ratio held within ``[lo, hi]``; a NULL ratio is never replaced by a bound."""
    ratio = safe_ratio(numerator, denominator)
    return (F.when(ratio.isNull(), F.lit(None).cast("double"))
            .when(ratio < lo, F.lit(float(lo)))
            .when(ratio > hi, F.lit(float(hi)))
            .otherwise(ratio))


def choose_measure(choice: str | Column, options: Mapping[str, Column]) -> Column:
    """The option named by ``choice`` as double; an unknown choice gives NULL (no ELSE)."""
    chosen = choice if isinstance(choice, Column) else F.lit(choice)
    expr = None
    for label, column in options.items():
        branch_value = column.cast("double")
        expr = F.when(chosen == label, branch_value) if expr is None else expr.when(chosen == label, branch_value)
    if expr is None:
        return F.lit(None).cast("double")
    return expr


def derive(df, exprs):
    """Add named row calculations in order, so a later one may use an earlier one.

    ``exprs`` maps a name to a Column or to a function of the DataFrame built
    so far returning a Column.
    """
    out = df
    for name, expr in exprs.items():
        out = out.withColumn(name, expr(out) if callable(expr) else expr)
    return out


def round_half_up(value: Column) -> Column:
    """Round to the nearest whole number, halves up (``floor(x + 0.5)``)."""
    return F.floor(value + F.lit(0.5))


def truncate(value: Column) -> Column:
    """Drop the fraction toward zero, as a whole number."""
    return value.cast("bigint")


def at_least(value: Column, mark: Column) -> Column:
    """``value >= mark``, where a difference that rounding alone can make counts as equal.

    A mean of equal values can come out a little above them, depending on how
    the rows were partitioned; they still count as reaching it.
    """
    return value >= mark - F.lit(1e-12) * F.abs(mark)


def steady_sum(value: Column) -> Column:
    """Sum of numbers that doesn't depend on the order of the rows.

    They are added as decimals with 18 places, so a mean of very many equal values is again that value.  Numbers
    too large or all too small for that are added as doubles.
    """
    number = value.cast("double")
    exact = number.try_cast("decimal(38,18)")
    fits = (F.count(exact) == F.count(number)) & (F.max(F.abs(number)) >= 1e-6)
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(number))
