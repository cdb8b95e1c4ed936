"""Display formats of the reports: whole dollars and whole percentages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def format_dollars(amount: Column) -> Column:
    """Whole dollars with ``,`` between groups of three digits: ``-$1,234``, ``$0``.

    NULL stays NULL.  The amount is rounded to a whole number first.
    """
    whole = F.round(amount, 0).cast("decimal(38,0)")
    digits = F.format_number(F.abs(whole), 0)
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNotNull(), F.concat(sign, F.lit("$"), digits))


def format_whole_percent(fraction: Column) -> Column:
    """A fraction shown as a whole percent: 0.56 is ``56%``, 1.0 is ``100%``."""
    whole = F.round(fraction * 100, 0).cast("bigint")
    return F.when(fraction.isNotNull(), F.concat(whole.cast("string"), F.lit("%")))


def format_measure(value: Column, style: str) -> Column:
    """Format a measure for display: ``dollars`` (``-$1,234``) or ``percent`` (``56%``)."""
    if style == "dollars":
        return format_dollars(value)
    if style == "percent":
        return format_whole_percent(value)
    raise ValueError(f"unknown format style {style!r}")
