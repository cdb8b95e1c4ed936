"""Quadrant placement: split marks at the unweighted means of two axes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions.arithmetic import at_least, safe_ratio, steady_sum
from sheetwise.operators.joins import join_on_groups
from sheetwise.session import materialize


def quadrants(marks: DataFrame, axes: Mapping[str, tuple[str, str]], reuse: bool = True,
              pane: Sequence[str] = (), decimals: int | None = None) -> DataFrame:
    """Add the mean of each axis over all marks and a ``>=`` high flag per mark.

    ``axes`` maps a value column to ``(mean_name, flag_name)``.  Each mean is
    the unweighted mean over marks with a non-NULL value, computed once as a
    scalar subquery (one row, evaluated before the main plan) rather than by
    an unpartitioned window or a cross join; the flag is NULL for a NULL value.
    With ``reuse`` the marks are materialized first, so the raw rows are read
    and aggregated once for both the means and the marks.  ``pane`` names
    columns that split the marks into panes, each with means of its own.  With ``decimals``,
    values and means are compared as rounded to that many places.
    """
    if reuse:
        marks = materialize(marks)
    def high(value: str, mean: str) -> Column:
        if decimals is None:
            return at_least(F.col(value), F.col(mean))
        return F.round(F.col(value), decimals) >= F.round(F.col(mean), decimals)

    averages = [safe_ratio(steady_sum(F.col(col)), F.count(col)).alias(mean) for col, (mean, _) in axes.items()]
    if pane:
        out = join_on_groups(marks, marks.groupBy(*pane).agg(*averages), list(pane), "left")
        return out.withColumns({flag: high(col, mean) for col, (mean, flag) in axes.items()})
    means = marks.select(*averages)
    out = marks
    for col, (mean, flag) in axes.items():
        mean_value = means.select(mean).scalar()
        out = out.withColumn(mean, mean_value).withColumn(flag, high(col, mean))
    return out
