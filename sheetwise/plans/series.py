"""Paired daily series reports: relative trend, validity, classes, normalising, representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators import series as ops
from sheetwise.operators.ranking import pick_preferred

# Preference among classes of a series, best first.
CLASS_ORDER = ("epic", "unexpected", "neutral")


def relative_trend(series: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per user: days, slopes of ``a`` and ``b`` on the day position, and their ratio."""
    return ops.relative_trend(series, "user_id", "day", scale=scale).select(
        "user_id", "days", "slope_a", "slope_b", "ratio")


def validity(series: DataFrame, lo: float = 0.0, hi: float = 50000.0) -> DataFrame:
    """Per user: steps, out of bounds and invalid flags."""
    return ops.series_validity(series, "user_id", lo=lo, hi=hi).select("user_id", "steps", "out_of_bounds", "invalid")


def classify(series: DataFrame, lo: float = 0.0, hi: float = 50000.0) -> DataFrame:
    """Per valid user series: lead changes, first change and the overlapping class flags."""
    return ops.classify_series(series, "user_id", "day", lo=lo, hi=hi)


def normalized(series: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per user and day: ``a`` and ``a`` divided by its value on the user's last day."""
    out = ops.normalize_to_last(series, "user_id", "day", "a", scale)
    return out.select("user_id", "day", "a", "normalized")


def preferred_per_group(classified: DataFrame, members: DataFrame, member_key: str, group: str) -> DataFrame:
    """Per group, one representative series: best class first, then the lowest user id.

    ``members`` maps ``member_key`` (the series' user) to ``group``; a member
    listed twice counts in each group it has.  Groups without a classed
    series get no row.
    """
    cls = (F.when(F.col("epic"), F.lit("epic")).when(F.col("unexpected"), F.lit("unexpected"))
           .when(F.col("neutral"), F.lit("neutral")))
    classed = classified.select("user_id", cls.alias("class")).where(F.col("class").isNotNull())
    linked = classed.join(members.select(F.col(member_key).alias("user_id"), group), "user_id", "inner")
    priority = F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), F.col("class"))
    return pick_preferred(linked, group, priority, "user_id", ["user_id", "class"])
