"""Chocolate bar reports: summed ratings by maker location, bean type, cocoa percent and origin.

Input: one row per bar with ``location``, ``bean``, ``origin``,
``cocoa_percent`` and ``rating``.  Ratings are summed, not averaged, as the
report is defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sheetwise.functions.formatting import format_whole_percent
from sheetwise.operators.measures import filter_members


def _summed(bars: DataFrame, dim: str) -> DataFrame:
    return bars.groupBy(dim).agg(F.sum(F.col("rating").cast("double")).alias("total_rating"))


def by_location(bars: DataFrame) -> DataFrame:
    """Summed rating per maker location (NULL is one location)."""
    return _summed(bars, "location")


def by_bean(bars: DataFrame, members: Sequence[str]) -> DataFrame:
    """Summed rating per bean type, for the listed bean types only."""
    return _summed(filter_members(bars, "bean", members), "bean")


def by_percent(bars: DataFrame) -> DataFrame:
    """Summed rating per exact cocoa percentage, shown as a whole percent."""
    summed = _summed(bars, "cocoa_percent")
    return summed.select("cocoa_percent", format_whole_percent(F.col("cocoa_percent")).alias("percent_text"),
                         "total_rating")


def by_origin(bars: DataFrame) -> DataFrame:
    """Summed rating per broad bean origin."""
    return _summed(bars, "origin")
