"""Film reports: top directors and titles by gross, best titles per year by rating times votes.

Input: one row per film record with ``director``, ``title``, ``year``,
``rating``, ``votes`` and ``gross``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators.joins import join_on_groups
from sheetwise.operators.measures import filter_members, weighted
from sheetwise.operators.ranking import top_members, top_per_group


def top_directors(films: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` directors with the largest summed gross."""
    per_director = films.groupBy("director").agg(F.sum("gross").cast("bigint").alias("gross"))
    return top_members(per_director, "director", "gross", n)


def top_gross(films: DataFrame, n: int = 10) -> DataFrame:
    """Gross per (director, title) for the ``n`` highest-grossing titles."""
    pairs = films.groupBy("director", "title").agg(F.sum("gross").cast("bigint").alias("gross"))
    per_title = pairs.groupBy("title").agg(F.sum("gross").cast("bigint").alias("title_gross"))
    chosen = top_members(per_title, "title", "title_gross", n)
    # At most n titles: the broadcast side is bounded by the limit.
    return join_on_groups(pairs, F.broadcast(chosen), ["title"], "inner").select(
        "director", "title", "gross", "title_gross")


def best_titles(films: DataFrame, years: Sequence[int], k: int = 3) -> DataFrame:
    """Top ``k`` titles per year by mean ``rating * votes``, ties included."""
    kept = filter_members(films, "year", years)
    marks = kept.groupBy("year", "title").agg(
        F.avg("rating").alias("avg_rating"),
        weighted(F.col("rating"), F.col("votes"), "sum").alias("weighted"),
        weighted(F.col("rating"), F.col("votes"), "avg").alias("score"))
    return top_per_group(marks, "year", "score", k).select("year", "title", "avg_rating", "weighted", "score", "rank")
