"""Ranks, top-N members, top-k per group, preferred picks and manual orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.operators.joins import join_on_groups

# Scores are compared after rounding so that floating-point summation order
# cannot split a tie.
SCORE_DECIMALS = 6


def compare_key(score: str | Column, decimals: int = SCORE_DECIMALS) -> Column:
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, decimals)


def rank_within(marks: DataFrame, partition: str | Sequence[str], score: str,
                name: str = "rank", decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Descending SQL rank of ``score`` within ``partition``; ties share a rank and leave gaps.

    Marks with a NULL score get no rank and are dropped first.
    """
    parts = [partition] if isinstance(partition, str) else list(partition)
    window = Window.partitionBy(*parts).orderBy(compare_key(score, decimals).desc())
    return marks.where(F.col(score).isNotNull()).withColumn(name, F.rank().over(window).cast("bigint"))


def top_per_group(marks: DataFrame, group: str | Sequence[str], score: str, k: int,
                  name: str = "rank", decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Marks ranked 1..k within their group, ties included (so possibly more than k rows).

    The filter on the rank lets Spark run a partial group limit before the
    shuffle, so each map task forwards at most the top k (with ties) per group.
    """
    return rank_within(marks, group, score, name, decimals).where(F.col(name) <= k)


def best_within(marks: DataFrame, entity: str | Sequence[str], score: str,
                decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Marks ranked first within their ``entity`` (rank 1 along the other axis).

    A mark has rank 1 exactly when its compared score equals the entity's best,
    so this is an aggregate and a join rather than a window: a very common
    entity is reduced map-side instead of being sorted in one task.
    """
    ents = [entity] if isinstance(entity, str) else list(entity)
    key = compare_key(score, decimals)
    scored = marks.where(F.col(score).isNotNull()).withColumn("_cmp", key)
    best = scored.groupBy(*ents).agg(F.max("_cmp").alias("_best"))
    joined = join_on_groups(scored, best, ents, "inner").where(F.col("_cmp") == F.col("_best"))
    return joined.select(*marks.columns)


def top_members(aggregated: DataFrame, member: str | Sequence[str], by: str | Column, n: int,
                descending: bool = True) -> DataFrame:
    """The ``n`` best members of an aggregated table.

    NULL measures sort last and ties go to the member ascending (NULL member
    last).  Planned as a take-ordered (per-partition top-n, then merge), so
    only ``n`` rows per task travel.
    """
    members = [member] if isinstance(member, str) else list(member)
    by_col = F.col(by) if isinstance(by, str) else by
    order = by_col.desc_nulls_last() if descending else by_col.asc_nulls_last()
    return aggregated.orderBy(order, *[F.col(m).asc_nulls_last() for m in members]).limit(n)


def keep_members(df: DataFrame, chosen: DataFrame, member: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose member is among ``chosen`` (a top-N list), NULL matching NULL.

    ``chosen`` comes from :func:`top_members`, so it has at most N rows and is
    broadcast.
    """
    members = [member] if isinstance(member, str) else list(member)
    return join_on_groups(df, F.broadcast(chosen.select(*members)), members, "left_semi")


def with_group_total(marks: DataFrame, dim: str, measure: str, name: str) -> DataFrame:
    """Add each group's total of ``measure`` (the key to sort a dimension by its total)."""
    totals = marks.groupBy(dim).agg(F.sum(measure).alias(name))
    return join_on_groups(marks, totals, [dim], "left")


def sort_by_measure(marks: DataFrame, dim: str, measure: str, descending: bool = False) -> DataFrame:
    """Order rows by their group's total of ``measure``, then by ``dim``."""
    with_total = with_group_total(marks, dim, measure, "_total")
    order = F.col("_total").desc_nulls_last() if descending else F.col("_total").asc_nulls_last()
    return with_total.orderBy(order, F.col(dim).asc_nulls_last()).drop("_total")


def manual_place(dim: str, order: Sequence) -> Column:
    """Place of a member in an explicit order, from 1; members that aren't listed, NULL included, share the place after the last."""
    found = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(dim))
    return F.coalesce(F.nullif(found, F.lit(0)), F.lit(len(order) + 1)).cast("int")


def sort_manual(marks: DataFrame, dim: str, order: Sequence) -> DataFrame:
    """Order by an explicit member list; unlisted members come last."""
    return marks.orderBy(manual_place(dim, order), F.col(dim).asc_nulls_last())


def pick_preferred(candidates: DataFrame, key: str | Sequence[str], priority: Column,
                   tie_break: str, keep: Sequence[str]) -> DataFrame:
    """Per key, the candidate with the lowest ``priority``, ties to the lowest ``tie_break``.

    One aggregate with ``min_by`` over a (priority, tie) struct: reduced
    map-side, so a key with many candidates never sits whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(priority.alias("p"), F.col(tie_break).alias("t"), *[F.col(c) for c in keep])
    best = candidates.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def best_period(marks: DataFrame, entity: str | Sequence[str], score: str,
                decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Periods ranked first within their entity: the rank formula along the other axis."""
    return best_within(marks, entity, score, decimals)
