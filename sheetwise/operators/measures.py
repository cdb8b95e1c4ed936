"""Grouped measures: sums, means, weighted scores, rates, shares and layouts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions.arithmetic import safe_ratio


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def filter_members(df: DataFrame, column: str | Column, members: Iterable) -> DataFrame:
    """Keep rows whose value is exactly one of ``members``; NULL is never kept."""
    col = F.col(column) if isinstance(column, str) else column
    return df.where(col.isin(list(members)))


def filter_range(df: DataFrame, column: str | Column, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= value <= hi``."""
    col = F.col(column) if isinstance(column, str) else column
    return df.where(col.between(lo, hi))


def having_not_null(marks: DataFrame, measure: str) -> DataFrame:
    """Drop groups whose aggregate is NULL."""
    return marks.where(F.col(measure).isNotNull())


def group_measures(df: DataFrame, dims: str | Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """One row per combination of ``dims`` with the named aggregate ``measures``.

    NULL is a group of its own, as in SQL ``GROUP BY``.
    """
    return df.groupBy(*_cols(dims)).agg(*[expr.alias(name) for name, expr in measures.items()])


def group_sum(df: DataFrame, dims, cols: Sequence[str]) -> DataFrame:
    """Sum per group; a sum over only NULLs is NULL."""
    return group_measures(df, dims, {c: F.sum(c) for c in cols})


def group_avg(df: DataFrame, dims, cols: Sequence[str]) -> DataFrame:
    """Mean of non-NULL values per group."""
    return group_measures(df, dims, {c: F.avg(c) for c in cols})


def weighted(value: Column, weight: Column, how: str = "sum") -> Column:
    """SUM or AVG of ``value * weight`` over rows where both are non-NULL.

    Not divided by the total weight: this is the engagement score of the reports.
    """
    product = value.cast("double") * weight.cast("double")
    if how == "sum":
        return F.sum(product)
    if how == "avg":
        return F.avg(product)
    raise ValueError(f"unknown weighting {how!r}")


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """``sum(numerator) / sum(denominator)``, NULL when the divisor sums to 0."""
    return safe_ratio(F.sum(numerator), F.sum(denominator))


def guarded_ratio(numerator: Column, denominator: Column, guard: Column) -> Column:
    """NULL when ``sum(guard) == 0``, else :func:`ratio_of_sums`.

    A NULL guard sum does not count as 0.
    """
    return F.when(F.sum(guard) == 0, F.lit(None).cast("double")).otherwise(ratio_of_sums(numerator, denominator))


def summed_rate(numerator: Column, exposure: Column, per: float = 9.0) -> Column:
    """Sum of row-level ``numerator * per / exposure``; rows with zero exposure add NULL."""
    return F.sum(safe_ratio(numerator.cast("double") * F.lit(per), exposure))


def outcome_shares(parts: Mapping[str, Column], total: Column, rest: str = "other") -> dict[str, Column]:
    """Each part's share of ``total`` plus the unclamped remainder ``1 - sum(shares)``.

    Returns aggregate columns keyed by name; the remainder is NULL when any share is.
    """
    denominator = F.sum(total)
    shares = {name: safe_ratio(F.sum(col), denominator) for name, col in parts.items()}
    remainder = F.lit(1.0)
    for share in shares.values():
        remainder = remainder - share
    shares[rest] = remainder
    return shares


def distinct_members(df: DataFrame, dim: str) -> DataFrame:
    """The values a dimension takes (NULL included when present)."""
    return df.select(dim).distinct()


def crosstab(df: DataFrame, rows: str | Sequence[str], column: str, values: Sequence,
             measure: Column, name: str = "{}") -> DataFrame:
    """Lay a measure out with one column per listed value of ``column``.

    The value list is explicit, so Spark needs no extra pass to discover it;
    rows whose ``column`` is not listed are ignored but their row keys still
    appear with NULLs.
    """
    pivoted = df.groupBy(*_cols(rows)).pivot(column, list(values)).agg(measure)
    return pivoted.withColumnsRenamed({str(v): name.format(v) for v in values})


def measures_long(marks: DataFrame, ids: Sequence[str], measures: Sequence[str],
                  name: str = "measure", value: str = "value") -> DataFrame:
    """Several measures as (name, value) rows, values cast to double."""
    casted = marks.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return casted.unpivot(list(ids), list(measures), name, value)


def weighted_score(df: DataFrame, dims, value: str, weight: str, how: str = "sum", name: str = "score") -> DataFrame:
    """Per group, SUM or AVG of ``value * weight`` (the engagement score)."""
    return group_measures(df, dims, {name: weighted(F.col(value), F.col(weight), how)})


def by_member(rows: DataFrame, members: str, name: str) -> DataFrame:
    """Rows with a list of members, once for each distinct member as ``name``.

    Members are trimmed, and empty ones ignored; a row without any comes once, with NULL.  Measures added up over
    one member are right, but a row counts in each of its members, so totals over all members are not.
    """
    listed = F.array_distinct(F.filter(F.transform(F.col(members), lambda m: F.trim(m)), lambda m: m != ""))
    return rows.select("*", F.explode_outer(listed).alias(name))
