"""Box-plot summaries: quartiles, whiskers and outliers per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators.joins import join_on_groups

BOX_COLUMNS = ("q1", "median", "q3", "lower_whisker", "upper_whisker")


def _group_cols(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    return join_on_groups(left, right, keys, how)


def _whiskers(values: DataFrame, stats: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Smallest value >= q1 - 1.5 IQR and largest <= q3 + 1.5 IQR per group."""
    fenced = _join_on(values.select(*keys, value).where(F.col(value).isNotNull()), stats, keys, "inner")
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(1.5) * iqr
    high_fence = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value).cast("double")
    return fenced.groupBy(*keys).agg(
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.sum(F.when((v < low_fence) | (v > high_fence), 1).otherwise(0)).cast("bigint").alias("_outliers"),
    )


def box_summary(marks: DataFrame, group: str | Sequence[str], value: str, method: str = "linear") -> DataFrame:
    """Add box statistics of ``value`` per ``group`` to every mark.

    Quartiles interpolate linearly at position ``p * (n - 1)`` of the sorted
    non-NULL values (``method='linear'``) or use Tukey's hinges
    (``method='hinges'``).  Whiskers are the furthest marks within 1.5 IQR of
    the box; ``outlier`` flags a mark outside them and is NULL for a NULL mark.

    Exact quartiles hold a group's values in one aggregation buffer, so this
    is meant for marks (already-aggregated rows, a bounded number per group);
    use :func:`box_summary_approx` over raw rows.
    """
    keys = _group_cols(group)
    v = F.col(value).cast("double")
    present = marks.where(F.col(value).isNotNull())
    if method == "linear":
        q = F.percentile(v, [0.25, 0.5, 0.75])
        stats = present.groupBy(*keys).agg(q.alias("_q")).select(
            *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    elif method == "hinges":
        stats = _hinges(present, keys, value)
    else:
        raise ValueError(f"unknown quartile method {method!r}")
    whiskers = _whiskers(present, stats, keys, value)
    box = _join_on(stats, whiskers, keys, "inner").drop("_outliers")
    out = _join_on(marks, box, keys, "left")
    outlier = F.when(F.col(value).isNotNull(),
                     (v < F.col("lower_whisker")) | (v > F.col("upper_whisker")))
    return out.withColumn("outlier", outlier)


def _hinges(present: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Tukey hinges: medians of the lower and upper halves (middle value in both)."""
    v = F.col(value).cast("double")
    sorted_vals = present.groupBy(*keys).agg(F.array_sort(F.collect_list(v)).alias("_v"))
    n = F.size("_v")

    def median_of(arr, lo, hi):
        # median of arr[lo..hi] (0-based inclusive)
        length = hi - lo + 1
        mid_lo = lo + F.floor((length - 1) / 2).cast("int")
        mid_hi = lo + F.ceil((length - 1) / 2).cast("int")
        return (F.element_at(arr, mid_lo + 1) + F.element_at(arr, mid_hi + 1)) / 2

    half = F.floor((n + 1) / 2).cast("int")
    return sorted_vals.select(
        *keys,
        median_of(F.col("_v"), F.lit(0), half - 1).alias("q1"),
        median_of(F.col("_v"), F.lit(0), n - 1).alias("median"),
        median_of(F.col("_v"), n - half, n - 1).alias("q3"),
    )


def box_summary_approx(values: DataFrame, group: str | Sequence[str], value: str,
                       accuracy: int = 10000) -> DataFrame:
    """One row per group with exact rows, min, max and outlier count, approximate quartiles.

    Quartiles come from ``percentile_approx`` (a mergeable sketch with partial
    aggregation), so memory per group is bounded whatever the group's size;
    the rank error is at most ``1 / accuracy``.  Whiskers are the furthest
    values within 1.5 IQR of the reported quartiles.
    """
    keys = _group_cols(group)
    v = F.col(value)
    present = values.where(v.isNotNull())
    stats = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(*keys, "rows", "min", "max",
             F.col("_q")[0].cast("double").alias("q1"),
             F.col("_q")[1].cast("double").alias("median"),
             F.col("_q")[2].cast("double").alias("q3"))
    whiskers = _whiskers(present, stats.select(*keys, "q1", "q3"), keys, value)
    out = _join_on(stats, whiskers, keys, "inner")
    return out.withColumnRenamed("_outliers", "outliers")
