"""Paired series per key: trends, relative trends, validity, lead changes, normalising.

A paired series is a long table ``(key, order, a, b)``: two competing values
per step, such as a user's daily click value against daily view value.
Series are reduced to one row per key and step before any window runs, so a
window holds one key's steps (its days), never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.functions.arithmetic import safe_ratio
from sheetwise.operators.sequences import leader_changes, positions


def daily_pairs(events: DataFrame, key: str, ts: str, kind: str, value: str,
                a_kind: str, b_kind: str, scale: float = 100.0) -> DataFrame:
    """Paired daily series from an event log.

    One row per key and calendar day on which the key has any event:
    ``a`` = ``scale`` * sum of ``value`` over ``a_kind`` events of that day,
    ``b`` likewise for ``b_kind`` (exact, case-sensitive kinds), 0 when there
    are none.  NULL values add nothing; a NaN value makes that day's sum NaN.
    Rows with NULL key or timestamp are ignored.  The aggregate is partial
    (map-side), so a very active key costs one row per day after the shuffle.
    """
    kept = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    day = F.to_date(F.col(ts)).alias("day")
    v = F.col(value).cast("double")
    return kept.groupBy(F.col(key), day).agg(
        (F.coalesce(F.sum(F.when(F.col(kind) == a_kind, v)), F.lit(0.0)) * F.lit(scale)).alias("a"),
        (F.coalesce(F.sum(F.when(F.col(kind) == b_kind, v)), F.lit(0.0)) * F.lit(scale)).alias("b"),
    )


# Days per block when numbering a daily series: a block holds at most this many steps of one key.
DAY_BLOCK = 4096
# Microseconds per block when numbering by a timestamp (one week).
TIME_BLOCK_MICROS = 7 * 24 * 3600 * 1_000_000


def block_of(first_order: Column, data_type: str) -> Column:
    """A block number that does not decrease along ``first_order`` (a date, timestamp or number)."""
    if data_type == "date":
        return F.floor(F.datediff(first_order, F.lit("1970-01-01").cast("date")) / F.lit(DAY_BLOCK))
    if data_type.startswith("timestamp"):
        return F.floor(F.unix_micros(first_order.cast("timestamp")) / F.lit(TIME_BLOCK_MICROS))
    return F.floor(first_order.cast("double") / F.lit(DAY_BLOCK))


def with_position(series: DataFrame, key: str | Sequence[str], order: Sequence[str] | str,
                  name: str = "x") -> DataFrame:
    """Add the 0-based position of each step within its key (as double, for regressions).

    Positions come from blocked windows (see :func:`sheetwise.operators.sequences.positions`),
    blocked on the first order column, so one key with very many steps is
    still numbered by many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    first_type = dict(series.dtypes)[orders[0]]
    numbered = positions(series, keys, orders, block_of(F.col(orders[0]), first_type), "_step")
    return numbered.withColumn(name, (F.col("_step") - 1).cast("double")).drop("_step")


def slope(y: Column, x: Column) -> Column:
    """Least-squares slope of ``y`` on ``x`` as an aggregate; NULL with fewer than two points.

    A degenerate slope (all ``x`` equal) is NULL.
    """
    return F.regr_slope(y.cast("double"), x.cast("double"))


def trend_slope(series: DataFrame, key: str | Sequence[str], order, y: str, name: str = "slope") -> DataFrame:
    """Per key: number of steps and the slope of ``y`` against the 0-based position."""
    keys = [key] if isinstance(key, str) else list(key)
    positioned = with_position(series, keys, order)
    return positioned.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("steps"),
        slope(F.col(y), F.col("x")).alias(name),
    )


def relative_trend(series: DataFrame, key: str, order, a: str = "a", b: str = "b",
                   scale: float = 1.0) -> DataFrame:
    """Per key: slopes of ``a`` and ``b`` and ``slope_a / slope_b * scale``.

    The ratio is NULL when either slope is NULL or the baseline slope is 0.
    Both slopes come from one aggregate over one positioned pass.
    """
    positioned = with_position(series, key, order)
    agg = positioned.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        slope(F.col(a), F.col("x")).alias("slope_a"),
        slope(F.col(b), F.col("x")).alias("slope_b"),
    )
    return agg.withColumn("ratio", safe_ratio(F.col("slope_a"), F.col("slope_b")) * F.lit(scale))


def _validity_aggs(a: Column, b: Column, lo: float, hi: float) -> list[Column]:
    nan_a, nan_b = F.isnan(a), F.isnan(b)
    out_a = ~nan_a & ((a < lo) | (a > hi))
    out_b = ~nan_b & ((b < lo) | (b > hi))
    both_negative = ~nan_a & ~nan_b & (a < 0) & (b < 0)
    return [
        F.coalesce(F.bool_or(out_a | out_b), F.lit(False)).alias("out_of_bounds"),
        F.coalesce(F.bool_or(both_negative | nan_a | nan_b), F.lit(False)).alias("invalid"),
    ]


def series_validity(series: DataFrame, key: str, a: str = "a", b: str = "b",
                    lo: float = 0.0, hi: float = 50000.0) -> DataFrame:
    """Per key: steps, out of bounds (a side below ``lo`` or above ``hi``; NaN is neither)
    and invalid (both sides negative at one step, or any NaN)."""
    return series.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("steps"),
        *_validity_aggs(F.col(a), F.col(b), lo, hi),
    )


def lead_changes(series: DataFrame, key: str, order: Sequence[str] | str, a: str = "a", b: str = "b") -> DataFrame:
    """Per key: first leader (``a`` or ``b``), number of lead changes and step of the first.

    Step 1 is the first row; there ``a`` leads only if ``a > b``.  Later ties
    keep the leader.  When the series is ordered by a single date or whole
    number (one row per value), the chunked one-pass scan of
    :func:`sheetwise.operators.sequences.leader_changes` is used; otherwise the
    stated leader is carried forward with a running ``last(..., ignorenulls)``
    over the key's steps and changes are counted with ``lag``.
    """
    orders = [order] if isinstance(order, str) else list(order)
    if len(orders) == 1 and dict(series.dtypes)[orders[0]] in ("date", "int", "bigint"):
        index = F.col(orders[0])
        if dict(series.dtypes)[orders[0]] == "date":
            index = F.datediff(index, F.lit("1970-01-01").cast("date"))
        indexed = series.withColumn("_idx", index.cast("bigint"))
        out = leader_changes(indexed, key, "_idx", F.col(a) - F.col(b))
        return out.select(key, "steps",
                          F.when(F.col("first_leader_a"), F.lit("a")).otherwise(F.lit("b")).alias("first_leader"),
                          "lead_changes", "first_change_step")
    return _lead_changes_window(series, key, orders, a, b)


def _lead_changes_window(series: DataFrame, key: str, order: Sequence[str], a: str, b: str) -> DataFrame:
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(key).orderBy(*orders)
    va, vb = F.col(a), F.col(b)
    stepped = series.withColumn("_step", F.row_number().over(w))
    stated = (F.when(F.col("_step") == 1, F.when(va > vb, F.lit("a")).otherwise(F.lit("b")))
              .when(va > vb, F.lit("a")).when(va < vb, F.lit("b")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = stepped.withColumn("_leader", F.last(stated, ignorenulls=True).over(running))
    led = led.withColumn("_changed", F.lag("_leader").over(w) != F.col("_leader"))
    return led.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("steps"),
        F.min_by("_leader", "_step").alias("first_leader"),
        F.count_if(F.col("_changed")).cast("bigint").alias("lead_changes"),
        F.min(F.when(F.col("_changed"), F.col("_step"))).cast("bigint").alias("first_change_step"),
    )


def classify_series(series: DataFrame, key: str, order, a: str = "a", b: str = "b",
                    lo: float = 0.0, hi: float = 50000.0) -> DataFrame:
    """Flags for each valid series: ``epic`` (two or more lead changes), ``unexpected``
    (one or more) and ``neutral`` (in bounds).  The classes overlap; invalid
    series get no row."""
    validity = series_validity(series, key, a, b, lo, hi)
    leads = lead_changes(series, key, order, a, b)
    joined = leads.join(validity.drop("steps"), key, "inner").where(~F.col("invalid"))
    return joined.select(
        key, "lead_changes", "first_change_step",
        (F.col("lead_changes") >= 2).alias("epic"),
        (F.col("lead_changes") >= 1).alias("unexpected"),
        (~F.col("out_of_bounds")).alias("neutral"),
    )


def normalize_to_last(series: DataFrame, key: str, order: str, y: str, scale: float = 1.0,
                      name: str = "normalized") -> DataFrame:
    """Divide ``y`` by its value at the key's last step, times ``scale``.

    The last value per key is one aggregate (``max_by``), joined back; NULL
    when that value is 0 or NULL.
    """
    last = series.groupBy(key).agg(F.max_by(F.col(y), F.col(order)).alias("_last"))
    joined = series.join(last, key, "inner")
    return joined.withColumn(name, safe_ratio(F.col(y), F.col("_last")) * F.lit(scale)).drop("_last")
