"""Ordered scans within groups that stay parallel when one group is huge.

Plays, events and other ordered logs are numbered by an integer index
within a group (a game, a session).  A window partitioned by the group alone
would put a very large group into one task.  Here each group is cut into
chunks of consecutive index values; windows run per (group, chunk), and a
small table of per-chunk summaries (one row per chunk) carries what crosses
chunk borders: position offsets, the next chunk's first row, later goals.
Chunks are keyed by (group, chunk), so a hot group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.operators.joins import group_columns, join_on_groups
from sheetwise.session import materialize

DEFAULT_CHUNK = 4096


def _keys(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def chunk_rows(df: DataFrame, group: Sequence[str], index: str, chunk_size: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(index) / F.lit(chunk_size)).cast("bigint"))


def positions(df: DataFrame, group: str | Sequence[str], order: Sequence[str | Column], chunk: Column,
              name: str = "step") -> DataFrame:
    """1-based position of each row within its group by ``order``.

    ``chunk`` must not decrease along ``order`` within a group (for example
    the day number divided by a block length); rows are numbered inside
    (group, chunk) windows and offset by the row counts of earlier chunks,
    so a group with very many rows is numbered by many tasks.
    """
    keys = _keys(group)
    chunked = df.withColumn("_chunk", chunk.cast("bigint"))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    local = chunked.withColumn("_pos", F.row_number().over(in_chunk))
    counts = local.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    counts = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = join_on_groups(local, counts.select(*keys, "_chunk", "_offset"), [*keys, "_chunk"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop("_chunk", "_pos", "_offset")


def ordered_steps(df: DataFrame, group: str | Sequence[str], index: str,
                  carry: Sequence[str] = (), chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``index`` and attach the next row.

    Adds ``step`` (1-based position), ``is_first``, ``is_last`` and, for every
    column in ``carry``, ``next_<col>`` holding the following row's value (NULL
    on a group's last row).  ``index`` must be unique within a group.
    """
    keys = _keys(group)
    chunked = chunk_rows(df, keys, index, chunk_size)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(index)
    local = chunked.withColumn("_pos", F.row_number().over(in_chunk))
    for col in carry:
        local = local.withColumn(f"next_{col}", F.lead(col).over(in_chunk))
    local = local.withColumn("_has_next_local", F.lead(index).over(in_chunk).isNotNull())

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    summary_aggs += [F.min_by(F.col(c), F.col(index)).alias(f"_first_{c}") for c in carry]
    summaries = local.groupBy(*keys, "_chunk").agg(*summary_aggs)
    across = Window.partitionBy(*keys).orderBy("_chunk")
    summaries = summaries.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summaries = summaries.withColumn("_has_next_chunk", F.lead("_n").over(across).isNotNull())
    for col in carry:
        summaries = summaries.withColumn(f"_next_first_{col}", F.lead(f"_first_{col}").over(across))
    summaries = summaries.drop(*[f"_first_{c}" for c in carry])

    # Null-safe equality adds no inferred filters to the row side, so both uses
    # of ``local`` plan identically and the shuffle below its window is reused.
    joined = join_on_groups(local, summaries, [*keys, "_chunk"], "inner")
    out = joined.withColumn("step", (F.col("_offset") + F.col("_pos")).cast("bigint"))
    out = out.withColumn("is_first", F.col("step") == 1)
    out = out.withColumn("is_last", ~F.col("_has_next_local") & ~F.col("_has_next_chunk"))
    for col in carry:
        out = out.withColumn(
            f"next_{col}",
            F.when(F.col("_has_next_local"), F.col(f"next_{col}")).otherwise(F.col(f"_next_first_{col}")))
    return out.drop("_chunk", "_pos", "_n", "_offset", "_has_next_local", "_has_next_chunk",
                    *[f"_next_first_{c}" for c in carry])


def steps_to_next(df: DataFrame, group: str | Sequence[str], index: str, is_target: Column,
                  chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """For every row, the number of steps to the next later target row of its group.

    Adds ``step`` and ``steps_to_target`` (NULL when no target follows).  One
    window pass per (group, chunk) finds the next target inside the chunk;
    the per-chunk summaries (row count, first target) are aggregated on the
    same partitioning and combined per group, then joined back.  Chunks have
    keys without NULL, so the join leaves the rows where the window had them
    and moves the summaries only.
    """
    rows, keys = group_columns(df, _keys(group))
    rows = chunk_rows(rows, keys, index, chunk_size)
    # Rows without an index sort first, and so does their chunk.
    rows = rows.withColumn("_chunk", F.coalesce("_chunk", F.lit(-2**63)))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(index)
    after = in_chunk.rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("_pos", F.row_number().over(in_chunk))
    # Targets are told apart after the shuffle, so that rows and summaries need the same columns of it and share it.
    rows = rows.withColumn("_target_pos", F.when(is_target, F.col("_pos")))
    chunks = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.min("_target_pos").alias("_first_t"))
    rows = rows.withColumn("_next_local", F.min("_target_pos").over(after))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = chunks.withColumn("_next_chunk_t", F.min(F.col("_offset") + F.col("_first_t")).over(
        across.rowsBetween(1, Window.unboundedFollowing))).select(*keys, "_chunk", "_offset", "_next_chunk_t")
    joined = join_on_groups(rows, chunks, [*keys, "_chunk"], "inner")
    added = [c for c in joined.columns if c not in df.columns]
    step = F.col("_offset") + F.col("_pos")
    nxt = F.coalesce(F.col("_offset") + F.col("_next_local"), F.col("_next_chunk_t"))
    return (joined.withColumn("step", step.cast("bigint"))
            .withColumn("steps_to_target", (nxt - step).cast("bigint"))
            .drop(*added))


def leader_changes(df: DataFrame, group: str | Sequence[str], index: str, margin: Column,
                   chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Per group: steps, first leader, number of lead changes and step of the first change.

    ``margin`` is ``a - b`` after each row.  At step 1 side ``a`` leads only when
    the margin is positive (an opening tie goes to ``b``); later a positive
    margin means ``a``, a negative one ``b`` and a tie keeps the leader.  Every
    change counts.  Output columns: group keys, ``steps``, ``first_leader_a``
    (boolean), ``lead_changes``, ``first_change_step``.

    One window pass per (group, chunk) finds the changes inside each chunk;
    the per-chunk summary is an aggregate on the same partitioning (no extra
    shuffle of rows), and only the small summaries move to be combined per
    group: offsets turn chunk positions into steps, and a change across a
    chunk border is the last stated sign of the previous chunks against the
    chunk's first.
    """
    keys = _keys(group)
    rows = chunk_rows(df.withColumn("_m", margin), keys, index, chunk_size)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(index)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    sign = F.when(F.col("_m") > 0, 1).when(F.col("_m") < 0, -1)
    rows = rows.withColumn("_s", sign).withColumn("_pos", F.row_number().over(in_chunk))
    rows = rows.withColumn("_prev", F.last("_s", ignorenulls=True).over(before))
    change = F.col("_s").isNotNull() & F.col("_prev").isNotNull() & (F.col("_s") != F.col("_prev"))
    chunks = rows.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_m", index).alias("_m0"),
        F.min_by("_s", F.when(F.col("_s").isNotNull(), F.col(index))).alias("_first_s"),
        F.min(F.when(F.col("_s").isNotNull(), F.col("_pos"))).alias("_first_pos"),
        F.max_by("_s", F.when(F.col("_s").isNotNull(), F.col(index))).alias("_last_s"),
        F.count_if(change).alias("_inner"),
        F.min(F.when(change, F.col("_pos"))).alias("_inner_pos"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    first_chunk = F.col("_offset") == 0
    # The opening tie: on the group's first row a zero margin states b (-1).
    opening_tie = first_chunk & (F.col("_m0") == 0)
    chunks = chunks.withColumn("_eff_first", F.when(opening_tie, F.lit(-1)).otherwise(F.col("_first_s")))
    chunks = chunks.withColumn("_eff_last", F.coalesce(F.col("_last_s"), F.when(opening_tie, F.lit(-1))))
    opening_change = opening_tie & (F.col("_first_s") == 1)
    chunks = chunks.withColumn("_carried", F.last("_eff_last", ignorenulls=True).over(
        across.rowsBetween(Window.unboundedPreceding, -1)))
    border = (~first_chunk & F.col("_carried").isNotNull() & F.col("_eff_first").isNotNull()
              & (F.col("_carried") != F.col("_eff_first")))
    first_here = F.least(
        F.when(opening_change | border, F.col("_first_pos")),
        F.col("_inner_pos"))
    per_group = chunks.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("steps"),
        (F.min_by("_eff_first", "_chunk") > 0).alias("first_leader_a"),
        (F.sum("_inner") + F.count_if(opening_change) + F.count_if(border)).cast("bigint").alias("lead_changes"),
        F.min(F.col("_offset") + first_here).cast("bigint").alias("first_change_step"),
    )
    return per_group


def steps_to_terminal(df: DataFrame, group: str | Sequence[str], index: str, state: str, terminals,
                      chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Observed steps from each non-terminal state to the next terminal one.

    Per state: ``mean_steps`` over rows followed by a terminal row of their
    group (NULL if none), ``finished`` and ``unfinished`` counts.
    """
    stepped = steps_to_next(df, group, index, F.col(state).isin(list(terminals)), chunk_size)
    others = stepped.where(~F.coalesce(F.col(state).isin(list(terminals)), F.lit(False)))
    return others.groupBy(state).agg(
        F.avg("steps_to_target").alias("mean_steps"),
        F.count("steps_to_target").cast("bigint").alias("finished"),
        F.count_if(F.col("steps_to_target").isNull()).cast("bigint").alias("unfinished"))


def sorted_positions(df: DataFrame, index: str, group: str | None = None, name: str = "step",
                     ranges: int | None = None) -> DataFrame:
    """1-based position of each row by a unique, non-NULL ``index``, over the whole table or within ``group``.

    Rows are range-partitioned at splitters that Spark samples from the keys, so
    sparse and dense keys alike spread evenly and a large group is numbered by
    many tasks.  Each task numbers its own sorted rows; a group that goes on from
    earlier tasks starts after their counts, which are one row per group and task.
    ``index`` may be of any sortable type.  ``ranges`` sets the number of tasks.

    The sorted rows are checkpointed, as another run could draw other splitters.
    """
    groups = [] if group is None else [group]
    keys = [*groups, index]
    dealt = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    placed = materialize(dealt.sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    held = placed.groupBy("_part", *groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = join_on_groups(placed, held, ["_part", *groups], "inner")
    position = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return joined.withColumn(name, position.cast("bigint")).drop("_part", "_row", "_first", "_before")
