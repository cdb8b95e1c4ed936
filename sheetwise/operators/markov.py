"""Transition shares between states and expected steps until absorption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.session import materialize

# Name of the column that holds the sums; keys of states start otherwise.
_ONES = "+"


def transition_shares(transitions: DataFrame, src: str = "src", dst: str = "dst",
                      weight: str | None = None) -> DataFrame:
    """Scale each source state's outgoing weights (or counts) to sum to 1.

    Output ``(src, dst, transitions, share)``; NULL is a state of its own.
    Counting is a partial aggregate, so the log is reduced map-side.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    counts = transitions.groupBy(src, dst).agg(F.sum(w).cast("bigint").alias("transitions"))
    # The counted table has one row per state pair, so a window per source
    # state is bounded by the number of states, whatever the log's size.
    total = F.sum("transitions").over(Window.partitionBy(src))
    return counts.withColumn("share", F.col("transitions") / total)


def _state_key(name: str):
    # A NULL state is a state like any other, so it gets a key that joins by equality.
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("-"))


def _grow(seed: DataFrame, steps: DataFrame) -> DataFrame:
    """All states from which some path of ``steps`` leads into ``seed``, checkpointed each round."""
    current = materialize(seed)
    size = current.count()
    while True:
        before = steps.join(current.withColumnRenamed("s", "d"), "d", "left_semi").select("s")
        grown = materialize(current.union(before).distinct())
        new_size = grown.count()
        if new_size == size:
            return grown
        current, size = grown, new_size


def expected_steps_to_absorption(shares: DataFrame, terminals: Sequence[str], src: str = "src",
                                 dst: str = "dst", share: str = "share",
                                 tolerance: float = 1e-13, max_rounds: int = 60) -> DataFrame:
    """Expected steps from each transient state until absorption.

    Absorbing states are ``terminals`` and every state with no outgoing
    transition; NULL is a state of its own.  ``t(s) = 1 + sum_d Q(s, d) t(d)``
    over transient ``d``; a state from which absorption is not certain gets NULL.

    The sum ``1 + Q 1 + Q^2 1 + ...`` stands as one more column beside the table
    of shares, so squaring that table, which has one row per pair of states
    however long the log is, doubles the sum's length as well.  So 60 rounds reach about 10^18 steps; a chain that has
    not converged by then raises an error.
    """
    edges = materialize(shares.select(F.col(src).alias("state"), _state_key(src).alias("s"),
                                      _state_key(dst).alias("d"), F.col(share).alias("share")))
    states = edges.where(~F.col("state").isin(list(terminals)) | F.col("state").isNull())
    states = materialize(states.groupBy("s").agg(F.first("state").alias("state")))
    own = states.select("s")
    outgoing = edges.join(own, "s", "left_semi").select("s", "d", "share")
    inner = materialize(outgoing.join(own.withColumnRenamed("s", "d"), "d", "left_semi").select("s", "d", "share"))
    exits = outgoing.join(own.withColumnRenamed("s", "d"), "d", "left_anti").select("s").distinct()
    trapped = own.join(_grow(exits, inner), "s", "left_anti")
    good = materialize(own.join(_grow(trapped, inner), "s", "left_anti"))

    one = F.lit(_ONES)
    power = inner.join(good, "s", "left_semi").unionByName(good.select("s", one.alias("d"), F.lit(1.0).alias("share")))
    power = materialize(power)
    for _ in range(max_rounds):
        after = power.select(F.col("s").alias("d"), F.col("d").alias("to"), F.col("share").alias("then"))
        power = materialize(
            power.join(after, "d").select("s", F.col("to").alias("d"), (F.col("share") * F.col("then")).alias("more"), F.lit(0.0).alias("held"))
            .unionByName(power.where(F.col("d") == one).select("s", "d", F.lit(0.0).alias("more"), F.col("share").alias("held")))
            .groupBy("s", "d").agg(F.sum("more").alias("more"), F.sum("held").alias("held"))
            .select("s", "d", (F.col("held") + F.col("more")).alias("share"), F.when(F.col("d") == one, F.col("more") / F.col("held")).alias("gain")))
        gain = power.agg(F.max("gain")).first()[0]
        if gain is None or gain < tolerance:
            steps = power.where(F.col("d") == one).select("s", "share")
            return states.join(steps, "s", "left").select("state", F.col("share").alias("expected_steps"))
    raise RuntimeError(f"expected steps have not converged after {max_rounds} rounds")
