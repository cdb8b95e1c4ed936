"""Peer comparison of account balances and credits gated on the comparison, once or per round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators.peers import gated_accrual, peer_comparison
from sheetwise.session import materialize


def peer_labels(members: DataFrame, member: str, group: str, value: str) -> DataFrame:
    """Each member labelled ``high``/``low`` against the mean of its group's other members."""
    return peer_comparison(members, member, group, value)


def gated_credits(members: DataFrame, credits: DataFrame, member: str, group: str, value: str,
                  credit_member: str, credit_amount: str) -> DataFrame:
    """Credits added to a member's value only when it is ``high`` against its peers."""
    labelled = peer_comparison(members, member, group, value)
    out = gated_accrual(labelled, member, value, credits, credit_member, credit_amount)
    return out.select(member, "label", "credit", "new_balance")


def gated_rounds(members: DataFrame, credits: DataFrame, member: str, group: str, value: str,
                 credit_member: str, credit_amount: str, round_col: str) -> DataFrame:
    """Label and credit round after round, one round per distinct ``round_col`` value, ascending.

    Each round labels every member on one snapshot of the current balances,
    then adds the round's positive credits to the ``high`` members.  Rounds
    are inherently sequential; their number is the number of distinct round
    values (a short list read on the driver), and each round's balances are
    checkpointed so the plan does not grow with the rounds.  ``credits`` is
    read once: its sums per member and round are stored and serve all rounds.
    Output: ``member``, ``final_balance``, ``high_rounds``.
    """
    per_round = materialize(credits.where(F.col(round_col).isNotNull()).groupBy(
        F.col(credit_member).alias(member), F.col(round_col).alias("_round")).agg(
        F.sum(F.col(credit_amount).cast("double")).alias("_credit")))
    rounds = [r[0] for r in per_round.select("_round").distinct().orderBy("_round").collect()]
    state = members.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        member, group, F.col(value).cast("double").alias("balance"), F.lit(0).cast("bigint").alias("high_rounds"))
    state = state.checkpoint()
    for r in rounds:
        labelled = peer_comparison(state, member, group, "balance", keep=["high_rounds"])
        credit = per_round.where(F.col("_round") == F.lit(r)).select(member, "_credit")
        step = labelled.join(credit, member, "left")
        high = F.col("label") == "high"
        gate = high & (F.coalesce(F.col("_credit"), F.lit(0.0)) > 0)
        state = step.select(
            member, group,
            F.when(gate, F.col("balance") + F.col("_credit")).otherwise(F.col("balance")).alias("balance"),
            (F.col("high_rounds") + F.when(high, 1).otherwise(0)).cast("bigint").alias("high_rounds"),
        ).checkpoint()
    return state.select(member, F.col("balance").alias("final_balance"), "high_rounds")
