"""Peer comparison against the other members of a group, and gated accrual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sheetwise.functions.arithmetic import at_least, safe_ratio, steady_sum


def peer_comparison(members: DataFrame, member: str, group: str, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """Label each member ``high`` or ``low`` against the mean of the other members.

    ``peer_mean = (group sum - own value) / (group count - 1)``, NULL for a
    lone member (and then the label is NULL).  Rows with a NULL group or value
    take no part.  The group totals are one partial aggregate joined back, so
    a very large group is summed map-side rather than windowed in one task.
    Equal members all reach their mean, however many they are.
    Output: ``member``, ``group``, ``value``, ``peer_mean``, ``label`` and the columns in ``keep``.
    """
    kept = members.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(member, group, value, *keep)
    totals = kept.groupBy(group).agg(steady_sum(F.col(value)).alias("_sum"),
                                     F.count(F.lit(1)).alias("_n"))
    joined = kept.join(totals, group, "inner")
    peer_mean = safe_ratio(F.col("_sum") - F.col(value), F.col("_n") - 1)
    labelled = joined.withColumn("peer_mean", peer_mean)
    label = F.when(F.col("peer_mean").isNotNull(),
                   F.when(at_least(F.col(value), F.col("peer_mean")), F.lit("high")).otherwise(F.lit("low")))
    return labelled.withColumn("label", label).select(member, group, F.col(value).cast("double").alias(value),
                                                      "peer_mean", "label", *keep)


def gated_accrual(labelled: DataFrame, member: str, value: str, credits: DataFrame,
                  credit_member: str, credit_amount: str) -> DataFrame:
    """Add a member's summed credits to its value only when it is ``high`` and the credit is positive.

    All members are labelled on one snapshot before any credit is applied.
    ``credit`` is 0 for a member without credits; NULL amounts add nothing.
    """
    summed = credits.groupBy(F.col(credit_member).alias(member)).agg(
        F.coalesce(F.sum(F.col(credit_amount).cast("double")), F.lit(0.0)).alias("credit"))
    joined = labelled.join(summed, member, "left").withColumn("credit", F.coalesce("credit", F.lit(0.0)))
    gate = (F.col("label") == "high") & (F.col("credit") > 0)
    return joined.withColumn("new_balance", F.when(gate, F.col(value) + F.col("credit")).otherwise(F.col(value)))
