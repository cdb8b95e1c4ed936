"""Ledger balances after transfers, and booked-against-actual reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def transfer_postings(transfers: DataFrame, sender_type: str, sender: str, receiver_type: str, receiver: str,
                      goods: str, money: str) -> DataFrame:
    """Each transfer as four postings: goods leave the sender, money leaves the receiver.

    A transfer moves ``goods`` from sender to receiver and ``money`` back.
    Output ``(party_type, party_id, goods, money)``; NULL amounts move nothing.
    """
    g = F.coalesce(F.col(goods).cast("double"), F.lit(0.0))
    m = F.coalesce(F.col(money).cast("double"), F.lit(0.0))
    postings = F.array(
        F.struct(F.lit(sender_type).alias("party_type"), F.col(sender).alias("party_id"),
                 (-g).alias("goods"), m.alias("money")),
        F.struct(F.lit(receiver_type).alias("party_type"), F.col(receiver).alias("party_id"),
                 g.alias("goods"), (-m).alias("money")),
    )
    return transfers.select(F.inline(postings))


def ledger_balances(postings: DataFrame, openings: Sequence[DataFrame]) -> DataFrame:
    """Sum postings and opening balances per party.

    Each opening frame has ``(party_type, party_id, goods, money)``.  A party
    seen only in postings opens at 0.  Goods sum to 0 over all parties and
    money to the total opening money.  The sum is a partial aggregate, so a
    party with a huge share of transfers is reduced map-side.
    """
    rows = postings
    for opening in openings:
        rows = rows.unionByName(opening.select(
            "party_type", "party_id",
            F.coalesce(F.col("goods").cast("double"), F.lit(0.0)).alias("goods"),
            F.coalesce(F.col("money").cast("double"), F.lit(0.0)).alias("money")))
    return rows.groupBy("party_type", "party_id").agg(F.sum("goods").alias("goods"), F.sum("money").alias("money"))


def reconcile(booked: DataFrame, actual: DataFrame, key: str, decimals: int | None = 2,
              missing_actual: str = "no_lines", missing_booked: str = "no_order") -> DataFrame:
    """Compare booked with actual quantities per key.

    ``booked`` and ``actual`` are one row per key with columns ``booked`` and
    ``actual``.  Full outer join; ``difference = actual - booked``; status is
    ``missing_actual`` / ``missing_booked`` for one-sided keys, else ``match``
    when equal (after rounding to ``decimals`` when given), else ``mismatch``.
    """
    joined = booked.alias("bk").join(actual.alias("ac"), F.col(f"bk.{key}") == F.col(f"ac.{key}"), "full_outer")
    k = F.coalesce(F.col(f"bk.{key}"), F.col(f"ac.{key}"))
    has_b, has_a = F.col(f"bk.{key}").isNotNull(), F.col(f"ac.{key}").isNotNull()
    b, a = F.col("bk.booked"), F.col("ac.actual")
    if decimals is None:
        equal = a == b
    else:
        equal = F.round(a, decimals) == F.round(b, decimals)
    status = (F.when(~has_a, F.lit(missing_actual))
              .when(~has_b, F.lit(missing_booked))
              .when(F.coalesce(equal, F.lit(False)), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select(k.alias(key), b.alias("booked"), a.alias("actual"), (a - b).alias("difference"),
                         status.alias("status"))
