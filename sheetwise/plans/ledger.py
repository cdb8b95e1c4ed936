"""Ledger reports: holdings after transfers, and booked totals against their line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators.ledger import ledger_balances, reconcile, transfer_postings


def holdings(transfers: DataFrame, openings: Sequence[DataFrame]) -> DataFrame:
    """Goods and money per party after all transfers.

    ``transfers`` has ``sender``, ``receiver``, ``goods`` (moving to the
    receiver) and ``money`` (moving back to the sender); senders are
    suppliers and receivers customers.  Openings have
    ``(party_type, party_id, goods, money)``.
    """
    postings = transfer_postings(transfers, "supplier", "sender", "customer", "receiver", "goods", "money")
    return ledger_balances(postings, openings)


def booked_against_lines(booked: DataFrame, lines: DataFrame, key: str, booked_col: str,
                         line_key: str, line_amount: str) -> DataFrame:
    """Each booked total against the sum of its line items, labelled match/mismatch/no_lines/no_order."""
    b = booked.select(F.col(key).alias("order_key"), F.col(booked_col).cast("double").alias("booked"))
    a = lines.groupBy(F.col(line_key).alias("order_key")).agg(F.sum(F.col(line_amount).cast("double")).alias("actual"))
    return reconcile(b, a, "order_key", 2, "no_lines", "no_order")
