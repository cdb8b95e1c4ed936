"""Offer matching reports: first match, offers left after a round, and full rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sheetwise.operators.matching import first_match, matching_rounds, remaining_offers


def first_matches(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Each event ``(event_id, value)`` with the earliest-priority holder of an equal offer.

    ``offers`` has ``(holder, value, priority)``; the result is ``(event_id, holder)``.
    """
    return first_match(events, "event_id", "value", offers, "holder", "value", "priority")


def offers_left(offers: DataFrame, events: DataFrame) -> DataFrame:
    """Offers remaining after one round of first-match awards.

    All events of a value win the same offer, so the distinct values decide.
    """
    values = events.select("value").distinct()
    awarded = first_match(values, "value", "value", offers, "holder", "value", "priority")
    return remaining_offers(offers, "holder", "value", awarded, "holder", "value")


def rounds(events: DataFrame, offers: DataFrame) -> DataFrame:
    """One event per round in ascending id; each takes the lowest-keyed remaining offer of its value."""
    return matching_rounds(events, "event_id", "value", offers, "holder", "value")
