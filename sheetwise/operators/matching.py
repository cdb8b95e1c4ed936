"""Offer matching: first match per event, removal of won offers, repeated rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.operators.sequences import sorted_positions


def first_match(events: DataFrame, event_key: str, event_value: str,
                offers: DataFrame, holder: str, offer_value: str, priority: str) -> DataFrame:
    """Each event gets the holder of the earliest-priority offer with an equal value, or NULL.

    Offers are first reduced to one row per value with ``min_by`` (a partial
    aggregate), then joined to the events; NULL values match nothing.
    """
    best = offers.where(F.col(offer_value).isNotNull()).groupBy(F.col(offer_value).alias("_v")).agg(
        F.min_by(F.col(holder), F.struct(F.col(priority), F.col(holder))).alias("_holder"))
    joined = events.join(best, events[event_value] == best["_v"], "left")
    return joined.select(events[event_key], F.col("_holder").alias(holder))


def remaining_offers(offers: DataFrame, holder: str, offer_value: str, awards: DataFrame,
                     award_holder: str, award_value: str) -> DataFrame:
    """Offers left after removing every offer of an awarded value held by its winner."""
    won = awards.where(F.col(award_holder).isNotNull()).select(
        F.col(award_holder).alias("_h"), F.col(award_value).alias("_v")).distinct()
    cond = (offers[holder] == won["_h"]) & (offers[offer_value] == won["_v"])
    return offers.join(won, cond, "left_anti")


def matching_rounds(events: DataFrame, event_key: str, event_value: str,
                    offers: DataFrame, holder: str, offer_value: str) -> DataFrame:
    """Play one event per round in ascending key; each takes the lowest-keyed remaining offer.

    After a win all of the winner's offers of that value are removed, so
    within each value the k-th event (by key) receives the k-th distinct
    holder (by key) when one exists.  That law turns the sequential game into
    two numberings and one equi-join on (value, k), with no loop over rounds.
    Output: ``event_key``, ``round`` (position among all events), ``holder``.
    """
    ev = events.select(event_key, event_value)
    rounds = sorted_positions(ev.select(event_key), event_key, name="round")
    valued = sorted_positions(ev.where(F.col(event_value).isNotNull()), event_key, event_value, "_k")
    holders = (offers.where(F.col(offer_value).isNotNull() & F.col(holder).isNotNull())
               .select(F.col(offer_value).alias("_v"), F.col(holder).alias("_h")).distinct())
    holders = sorted_positions(holders, "_h", "_v", "_k")
    matched = valued.join(holders, (valued[event_value] == holders["_v"]) & (valued["_k"] == holders["_k"]), "left")
    matched = matched.select(valued[event_key], F.col("_h").alias(holder))
    return rounds.join(matched, event_key, "left").select(event_key, F.col("round").cast("bigint"), holder)
