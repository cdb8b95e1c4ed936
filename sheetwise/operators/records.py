"""Typed key/value lines: cut at the terminator, split, reject, collect and serialise.

Lines are ``key||value`` typed into sessions.  Spark has no row order, so
every line carries its session and sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.functions.text import is_terminator, strip_space

SEPARATOR_PATTERN = r"\|\|"


def take_until(lines: DataFrame, key: str, seq: str, is_stop) -> DataFrame:
    """Per ``key``, the rows whose ``seq`` is below the first row matching ``is_stop``.

    A key without a terminator keeps all rows.  The first terminator is a
    partial aggregate joined back on the key (adaptive execution splits a hot
    key's join partition), not a window that would sort one key in one task.
    """
    stops = lines.where(is_stop).groupBy(key).agg(F.min(seq).alias("_stop"))
    joined = lines.join(stops, key, "left")
    return joined.where(F.col("_stop").isNull() | (F.col(seq) < F.col("_stop"))).drop("_stop")


def take_until_stop(lines: DataFrame, session: str = "session_id", seq: str = "seq",
                    line: str = "line", word: str = "stop") -> DataFrame:
    """Lines typed before each session's first terminator (``stop`` in any case and padding).

    Exact repeats (equal session and seq) count once.
    """
    # Equal (session, seq) rows are exact copies: a key-only aggregate collapses them.
    deduped = lines.select(session, seq, line).dropDuplicates()
    return take_until(deduped, session, seq, is_terminator(F.col(line), word))


def split_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_parts`` (the line split on the literal ``||``) and ``valid``.

    Splitting scans left to right without overlap, so ``p|||q`` gives ``p`` and
    ``|q``.  A line is valid with exactly two parts, neither empty before
    trimming (a blank part counts as non-empty).
    """
    parts = F.split(F.col(line), SEPARATOR_PATTERN, -1)
    valid = (F.size(parts) == 2) & (F.element_at(parts, 1) != "") & (F.element_at(parts, 2) != "")
    return lines.withColumn("_parts", parts).withColumn("valid", valid)


def kv_parse(kept: DataFrame, session: str = "session_id", seq: str = "seq", line: str = "line") -> DataFrame:
    """Valid lines as ``(session, seq, key, value)``, both sides trimmed of white space.

    Case is kept; a blank value becomes the empty string.
    """
    split = split_pairs(kept, line).where(F.col("valid"))
    return split.select(session, seq,
                        strip_space(F.element_at("_parts", 1)).alias("key"),
                        strip_space(F.element_at("_parts", 2)).alias("value"))


def kv_rejects(kept: DataFrame, session: str = "session_id", seq: str = "seq", line: str = "line") -> DataFrame:
    """Kept lines that are not of the valid form, unchanged."""
    return split_pairs(kept, line).where(~F.col("valid")).select(session, seq, line)


def latest_per_key(pairs: DataFrame, session: str = "session_id", seq: str = "seq") -> DataFrame:
    """Per session and key: the value of the highest seq, that seq and the key's first seq."""
    return pairs.groupBy(session, "key").agg(
        F.max_by("value", seq).alias("value"),
        F.max(seq).alias(seq),
        F.min(seq).alias("first_seq"),
    )


def kv_collect(pairs: DataFrame, session: str = "session_id", seq: str = "seq") -> DataFrame:
    """One JSON object per session: last value wins, keys in order of their first seq.

    Pairs are reduced per (session, key) first, so a session's row holds one
    entry per distinct key, never its raw lines.  Output ``(session, json, pairs)``.
    """
    latest = latest_per_key(pairs, session, seq)
    entries = latest.groupBy(session).agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "key", "value"))).alias("_e"))
    as_map = F.map_from_entries(F.transform("_e", lambda e: F.struct(e["key"], e["value"])))
    return entries.select(session, F.to_json(as_map).alias("json"), F.size("_e").cast("bigint").alias("pairs"))


def write_json_lines(objects: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON object per line (text files) into a new folder ``path``."""
    objects.select(column).write.mode("errorifexists").text(path)
