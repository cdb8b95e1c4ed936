"""Key/value line jobs: cut each session at its terminator, split, reject and serialise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwise.operators import records as kv
from sheetwise.session import checkpoint_root
from sheetwise.sources.extract import new_version
from sheetwise.sources.tables import read_table


def kept_lines(spark: SparkSession, root: str) -> DataFrame:
    return kv.take_until_stop(read_table(spark, root, "kv_lines"))


def kv_take_until_stop(spark: SparkSession, root: str) -> DataFrame:
    """Per session, the lines typed before the first stop line."""
    return kept_lines(spark, root)


def kv_parse(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines of the valid ``key||value`` form, split and trimmed."""
    return kv.kv_parse(kept_lines(spark, root))


def kv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines that are not of the valid form, returned unchanged."""
    return kv.kv_rejects(kept_lines(spark, root))


def kv_to_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One JSON object per session (last value wins), written as JSON Lines with a rejects report.

    The objects are computed once into ``<out_dir>/table`` (Parquet), then
    written as text to ``<out_dir>/objects``; rejected lines go to
    ``<out_dir>/rejects``.  Without ``out_dir`` a new folder below the shared
    checkpoint folder is used.  Returns the objects as ``(session_id, json, pairs)``.
    """
    target = out_dir or f"{checkpoint_root(spark)}/sheetwise/kv_json/{new_version()}"
    kept = kept_lines(spark, root)
    kv.kv_collect(kv.kv_parse(kept)).write.mode("errorifexists").parquet(f"{target}/table")
    objects = spark.read.parquet(f"{target}/table")
    kv.write_json_lines(objects, f"{target}/objects")
    kv.kv_rejects(kept).write.mode("errorifexists").json(f"{target}/rejects")
    return objects


_STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
KEPT_LINES_SQL = (
    "WITH l AS (SELECT DISTINCT session_id, seq, line FROM kv_lines), "
    "s AS (SELECT session_id, min(seq) AS stop FROM l WHERE lower(" + _STRIP.format("line") + ") = 'stop' GROUP BY 1) "
    "SELECT l.session_id, l.seq, l.line FROM l LEFT JOIN s ON l.session_id = s.session_id "
    "WHERE s.stop IS NULL OR l.seq < s.stop")
KV_PARTS_SQL = (
    f"WITH kept AS ({KEPT_LINES_SQL}) SELECT session_id, seq, line, string_split(line, '||') AS parts, "
    "(len(string_split(line, '||')) = 2 AND string_split(line, '||')[1] != '' AND string_split(line, '||')[2] != '') "
    "AS valid FROM kept")
KV_PAIRS_SQL = (
    f"WITH p AS ({KV_PARTS_SQL}) SELECT session_id, seq, " + _STRIP.format("parts[1]") + " AS key, "
    + _STRIP.format("parts[2]") + " AS value FROM p WHERE valid")
KV_REJECTS_SQL = f"WITH p AS ({KV_PARTS_SQL}) SELECT session_id, seq, line FROM p WHERE NOT valid"
KV_JSON_SQL = (
    f"WITH pairs AS ({KV_PAIRS_SQL}), latest AS (SELECT session_id, key, arg_max(value, seq) AS value, "
    "min(seq) AS first_seq FROM pairs GROUP BY 1, 2) "
    "SELECT session_id, '{' || string_agg(to_json(key) || ':' || to_json(value), ',' ORDER BY first_seq) || '}' AS json, "
    "CAST(count(*) AS BIGINT) AS pairs FROM latest GROUP BY session_id")
KV_LATEST_SQL = (
    f"WITH pairs AS ({KV_PAIRS_SQL}) SELECT session_id, key, arg_max(value, seq) AS value, max(seq) AS seq "
    "FROM pairs GROUP BY 1, 2")


def kv_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: lines delivered, lines kept before the stop, valid pairs, rejects, keys, stopped.

    One row per session of the raw lines (copies counted once).  ``stopped``
    tells whether the session ever typed a terminator.
    """
    from pyspark.sql import functions as F

    from sheetwise.functions.text import is_terminator

    lines = read_table(spark, root, "kv_lines").select("session_id", "seq", "line").dropDuplicates()
    delivered = lines.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.bool_or(is_terminator(F.col("line"))), F.lit(False)).alias("stopped"))
    kept = kv.split_pairs(kv.take_until(lines, "session_id", "seq", is_terminator(F.col("line"))))
    per_kept = kept.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("kept"),
        F.count_if(F.col("valid")).cast("bigint").alias("pairs"),
        F.count_if(~F.col("valid")).cast("bigint").alias("rejects"))
    keys = kv.kv_parse(kept.drop("_parts", "valid")).groupBy("session_id").agg(
        F.count_distinct("key").cast("bigint").alias("keys"))
    out = delivered.join(per_kept, "session_id", "left").join(keys, "session_id", "left")
    return out.select("session_id", "lines", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                      F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                      F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
                      F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"), "stopped")


KV_SESSION_SUMMARY_SQL = (
    "WITH l AS (SELECT DISTINCT session_id, seq, line FROM kv_lines), "
    "d AS (SELECT session_id, CAST(count(*) AS BIGINT) AS lines, "
    "coalesce(bool_or(lower(" + _STRIP.format("line") + ") = 'stop'), false) AS stopped FROM l GROUP BY 1), "
    f"p AS ({KV_PARTS_SQL}), k AS (SELECT session_id, CAST(count(*) AS BIGINT) AS kept, "
    "CAST(count_if(valid) AS BIGINT) AS pairs, CAST(count_if(NOT valid) AS BIGINT) AS rejects FROM p GROUP BY 1), "
    f"v AS (SELECT session_id, CAST(count(DISTINCT key) AS BIGINT) AS keys FROM ({KV_PAIRS_SQL}) GROUP BY 1) "
    "SELECT d.session_id, d.lines, coalesce(k.kept, 0) AS kept, coalesce(k.pairs, 0) AS pairs, "
    "coalesce(k.rejects, 0) AS rejects, coalesce(v.keys, 0) AS keys, d.stopped "
    "FROM d LEFT JOIN k ON d.session_id = k.session_id LEFT JOIN v ON d.session_id = v.session_id")
