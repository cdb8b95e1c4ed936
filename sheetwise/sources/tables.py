"""Raw table access and the copy rules the raw tables follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.session import table_path

# Raw tables of the sports, media and key/value jobs, by name.
SPORTS_TABLES = (
    "hockey_games", "hockey_plays", "hockey_goals", "hockey_penalties",
    "goalie_game_stats", "skater_game_stats",
)
MEDIA_TABLES = ("bestsellers", "video_game_sales", "hitting_stats", "pitching_stats")
TEXT_TABLES = ("kv_lines", "landing_lines")
RAW_TABLES = SPORTS_TABLES + MEDIA_TABLES + TEXT_TABLES

# Key columns whose equal values mark exact copies of one row.
COPY_KEYS = {
    "hockey_games": ("game_id",),
    "hockey_plays": ("play_id",),
    "hockey_goals": ("play_id",),
    "hockey_penalties": ("play_id",),
    "hockey_play_players": ("play_id", "player_id"),
    "skater_game_stats": ("game_id", "player_id"),
    "goalie_game_stats": ("game_id", "player_id"),
    "kv_lines": ("session_id", "seq"),
    "landing_lines": ("file_name", "line_no"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_once(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
              by_key: bool = False) -> DataFrame:
    """Read a raw table with copies collapsed to one row per copy key.

    ``columns`` prunes the scan; copy keys are always kept.  Rows that share a
    copy key are exact copies, so grouping on all selected columns yields one
    row per key; that is a key-only hash aggregate (no per-row buffers, even
    for text columns) with a map-side step before the shuffle.

    ``by_key=True`` groups by the copy key alone instead (a sort-based
    aggregate, also reduced map-side): its output is already clustered and
    sorted by the key, so a following sort-merge join on that key needs no
    second shuffle of the table.  Copy keys are never NULL, and the read
    says so with an explicit filter, so every keyed read of a table plans
    alike (joins on the key infer the same filter) and shares one shuffle.
    """
    df = read_table(spark, root, name)
    keys = COPY_KEYS[name]
    if columns is not None:
        wanted = list(dict.fromkeys([*keys, *columns]))
        df = df.select(*wanted)
    if by_key:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return df.where(present).dropDuplicates(list(keys))
    return df.dropDuplicates()


def play_index(play_id_col: str = "play_id"):
    """Event index of a play: the integer after the last ``_`` of its id."""
    return F.substring_index(F.col(play_id_col), "_", -1).try_cast("bigint")
