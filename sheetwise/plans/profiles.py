"""Column profiles of the raw tables: exact and sketch-based distinct counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sheetwise.sources.extract import column_profile
from sheetwise.sources.tables import RAW_TABLES, read_table

# Stored column names and Spark types of the twelve raw tables, in file order.
RAW_SCHEMAS = {
    "hockey_games": (
        ("game_id", "bigint"), ("season", "bigint"), ("type", "string"), ("date_time_GMT", "timestamp_ntz"),
        ("away_team_id", "bigint"), ("home_team_id", "bigint"), ("away_goals", "bigint"),
        ("home_goals", "bigint"), ("outcome", "string"), ("home_rink_side_start", "string"),
        ("venue", "string"), ("venue_link", "string"), ("venue_time_zone_id", "string"),
        ("venue_time_zone_offset", "bigint"), ("venue_time_zone_tz", "string"),
    ),
    "hockey_plays": (
        ("play_id", "string"), ("game_id", "bigint"), ("team_id_for", "string"),
        ("team_id_against", "string"), ("event", "string"), ("secondaryType", "string"), ("x", "string"),
        ("y", "string"), ("period", "bigint"), ("periodType", "string"), ("periodTime", "bigint"),
        ("periodTimeRemaining", "bigint"), ("dateTime", "timestamp_ntz"), ("goals_away", "bigint"),
        ("goals_home", "bigint"), ("description", "string"), ("st_x", "string"), ("st_y", "string"),
    ),
    "hockey_goals": (
        ("play_id", "string"), ("strength", "string"), ("gameWinningGoal", "boolean"), ("emptyNet", "string"),
    ),
    "hockey_penalties": (
        ("play_id", "string"), ("penaltySeverity", "string"), ("penaltyMinutes", "bigint"),
    ),
    "goalie_game_stats": (
        ("game_id", "bigint"), ("player_id", "bigint"), ("team_id", "bigint"), ("timeOnIce", "bigint"),
        ("assists", "bigint"), ("goals", "bigint"), ("pim", "bigint"), ("shots", "bigint"),
        ("saves", "bigint"), ("powerPlaySaves", "bigint"), ("shortHandedSaves", "bigint"),
        ("evenSaves", "bigint"), ("shortHandedShotsAgainst", "bigint"), ("evenShotsAgainst", "bigint"),
        ("powerPlayShotsAgainst", "bigint"), ("decision", "string"), ("savePercentage", "double"),
        ("powerPlaySavePercentage", "string"), ("evenStrengthSavePercentage", "double"),
    ),
    "skater_game_stats": (
        ("game_id", "bigint"), ("player_id", "bigint"), ("team_id", "bigint"), ("timeOnIce", "bigint"),
        ("assists", "bigint"), ("goals", "bigint"), ("shots", "bigint"), ("hits", "bigint"),
        ("powerPlayGoals", "bigint"), ("powerPlayAssists", "bigint"), ("penaltyMinutes", "bigint"),
        ("faceOffWins", "bigint"), ("faceoffTaken", "bigint"), ("takeaways", "bigint"),
        ("giveaways", "bigint"), ("shortHandedGoals", "bigint"), ("shortHandedAssists", "bigint"),
        ("blocked", "bigint"), ("plusMinus", "bigint"), ("evenTimeOnIce", "bigint"),
        ("shortHandedTimeOnIce", "bigint"), ("powerPlayTimeOnIce", "bigint"),
    ),
    "bestsellers": (
        ("name", "string"), ("author", "string"), ("user_rating", "double"), ("reviews", "bigint"),
        ("price", "bigint"), ("year", "bigint"), ("genre", "string"),
    ),
    "video_game_sales": (
        ("Name", "string"), ("Platform", "string"), ("Year_of_Release", "bigint"), ("Genre", "string"),
        ("Publisher", "string"), ("NA_Sales", "double"), ("EU_Sales", "double"), ("JP_Sales", "double"),
        ("Other_Sales", "double"), ("Global_Sales", "double"), ("Critic_Score", "bigint"),
        ("Critic_Count", "bigint"), ("User_Score", "double"), ("User_Count", "bigint"),
        ("Developer", "string"), ("Rating", "string"),
    ),
    "hitting_stats": (
        ("player_name", "string"), ("position", "string"), ("games", "bigint"), ("at_bat", "bigint"),
        ("runs", "bigint"), ("hits", "bigint"), ("double_2b", "bigint"), ("third_baseman", "bigint"),
        ("home_run", "bigint"), ("run_batted_in", "bigint"), ("a_walk", "bigint"), ("strikeouts", "bigint"),
        ("stolen_base", "bigint"), ("caught_stealing", "bigint"), ("avg", "double"),
        ("on_base_percentage", "double"), ("slugging_percentage", "double"),
        ("on_base_plus_slugging", "double"),
    ),
    "pitching_stats": (
        ("player_name", "string"), ("position", "string"), ("win", "bigint"), ("loss", "bigint"),
        ("earned_run_average", "double"), ("games_played", "bigint"), ("games_started", "bigint"),
        ("complete_game", "bigint"), ("shutout", "bigint"), ("save", "bigint"),
        ("save_opportunity", "string"), ("innings_pitched", "double"), ("hit", "bigint"), ("run", "bigint"),
        ("earned_run", "bigint"), ("home_run", "bigint"), ("hit_batsmen", "bigint"),
        ("base_on_balls", "bigint"), ("strikeouts", "bigint"), ("whip", "double"), ("avg", "double"),
    ),
    "kv_lines": (
        ("session_id", "bigint"), ("seq", "bigint"), ("line", "string"), ("received_at", "timestamp_ntz"),
    ),
    "landing_lines": (
        ("file_name", "string"), ("line_no", "bigint"), ("line", "string"),
    ),
}


def profile_tables(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    """One row per raw table and column: type, rows, NULLs and distinct non-NULL values.

    Each table is profiled by one aggregate over one scan; the per-table
    results (one row per column) are unioned.
    """
    parts = [column_profile(read_table(spark, root, name), name, exact=exact) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def column_profile_exact(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of every raw table with exact distinct counts."""
    return profile_tables(spark, root, exact=True)


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column with HyperLogLog++ estimates of distinct values (within a few percent)."""
    return profile_tables(spark, root, exact=False)


def _profile_sql() -> str:
    parts = []
    for table, cols in RAW_SCHEMAS.items():
        for name, dtype in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, "
                f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(\"{name}\") AS BIGINT) AS null_count, "
                f"CAST(count(DISTINCT \"{name}\") AS BIGINT) AS distinct_count FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()
