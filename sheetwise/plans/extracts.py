"""Snapshot jobs: typed, snake_case Parquet copies that the reports read instead of raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.functions.names import snake_case
from sheetwise.plans.hockey import HOCKEY_EDGES
from sheetwise.session import checkpoint_root
from sheetwise.sources.extract import read_snapshots, relationship_table, rename_fields, write_snapshot, write_snapshots
from sheetwise.sources.tables import SPORTS_TABLES, read_table


def snapshot_base(spark: SparkSession, base: str | None = None) -> str:
    """Folder holding snapshots: ``base`` if given, else one below the shared checkpoint folder."""
    return base or f"{checkpoint_root(spark)}/sheetwise/snapshots"


def extract_table(spark: SparkSession, root: str, name: str, base: str | None = None,
                  retype: dict | None = None) -> DataFrame:
    """Snapshot one raw table with snake_case names, captions and roles; rows read back."""
    typed = rename_fields(read_table(spark, root, name), retype)
    return write_snapshot(typed, snapshot_base(spark, base), name)


def books_extract(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed snake_case snapshot of the bestseller rows."""
    return extract_table(spark, root, "bestsellers", base)


def video_games_extract(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed snake_case snapshot of the video game sales rows."""
    return extract_table(spark, root, "video_game_sales", base)


def hitters_extract(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed snake_case snapshot of the career hitting rows."""
    return extract_table(spark, root, "hitting_stats", base)


def pitchers_extract(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Typed snake_case snapshot of the career pitching rows."""
    return extract_table(spark, root, "pitching_stats", base)


def hockey_extract(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Snapshot the six related hockey tables, record their key equalities, report what was written.

    The winning-goal flag becomes 0/1.  All tables are published as one version, so readers never mix
    two.  Output: one row per input table with rows and columns written, counted from the snapshots.
    """
    retype = {"hockey_goals": {"gameWinningGoal": F.col("gameWinningGoal").cast("bigint")}}
    tables = {name: rename_fields(read_table(spark, root, name), retype.get(name)) for name in SPORTS_TABLES}
    tables["hockey_relationships"] = relationship_table(spark, [(c, snake_case(ck), p, snake_case(pk)) for c, ck, p, pk in HOCKEY_EDGES])
    written = write_snapshots(tables, snapshot_base(spark, base))
    reports = [written[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(written[name].columns)).cast("bigint").alias("column_count")) for name in SPORTS_TABLES]
    return reduce(DataFrame.unionByName, reports)


def read_together(spark: SparkSession, base: str, names=SPORTS_TABLES) -> dict[str, DataFrame]:
    """Snapshots of related tables, all of one version, each aliased by its table name.

    Column names that clash across the tables (``game_id``, ``play_id``,
    ``team_id`` ...) are then addressed as ``F.col("hockey_plays.game_id")``.
    """
    return {name: df.alias(name) for name, df in read_snapshots(spark, base, names).items()}


def extract_sql(table: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f'"{c}" AS {snake_case(c)}' for c in columns) + f" FROM {table}"


def _extract_sql(table: str) -> str:
    from sheetwise.plans.profiles import RAW_SCHEMAS

    return extract_sql(table, [c for c, _ in RAW_SCHEMAS[table]])


BOOKS_EXTRACT_SQL = _extract_sql("bestsellers")
VIDEO_GAMES_EXTRACT_SQL = _extract_sql("video_game_sales")
HITTERS_EXTRACT_SQL = _extract_sql("hitting_stats")
PITCHERS_EXTRACT_SQL = _extract_sql("pitching_stats")


def _hockey_extract_sql() -> str:
    from sheetwise.plans.profiles import RAW_SCHEMAS

    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({len(RAW_SCHEMAS[t])} AS BIGINT) AS column_count FROM {t}" for t in SPORTS_TABLES)


HOCKEY_EXTRACT_SQL = _hockey_extract_sql()
