"""Video game reports: best titles per release year, engagement by genre, top publishers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.operators.distribution import box_summary
from sheetwise.operators.measures import filter_members, having_not_null, weighted
from sheetwise.operators.ranking import best_within, top_members, top_per_group, with_group_total
from sheetwise.plans.books import box_sql
from sheetwise.session import materialize
from sheetwise.sources.tables import read_table

EARLY_YEARS = tuple(range(1980, 2005))  # release years 1980 to 2004
LATE_YEARS = tuple(range(2005, 2018)) + (2020,)  # release years 2005 to 2017, and 2020
# The twelve genres of the engagement report.
GENRES = ("Action", "Adventure", "Fighting", "Misc", "Platform", "Puzzle", "Racing", "Role-Playing",
          "Shooter", "Simulation", "Sports", "Strategy")


def _games(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_game_sales")


def best_titles(games: DataFrame, years: Sequence[int], k: int = 3) -> DataFrame:
    """Top ``k`` titles per release year by mean ``User_Score * User_Count``, each in its best year only.

    Both ranks are taken over all scored marks before either filter: a title
    keeps a year only if it ranks 1..k there and that year is (one of) its best,
    so a year may keep fewer than ``k`` titles and nobody is promoted.
    """
    kept = filter_members(games, "Year_of_Release", years)
    marks = kept.groupBy(F.col("Year_of_Release").alias("year"), F.col("Name").alias("name")).agg(
        F.avg("User_Score").alias("avg_user_score"),
        F.sum("Global_Sales").alias("global_sales"),
        weighted(F.col("User_Score"), F.col("User_Count"), "avg").alias("score"),
    ).where(F.col("score").isNotNull())
    # Both ranks read the same marks: materialize them once instead of
    # re-aggregating the raw rows per branch.
    marks = materialize(marks)
    in_year = top_per_group(marks, "year", "score", k, name="year_rank")
    best_years = best_within(marks, "name", "score").select("year", "name")
    chosen = in_year.join(best_years.withColumnRenamed("name", "_n").withColumnRenamed("year", "_y"),
                          (F.col("year") == F.col("_y")) & F.col("name").eqNullSafe(F.col("_n")), "left_semi")
    return chosen.select("year", "name", "avg_user_score", "global_sales", "score", "year_rank")


def games_best_early(spark: SparkSession, root: str) -> DataFrame:
    """Top three titles per release year 1980-2004, each shown only in its own best year."""
    return best_titles(_games(spark, root), EARLY_YEARS)


def games_best_late(spark: SparkSession, root: str) -> DataFrame:
    """Top three titles per release year 2005-2017 and 2020, each only in its best year."""
    return best_titles(_games(spark, root), LATE_YEARS)


def _best_titles_sql(years: Sequence[int]) -> str:
    listed = ", ".join(str(y) for y in years)
    return f"""
WITH marks AS (
  SELECT Year_of_Release AS year, Name AS name, avg(User_Score) AS avg_user_score,
         sum(Global_Sales) AS global_sales, avg(User_Score * User_Count) AS score
  FROM video_game_sales WHERE Year_of_Release IN ({listed}) GROUP BY Year_of_Release, Name),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY round(score, 6) DESC) AS year_rank,
            rank() OVER (PARTITION BY name ORDER BY round(score, 6) DESC) AS title_rank
  FROM marks WHERE score IS NOT NULL)
SELECT year, name, avg_user_score, global_sales, score, CAST(year_rank AS BIGINT) AS year_rank
FROM ranked WHERE year_rank <= 3 AND title_rank = 1
"""


BEST_EARLY_TITLES_SQL = _best_titles_sql(EARLY_YEARS)
BEST_LATE_TITLES_SQL = _best_titles_sql(LATE_YEARS)


def genre_engagement(games: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """User counts per (genre, year) for the listed genres with a box summary per genre.

    Presented with genres ascending by their total.
    """
    kept = filter_members(games, "Genre", genres)
    marks = kept.groupBy(F.col("Genre").alias("genre"), F.col("Year_of_Release").alias("year")).agg(
        F.sum("User_Count").cast("bigint").alias("total_users"))
    marks = having_not_null(marks, "total_users")
    marks = with_group_total(marks, "genre", "total_users", "genre_total")
    marks = marks.withColumn("genre_total", F.col("genre_total").cast("bigint"))
    boxed = box_summary(marks, "genre", "total_users")
    return boxed.select("genre", "year", "total_users", "genre_total", "q1", "median", "q3",
                        "lower_whisker", "upper_whisker", "outlier").orderBy("genre_total", "genre", "year")


def games_genre_engagement(spark: SparkSession, root: str) -> DataFrame:
    """User counts per genre and year for twelve genres, with a box summary per genre."""
    return genre_engagement(_games(spark, root))


GENRE_ENGAGEMENT_SQL = box_sql(
    "SELECT genre, year, total_users, CAST(sum(total_users) OVER (PARTITION BY genre) AS BIGINT) AS genre_total "
    "FROM (SELECT Genre AS genre, Year_of_Release AS year, CAST(sum(User_Count) AS BIGINT) AS total_users "
    "FROM video_game_sales WHERE Genre IN (" + ", ".join(f"'{g}'" for g in GENRES) + ") "
    "GROUP BY Genre, Year_of_Release HAVING sum(User_Count) IS NOT NULL)",
    "genre", "total_users")


def top_publishers(games: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` publishers with the largest summed ``User_Count * User_Score``."""
    per_publisher = games.groupBy(F.col("Publisher").alias("publisher")).agg(
        weighted(F.col("User_Count"), F.col("User_Score"), "sum").alias("score"))
    return top_members(per_publisher, "publisher", F.round("score", 6), n)


def games_top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Ten publishers with the largest summed user count times user score."""
    return top_publishers(_games(spark, root))


TOP_PUBLISHERS_SQL = """
SELECT Publisher AS publisher, sum(User_Count * User_Score) AS score FROM video_game_sales GROUP BY Publisher
ORDER BY round(score, 6) DESC NULLS LAST, publisher ASC NULLS LAST LIMIT 10
"""
