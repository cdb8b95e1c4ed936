"""Bestseller reports: engagement by genre, best books per year, top authors, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.functions.arithmetic import rescale
from sheetwise.functions.formatting import format_dollars
from sheetwise.operators.distribution import box_summary
from sheetwise.operators.measures import crosstab, weighted
from sheetwise.operators.joins import join_on_groups
from sheetwise.operators.ranking import top_members, top_per_group
from sheetwise.sources.tables import read_table

LIST_YEARS = tuple(range(2009, 2020))  # list years laid out by the crosstab, 2009 to 2019


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bestsellers")


def top_by_year(books: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best books of each year by mean ``user_rating * reviews``, ties included."""
    marks = books.groupBy("year", "name").agg(
        F.avg("user_rating").alias("avg_rating"),
        weighted(F.col("user_rating"), F.col("reviews"), "avg").alias("score"),
    )
    return top_per_group(marks, "year", "score", k).select("year", "name", "avg_rating", "score", "rank")


def books_top_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Top three books per list year by average rating times reviews."""
    return top_by_year(_books(spark, root))


TOP_BOOKS_BY_YEAR_SQL = """
WITH marks AS (
  SELECT year, name, avg(user_rating) AS avg_rating, avg(user_rating * reviews) AS score
  FROM bestsellers GROUP BY year, name),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY round(score, 6) DESC) AS rnk
  FROM marks WHERE score IS NOT NULL)
SELECT year, name, avg_rating, score, CAST(rnk AS BIGINT) AS rank FROM ranked WHERE rnk <= 3
"""


def genre_engagement(books: DataFrame) -> DataFrame:
    """Mean reviews per (genre, year) with a box summary of those means per genre."""
    marks = books.groupBy("genre", "year").agg(F.avg("reviews").alias("avg_reviews"))
    return box_summary(marks, "genre", "avg_reviews").select(
        "genre", "year", "avg_reviews", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier")


def books_genre_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Average reviews per genre and year, with a box plot of the yearly averages per genre."""
    return genre_engagement(_books(spark, root))


def box_sql(marks_sql: str, group: str, value: str, extra: str = "") -> str:
    """SQL for a box summary of ``value`` per ``group`` over a marks query."""
    return f"""
WITH marks AS ({marks_sql}),
stats AS (
  SELECT {group} AS g, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3
  FROM marks WHERE {value} IS NOT NULL GROUP BY {group}),
wh AS (
  SELECT s.g,
         min(CASE WHEN m.{value} >= s.q1 - 1.5 * (s.q3 - s.q1) THEN m.{value} END) AS lower_whisker,
         max(CASE WHEN m.{value} <= s.q3 + 1.5 * (s.q3 - s.q1) THEN m.{value} END) AS upper_whisker
  FROM marks m JOIN stats s ON m.{group} IS NOT DISTINCT FROM s.g
  WHERE m.{value} IS NOT NULL GROUP BY s.g)
SELECT m.*{extra}, s.q1, s.median, s.q3, w.lower_whisker, w.upper_whisker,
       CASE WHEN m.{value} IS NULL THEN NULL
            ELSE (m.{value} < w.lower_whisker OR m.{value} > w.upper_whisker) END AS outlier
FROM marks m
LEFT JOIN stats s ON m.{group} IS NOT DISTINCT FROM s.g
LEFT JOIN wh w ON m.{group} IS NOT DISTINCT FROM w.g
"""


BOOKS_GENRE_ENGAGEMENT_SQL = box_sql(
    "SELECT genre, year, avg(reviews) AS avg_reviews FROM bestsellers GROUP BY genre, year",
    "genre", "avg_reviews")


def top_authors(books: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most reviews, shown with their rating-times-reviews score."""
    per_author = books.groupBy("author").agg(
        F.sum("reviews").cast("bigint").alias("total_reviews"),
        weighted(F.col("user_rating"), F.col("reviews"), "sum").alias("score"),
    )
    return top_members(per_author, "author", "total_reviews", n)


def books_top_authors(spark: SparkSession, root: str) -> DataFrame:
    """Ten authors with the most reviews and their summed rating-times-reviews."""
    return top_authors(_books(spark, root))


TOP_AUTHORS_SQL = """
SELECT author, CAST(sum(reviews) AS BIGINT) AS total_reviews, sum(user_rating * reviews) AS score
FROM bestsellers GROUP BY author
ORDER BY total_reviews DESC NULLS LAST, author ASC NULLS LAST LIMIT 10
"""


def top_revenue(books: DataFrame, n: int = 10) -> DataFrame:
    """Revenue per (author, name) for the ``n`` highest-earning authors, as dollars."""
    revenue = F.col("price").cast("bigint") * F.col("reviews").cast("bigint")
    pairs = books.groupBy("author", "name").agg(F.sum(revenue).alias("revenue"))
    per_author = pairs.groupBy("author").agg(F.sum("revenue").alias("author_revenue"))
    chosen = top_members(per_author, "author", "author_revenue", n)
    # ``chosen`` holds at most n rows, so broadcasting it is bounded.
    joined = join_on_groups(pairs, F.broadcast(chosen), ["author"], "inner")
    return joined.select("author", "name", "revenue", "author_revenue",
                         format_dollars(F.col("revenue")).alias("revenue_text"))


def books_top_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every book by the ten highest-earning authors, formatted as dollars."""
    return top_revenue(_books(spark, root))


TOP_REVENUE_SQL = """
WITH pairs AS (
  SELECT author, name, sum(price * reviews) AS revenue FROM bestsellers GROUP BY author, name),
authors AS (
  SELECT author, sum(revenue) AS author_revenue FROM pairs GROUP BY author
  ORDER BY author_revenue DESC NULLS LAST, author ASC NULLS LAST LIMIT 10)
SELECT p.author, p.name, CAST(p.revenue AS BIGINT) AS revenue, CAST(a.author_revenue AS BIGINT) AS author_revenue,
       CASE WHEN p.revenue IS NULL THEN NULL
            ELSE (CASE WHEN p.revenue < 0 THEN '-' ELSE '' END) || '$' || format('{:,}', abs(p.revenue)::BIGINT) END
         AS revenue_text
FROM pairs p JOIN authors a ON p.author IS NOT DISTINCT FROM a.author
"""


def author_revenue_text(books: DataFrame) -> DataFrame:
    """Each author's summed ``price * reviews`` and its whole-dollar text."""
    revenue = F.col("price").cast("bigint") * F.col("reviews").cast("bigint")
    per_author = books.groupBy("author").agg(F.sum(revenue).alias("revenue"))
    return per_author.withColumn("revenue_text", format_dollars(F.col("revenue")))


def format_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each author's revenue as whole dollars with thousands separators."""
    return author_revenue_text(_books(spark, root))


FORMAT_REVENUE_SQL = """
WITH a AS (SELECT author, sum(price * reviews) AS revenue FROM bestsellers GROUP BY author)
SELECT author, CAST(revenue AS BIGINT) AS revenue,
       CASE WHEN revenue IS NULL THEN NULL
            ELSE (CASE WHEN revenue < 0 THEN '-' ELSE '' END) || '$' || format('{:,}', abs(revenue)::BIGINT) END
         AS revenue_text
FROM a
"""


def rating_crosstab(books: DataFrame, years=LIST_YEARS) -> DataFrame:
    """Average rating per name with one column per list year (``y2009`` ...)."""
    return crosstab(books, "name", "year", list(years), F.avg("user_rating"), name="y{}")


def books_rating_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Each book's average rating laid out with one column per list year 2009-2019."""
    return rating_crosstab(_books(spark, root))


RATING_CROSSTAB_SQL = "SELECT name, " + ", ".join(
    f"avg(CASE WHEN year = {y} THEN user_rating END) AS y{y}" for y in LIST_YEARS) + " FROM bestsellers GROUP BY name"


def rating_rescale(spark: SparkSession, root: str) -> DataFrame:
    """Book ratings mapped linearly from 0..5 onto 0.1..0.9 display weights."""
    books = _books(spark, root)
    return books.select("name", "year", "user_rating",
                        rescale(F.col("user_rating"), (0.0, 5.0), (0.1, 0.9)).alias("scaled"))


RATING_RESCALE_SQL = """
SELECT name, year, user_rating, 0.1 + (user_rating - 0) * (0.9 - 0.1) / (5 - 0) AS scaled FROM bestsellers
"""
