"""Refresh of the book workbook from its raw CSV file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.plans import books
from sheetwise.plans.extracts import snapshot_base
from sheetwise.plans.profiles import RAW_SCHEMAS
from sheetwise.sources.csv import csv_scan
from sheetwise.sources.extract import rename_fields, write_snapshot, write_snapshots

# Each report with the measure that its control total adds up.
BOOK_REPORTS = {
    "books_genre_engagement": (books.genre_engagement, "avg_reviews"),
    "books_top_by_year": (books.top_by_year, "score"),
    "books_top_authors": (books.top_authors, "score"),
    "books_top_revenue": (books.top_revenue, "revenue"),
}


def refresh_books(spark: SparkSession, csv_path: str, base: str | None = None) -> DataFrame:
    """Load the raw file at ``csv_path`` into the snapshot ``bestsellers`` and rerun all reports on it.

    The reports read the snapshot alone, and their rows replace those of the last refresh together.  Returns a row per report with
    its rows and the sum of its measure, to compare with the last refresh.
    """
    target = snapshot_base(spark, base)
    table = write_snapshot(rename_fields(csv_scan(spark, csv_path, RAW_SCHEMAS["bestsellers"], exact=True)), target, "bestsellers")
    written = write_snapshots({name: report(table) for name, (report, _) in BOOK_REPORTS.items()}, target)
    totals = [written[name].agg(F.count("*").alias("row_count"), F.sum(F.col(measure).cast("double")).alias("total")).select(
        F.lit(name).alias("report"), "row_count", "total") for name, (_, measure) in BOOK_REPORTS.items()]
    return reduce(DataFrame.unionByName, totals)


WORKBOOK_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, CAST(sum({measure}) AS DOUBLE) AS total FROM ({sql})"
    for name, measure, sql in (("books_genre_engagement", "avg_reviews", books.BOOKS_GENRE_ENGAGEMENT_SQL), ("books_top_by_year", "score", books.TOP_BOOKS_BY_YEAR_SQL),
                               ("books_top_authors", "score", books.TOP_AUTHORS_SQL), ("books_top_revenue", "revenue", books.TOP_REVENUE_SQL)))
