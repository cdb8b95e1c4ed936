import pytest
from pyspark.sql import Row

from sheetwise.plans import books
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (books.books_top_by_year, books.TOP_BOOKS_BY_YEAR_SQL, ["year", "name"]),
    (books.books_genre_engagement, books.BOOKS_GENRE_ENGAGEMENT_SQL, ["genre", "year"]),
    (books.books_top_authors, books.TOP_AUTHORS_SQL, ["author"]),
    (books.books_top_revenue, books.TOP_REVENUE_SQL, ["author", "name"]),
    (books.format_revenue, books.FORMAT_REVENUE_SQL, ["author"]),
    (books.books_rating_crosstab, books.RATING_CROSSTAB_SQL, ["name"]),
    (books.rating_rescale, books.RATING_RESCALE_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    root = f"{data_root()}/{folder}"
    assert_same(query(spark, root), duckdb_frame(root, sql), key)


def test_rank_ties_and_null_scores(spark):
    # Worked example: 2000 has A 9, B 8, C 7, D 7, E 1; 2001 has A 10 and F with no score.
    rows = [Row(year=2000, name=n, user_rating=s, reviews=1) for n, s in
            [("A", 9.0), ("B", 8.0), ("C", 7.0), ("D", 7.0), ("E", 1.0)]]
    rows += [Row(year=2001, name="A", user_rating=10.0, reviews=1), Row(year=2001, name="F", user_rating=None, reviews=1)]
    df = spark.createDataFrame(rows, "year bigint, name string, user_rating double, reviews bigint")
    got = sorted((r.year, r.name, r.rank) for r in books.top_by_year(df).collect())
    assert got == [(2000, "A", 1), (2000, "B", 2), (2000, "C", 3), (2000, "D", 3), (2001, "A", 1)]


def test_box_summary_example(spark):
    from sheetwise.operators.distribution import box_summary

    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 100)] + [("g", None)], "g string, v double")
    out = {r.v: r for r in box_summary(df, "g", "v").collect()}
    r = out[1.0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == (2.25, 3.5, 4.75, 1.0, 5.0)
    assert out[100.0].outlier is True and out[5.0].outlier is False and out[None].outlier is None
    hinges = {r.v: r for r in box_summary(df, "g", "v", method="hinges").collect()}
    assert (hinges[1.0].q1, hinges[1.0].q3) == (2.0, 5.0)


def test_dollar_format(spark):
    from pyspark.sql import functions as F

    from sheetwise.functions.formatting import format_dollars

    df = spark.createDataFrame([(0,), (1234,), (-1234,), (1234567,), (None,)], "v bigint")
    got = [r[0] for r in df.select(format_dollars(F.col("v"))).collect()]
    assert got == ["$0", "$1,234", "-$1,234", "$1,234,567", None]
