import pytest

from sheetwise.plans import books, games, hockey
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_limits_groups_before_the_shuffle(spark):
    df = books.books_top_by_year(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<name:string,user_rating:double,reviews:bigint,year:bigint>" in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_filters_reach_the_scan(spark):
    df = games.games_genre_engagement(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(Genre" in plan or "PushedFilters: [IsNotNull(Genre), In(Genre" in plan
    goalies = hockey.hockey_goalies(spark, f"{data_root()}/sf0.001")
    assert "In(decision, [L,W])" in goalies._jdf.queryExecution().executedPlan().toString()


def test_results_survive_repartitioning(spark):
    root = f"{data_root()}/odd"
    raw = spark.read.parquet(f"{root}/bestsellers.parquet")
    a = {tuple(r) for r in books.top_by_year(raw.repartition(7)).collect()}
    b = {tuple(r) for r in books.top_by_year(raw.coalesce(1)).collect()}
    assert a == b
