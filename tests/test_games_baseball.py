import pytest
from pyspark.sql import Row

from sheetwise.plans import baseball, games
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (games.games_best_early, games.BEST_EARLY_TITLES_SQL, ["year", "name"]),
    (games.games_best_late, games.BEST_LATE_TITLES_SQL, ["year", "name"]),
    (games.games_genre_engagement, games.GENRE_ENGAGEMENT_SQL, ["genre", "year"]),
    (games.games_top_publishers, games.TOP_PUBLISHERS_SQL, ["publisher"]),
    (baseball.hitters_quadrant, baseball.HITTERS_QUADRANT_SQL, ["player_name", "position"]),
    (baseball.hitters_true_outcomes, baseball.HITTERS_TRUE_OUTCOMES_SQL, ["player_name", "measure"]),
    (baseball.hitters_top_performers, baseball.HITTERS_TOP_PERFORMERS_SQL, ["player_name"]),
    (baseball.hitters_top_strikeouts, baseball.HITTERS_TOP_STRIKEOUTS_SQL, ["player_name", "measure"]),
    (baseball.hitters_batting_average, baseball.HITTERS_BATTING_AVERAGE_SQL, ["player_name"]),
    (baseball.hitters_namesakes, baseball.HITTERS_NAMESAKES_SQL, ["player_name"]),
    (baseball.pitchers_quadrant, baseball.PITCHERS_QUADRANT_SQL, ["player_name"]),
    (baseball.pitchers_durability, baseball.PITCHERS_DURABILITY_SQL, ["player_name"]),
    (baseball.pitchers_profile, baseball.PITCHERS_PROFILE_SQL, ["player_name", "measure"]),
    (baseball.pitchers_power_control, baseball.PITCHERS_POWER_CONTROL_SQL, ["player_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    root = f"{data_root()}/{folder}"
    assert_same(query(spark, root), duckdb_frame(root, sql), key)


def test_best_year_removes_without_promoting(spark):
    # Title A is first in 2000 but better in 2001, so 2000 keeps only B, C, D.
    schema = ("Name string, Year_of_Release bigint, User_Score double, User_Count bigint, Global_Sales double")
    rows = [("A", 2000, 9.0, 1, 1.0), ("B", 2000, 8.0, 1, 1.0), ("C", 2000, 7.0, 1, 1.0),
            ("D", 2000, 7.0, 1, 1.0), ("E", 2000, 1.0, 1, 1.0), ("A", 2001, 10.0, 1, 1.0),
            ("F", 2001, None, 1, 1.0)]
    df = spark.createDataFrame(rows, schema)
    got = sorted((r.year, r.name, r.year_rank) for r in games.best_titles(df, [2000, 2001]).collect())
    assert got == [(2000, "B", 2), (2000, "C", 3), (2000, "D", 3), (2001, "A", 1)]


def test_summed_rate_differs_from_ratio_of_sums(spark):
    rows = [Row(player_name="p", strikeouts=9, base_on_balls=1, home_run=0, innings_pitched=9.0, whip=1.0),
            Row(player_name="p", strikeouts=1, base_on_balls=1, home_run=0, innings_pitched=3.0, whip=1.0),
            Row(player_name="p", strikeouts=2, base_on_balls=1, home_run=0, innings_pitched=0.0, whip=1.0)]
    df = spark.createDataFrame(rows)
    got = {r.measure: r.value for r in baseball.profile(df).collect()}
    assert got["k_per_9"] == pytest.approx(12.0)
    assert got["k_per_bb"] == pytest.approx(4.0)


def test_unknown_statistic_gives_nulls(spark):
    df = spark.createDataFrame([Row(player_name="a", home_run=3, run_batted_in=1, on_base_plus_slugging=0.5,
                                    avg=0.3, hits=2, runs=1)])
    assert [r.value for r in baseball.top_performers(df, "Nope").collect()] == [None]
    assert [r.value for r in baseball.top_performers(df, "RBIs").collect()] == [1.0]
