import os

import pytest
from pyspark.sql import functions as F

from sheetwise.functions import (capped_ratio, derive, format_measure,
                                  rescale, snake_case)
from sheetwise.operators.peers import peer_comparison
from sheetwise.operators.quadrants import quadrants
from sheetwise.sources.csv import csv_collection, csv_scan
from sheetwise.sources.extract import column_profile


@pytest.mark.parametrize("raw,expected", [
    ("timeOnIce", "time_on_ice"), ("date_time_GMT", "date_time_gmt"), ("gameWinningGoal", "game_winning_goal"),
    ("Year_of_Release", "year_of_release"), ("NA_Sales", "na_sales"), ("User_Score", "user_score"),
    ("stolen base ", "stolen_base"), ("Company _(Maker-if known)", "company_maker_if_known"),
    ("Double (2B)", "double_2b"), ("already_snake", "already_snake"), ("faceOffWins", "face_off_wins"),
])
def test_snake_case(raw, expected):
    assert snake_case(raw) == expected


def test_capped_ratio_and_rescale(spark):
    df = spark.createDataFrame([(5, 10), (12, 10), (-1, 10), (3, 0), (None, 4)], "n bigint, d bigint")
    got = [r[0] for r in df.select(capped_ratio(F.col("n"), F.col("d"), 0.0, 1.0)).collect()]
    assert got == [0.5, 1.0, 0.0, None, None]
    scaled = [r[0] for r in spark.createDataFrame([(0.0,), (5.0,), (2.5,), (6.0,)], "x double")
              .select(rescale(F.col("x"), (0, 5), (0.1, 0.9))).collect()]
    assert scaled == pytest.approx([0.1, 0.9, 0.5, 1.06])


def test_formats_and_derive(spark):
    df = spark.createDataFrame([(-1234.0, 0.56), (0.0, 1.0)], "v double, p double")
    got = [tuple(r) for r in df.select(format_measure(F.col("v"), "dollars"), format_measure(F.col("p"), "percent"))
           .collect()]
    assert got == [("-$1,234", "56%"), ("$0", "100%")]
    out = derive(df, {"a": F.col("v") * 2, "b": lambda d: F.col("a") + 1})
    assert [r.b for r in out.collect()] == [-2467.0, 1.0]


def test_csv_scan_by_position(spark, scratch_dir):
    # A made-up file whose header does not describe its rows.
    path = os.path.join(scratch_dir, "festivals.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",Festival_Name,Location\r\n0, Quenovia,\"761,000\"\r\n1, Sorethia,NA\r\n2,\"Ardland, North\",88000\r\n")
    df = csv_scan(spark, path, [("festival_id", "bigint"), ("country", "string"), ("attendance", "bigint")])
    assert [tuple(r) for r in df.orderBy("festival_id").collect()] == [
        (0, " Quenovia", 761000), (1, " Sorethia", None), (2, "Ardland, North", 88000)]
    both = csv_collection(spark, {"a": path, "b": path}, {
        "a": [("id", "bigint"), ("name", "string"), ("n", "bigint")],
        "b": [("id", "bigint"), ("other", "string"), ("m", "bigint")]})
    joined = both["a"].join(both["b"], F.col("a.id") == F.col("b.id")).select("a.id", "b.m")
    assert joined.count() == 3


def test_equal_members_are_all_high(spark):
    rows = [(i, g, 0.1, n) for g, n in (("a", 3), ("b", 7)) for i in range(n)]
    df = spark.createDataFrame(rows, "m int, g string, v double, n int")
    for parts in (1, 2, 5):
        spread = df.repartition(parts)
        assert {r.label for r in peer_comparison(spread, "m", "g", "v").collect()} == {"high"}
        for pane in ((), ("g",)):
            got = quadrants(spread, {"v": ("mean_v", "high_v")}, pane=pane)
            assert {r.high_v for r in got.collect()} == {True}
    panes = quadrants(df, {"n": ("mean_n", "high_n")}, pane=["g"]).select("g", "mean_n").distinct().collect()
    assert sorted(map(tuple, panes)) == [("a", 3.0), ("b", 7.0)]


def test_profile_of_an_empty_table_lists_its_columns(spark):
    none = spark.createDataFrame([], "a int, b string")
    for exact in (True, False):
        got = sorted(tuple(r) for r in column_profile(none, "t", exact=exact).collect())
        assert got == [("t", "a", "int", 0, 0, 0), ("t", "b", "string", 0, 0, 0)]
