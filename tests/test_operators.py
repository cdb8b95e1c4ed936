from datetime import date

import pytest
from pyspark.sql import functions as F

from sheetwise.functions.arithmetic import steady_sum
from sheetwise.operators.measures import crosstab, measures_long, outcome_shares, weighted_score
from sheetwise.operators.peers import peer_comparison
from sheetwise.operators.quadrants import quadrants
from sheetwise.operators.ranking import keep_members, pick_preferred, sort_by_measure, sort_manual, top_members
from sheetwise.operators.relations import Edge, Relationships, related_aggregate
from sheetwise.operators.sequences import steps_to_next, steps_to_terminal
from sheetwise.operators.series import normalize_to_last, relative_trend, series_validity, trend_slope


def test_top_members_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 7)], "m string, v bigint")
    assert [r.m for r in top_members(df, "m", "v", 4).collect()] == ["d", "a", "b", None]
    chosen = top_members(df, "m", "v", 4)
    rows = spark.createDataFrame([(None, 1), ("a", 2), ("c", 3)], "m string, x bigint")
    assert sorted(r.x for r in keep_members(rows, chosen, "m").collect()) == [1, 2]


def test_manual_and_measure_sorts(spark):
    df = spark.createDataFrame([("x", 1), ("b", 5), ("a", 2), ("a", 2)], "d string, v bigint")
    assert [r.d for r in sort_manual(df, "d", ["b", "a"]).collect()] == ["b", "a", "a", "x"]
    assert [r.d for r in sort_by_measure(df, "d", "v").collect()] == ["x", "a", "a", "b"]


def test_pick_preferred_lowest_priority_then_id(spark):
    df = spark.createDataFrame([(1, 3, 10), (1, 1, 12), (1, 1, 11), (2, 2, 5)], "k int, p int, id int")
    got = {r.k: r.id for r in pick_preferred(df, "k", F.col("p"), "id", ["id"]).collect()}
    assert got == {1: 11, 2: 5}


def test_shares_sum_to_one_and_long_form(spark):
    df = spark.createDataFrame([("p", 10, 2, 3, 1), ("p", 20, 1, 5, 2), ("q", 0, 0, 0, 0)],
                               "n string, ab bigint, hr bigint, k bigint, w bigint")
    shares = outcome_shares({"hr": F.col("hr"), "k": F.col("k"), "w": F.col("w")}, F.col("ab") + F.col("w"))
    out = df.groupBy("n").agg(*[c.alias(k) for k, c in shares.items()])
    rows = {r.n: r for r in out.collect()}
    assert rows["p"].hr + rows["p"].k + rows["p"].w + rows["p"].other == pytest.approx(1.0)
    assert rows["q"].hr is None and rows["q"].other is None
    long = measures_long(out, ["n"], ["hr", "other"]).where(F.col("n") == "p").collect()
    assert sorted(r.measure for r in long) == ["hr", "other"]


def test_crosstab_keeps_rows_without_listed_years(spark):
    df = spark.createDataFrame([("a", 2009, 4.0), ("a", 2009, 5.0), ("b", 2030, 3.0)], "name string, y bigint, r double")
    got = {r.name: (r.y2009, r.y2010) for r in crosstab(df, "name", "y", [2009, 2010], F.avg("r"), "y{}").collect()}
    assert got == {"a": (4.5, None), "b": (None, None)}


def test_weighted_score_is_not_divided_by_weight(spark):
    df = spark.createDataFrame([("a", 4.0, 10), ("a", 5.0, 2), ("a", None, 3)], "g string, v double, w bigint")
    assert weighted_score(df, "g", "v", "w").first().score == 50.0
    assert weighted_score(df, "g", "v", "w", "avg").first().score == 25.0


def test_related_aggregate_counts_each_row_once(spark):
    # One game with two goalie rows (20 and 30 saves) and three skater rows of one goal each.
    games = spark.createDataFrame([(1, 2000), (2, 2001)], "game_id bigint, season bigint")
    goalies = spark.createDataFrame([(1, 20), (1, 30), (9, 5)], "game_id bigint, saves bigint")
    skaters = spark.createDataFrame([(1, 1), (1, 1), (1, 1)], "game_id bigint, goals bigint")
    rel = Relationships({"games": games, "goalies": goalies, "skaters": skaters},
                        [Edge("goalies", "game_id", "games", "game_id"), Edge("skaters", "game_id", "games", "game_id")])
    out = related_aggregate(rel, "games", ["season"], {
        "games": ("games", "count", "*"), "saves": ("goalies", "sum", "saves"),
        "goals": ("skaters", "sum", "goals"), "mean_saves": ("goalies", "avg", "saves")})
    got = {r.season: (r.games, r.saves, r.goals, r.mean_saves) for r in out.collect()}
    assert got == {2000: (1, 50, 3, 25.0), 2001: (1, 0, 0, None), None: (0, 5, 0, 5.0)}
    with pytest.raises(ValueError):
        related_aggregate(rel, "games", ["season"], {"most": ("goalies", "max", "saves")})


def test_peer_means(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (2, 0, 20.0), (3, 0, 30.0), (4, 1, 5.0), (5, None, 1.0)],
                               "id bigint, g int, v double")
    got = {r.id: (r.peer_mean, r.label) for r in peer_comparison(df, "id", "g", "v").collect()}
    assert got == {1: (25.0, "low"), 2: (20.0, "high"), 3: (15.0, "high"), 4: (None, None)}


def test_slopes_and_normalising(spark):
    series = spark.createDataFrame([(1, d, a, b) for d, a, b in [(1, 1.0, 0.0), (2, 3.0, 4.0), (3, 5.0, 8.0)]]
                                   + [(2, 1, 7.0, 1.0)], "user_id bigint, day int, a double, b double")
    got = {r.user_id: (r.slope_a, r.ratio) for r in relative_trend(series, "user_id", "day").collect()}
    assert got[1] == pytest.approx((2.0, 0.5)) and got[2] == (None, None)
    slopes = {r.user_id: r.slope for r in trend_slope(series, "user_id", "day", "a").collect()}
    assert slopes == {1: pytest.approx(2.0), 2: None}
    norm = {(r.user_id, r.day): r.normalized for r in normalize_to_last(series, "user_id", "day", "a").collect()}
    assert norm[(1, 1)] == pytest.approx(0.2) and norm[(2, 1)] == 1.0


def test_validity_with_nan(spark):
    series = spark.createDataFrame([(1, 1, -1.0, -2.0), (2, 1, float("nan"), 1.0), (3, 1, 60000.0, 1.0), (4, 1, 1.0, 1.0)],
                                   "user_id bigint, day int, a double, b double")
    got = {r.user_id: (r.out_of_bounds, r.invalid) for r in series_validity(series, "user_id").collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (True, False), 4: (False, False)}


def test_steps_to_terminal_example(spark):
    df = spark.createDataFrame([(1, i + 1, e) for i, e in enumerate(["view", "click", "view", "purchase", "click"])],
                               "g bigint, n bigint, state string")
    got = {r.state: (r.mean_steps, r.finished, r.unfinished) for r in
           steps_to_terminal(df, "g", "n", "state", ["purchase"]).collect()}
    assert got == {"view": (2.0, 2, 0), "click": (2.0, 1, 1)}


@pytest.mark.parametrize("kind, groups", [("bigint", [None, 0, 7]), ("string", [None, "", "0"]), ("date", [None, date(1970, 1, 1)])])
def test_steps_keep_null_groups_and_rows_without_an_index(spark, kind, groups):
    """A group of NULLs is one of its own, and rows without an index come first."""
    indices = [None, -5, 0, 1, 2, 4, 9]
    rows = [(g, n, "t" if (i + k) % 3 == 2 else None if i == 3 else "a") for k, g in enumerate(groups) for i, n in enumerate(indices)]
    df = spark.createDataFrame(rows, f"g {kind}, n bigint, e string")
    got = steps_to_next(df, "g", "n", F.col("e") == "t", 2)
    assert got.columns == ["g", "n", "e", "step", "steps_to_target"]
    expected = set()
    for g in groups:
        events = [e for other, _, e in rows if other == g]
        for i, (n, e) in enumerate(zip(indices, events)):
            expected.add((g, n, e, i + 1, next((j - i for j in range(i + 1, len(events)) if events[j] == "t"), None)))
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(rows)


def test_steps_shuffle_the_rows_once(spark):
    """Only summaries of chunks move for the join, and they are made from the same shuffled rows."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(2000).selectExpr("id % 3 AS g", "id AS n", "if(id % 7 = 0, 't', 'a') AS state")
        df = df.withColumn("g", F.expr("nullif(g, 2)"))
        steps = steps_to_terminal(df, "g", "n", "state", ["t"], 100)
        steps.collect()
        plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Rows, summaries by group, summaries by chunk, states.
    assert plan.count(" Exchange hashpartitioning") - plan.count("ReusedExchange") == 4
    assert plan.count("ReusedExchange") == 1


def test_equal_members_are_all_high_however_many(spark):
    """Added up as doubles, a million times 0.1 comes out above 100,000."""
    same = spark.range(1_000_000).select("id", F.lit(1).alias("g"), F.lit(0.1).alias("v"), (F.lit(1.0) / 3).alias("w"))
    assert peer_comparison(same, "id", "g", "v").where("label = 'high'").count() == 1_000_000
    assert peer_comparison(same, "id", "g", "w").where("label = 'high'").count() == 1_000_000
    marks = quadrants(same, {"v": ("mean_v", "high_v"), "w": ("mean_w", "high_w")})
    assert marks.where("high_v and high_w").count() == 1_000_000


def test_steady_sums_fall_back_to_doubles(spark):
    df = spark.createDataFrame([("large", 1e30), ("large", 1e30), ("small", 1e-12), ("small", 2e-12), ("odd", float("nan")), ("odd", 1.0), ("none", None)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(steady_sum(F.col("v")).alias("s")).collect()}
    assert got["large"] == pytest.approx(2e30) and got["small"] == pytest.approx(3e-12) and got["odd"] != got["odd"] and got["none"] is None
