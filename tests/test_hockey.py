import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.operators.markov import expected_steps_to_absorption, transition_shares
from sheetwise.operators.sequences import leader_changes, ordered_steps, steps_to_next
from sheetwise.plans import hockey
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (hockey.hockey_goal_strength, hockey.GOAL_STRENGTH_SQL, ["strength"]),
    (hockey.hockey_goalies, hockey.GOALIES_SQL, ["player_id", "decision"]),
    (hockey.hockey_penalties, hockey.PENALTIES_SQL, ["severity"]),
    (hockey.hockey_skaters, hockey.SKATERS_SQL, ["player_id"]),
    (hockey.goals_with_plays, hockey.GOALS_WITH_PLAYS_SQL, ["play_id"]),
    (hockey.hockey_season_totals, hockey.SEASON_TOTALS_SQL, ["season"]),
    (hockey.season_averages, hockey.SEASON_AVERAGES_SQL, ["season"]),
    (hockey.hockey_score_reconcile, hockey.SCORE_RECONCILE_SQL, ["game_id", "team_id"]),
    (hockey.season_top_scorers, hockey.SEASON_TOP_SCORERS_SQL, ["season", "player_id"]),
    (hockey.team_season_record, hockey.TEAM_SEASON_RECORD_SQL, ["season", "team_id"]),
    (hockey.team_strength_by_season, hockey.TEAM_STRENGTH_SQL, ["season", "team_id"]),
    (hockey.overtime_season_profile, hockey.OVERTIME_PROFILE_SQL, ["season"]),
    (hockey.skater_credited_goals, hockey.CREDITED_GOALS_SQL, ["season", "player_id"]),
    (hockey.goalie_workload_quadrant, hockey.GOALIE_WORKLOAD_SQL, ["player_id"]),
    (hockey.penalty_minutes_by_team, hockey.PENALTY_MINUTES_BY_TEAM_SQL, ["season", "team_id"]),
    (hockey.goalie_save_ratio_capped, hockey.GOALIE_SAVE_RATIO_SQL, ["game_id", "player_id"]),
    (hockey.goalie_decision_members, hockey.GOALIE_DECISIONS_SQL, ["decision"]),
    (hockey.skater_toi_box, hockey.SKATER_TOI_BOX_SQL, ["season"]),
    (hockey.penalty_severity_members, hockey.SEVERITY_MEMBERS_SQL, ["severity"]),
    (hockey.plays_coerced, hockey.PLAYS_COERCED_SQL, ["play_id"]),
    (hockey.game_lead_changes, hockey.LEAD_CHANGES_SQL, ["game_id"]),
    (hockey.play_transition_shares, hockey.TRANSITION_SHARES_SQL, ["src_event", "dst_event"]),
    (hockey.plays_to_goal, hockey.PLAYS_TO_GOAL_SQL, ["event"]),
    (hockey.skater_points_trend, hockey.POINTS_TREND_SQL, ["player_id"]),
    (hockey.team_goal_differential_trend, hockey.TEAM_DIFFERENTIAL_TREND_SQL, ["season", "team_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    root = f"{data_root()}/{folder}"
    assert_same(query(spark, root), duckdb_frame(root, sql), key)


@pytest.mark.parametrize("chunk", [1, 2, 3, 4096])
def test_lead_change_examples(spark, chunk):
    # Margins a - b at steps 1-4 and the expected (changes, first change step).
    examples = {1: ([1, 1, 1, 1], 0, None), 2: ([1, 0, -1, -1], 1, 3), 3: ([1, -1, 0, 1], 2, 2),
                4: ([0, 1, 1, 1], 1, 2), 5: ([1, 0, 1, 1], 0, None)}
    rows = [(g, i + 1, m) for g, (ms, _, _) in examples.items() for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "g bigint, n bigint, m bigint")
    got = {r.g: (r.lead_changes, r.first_change_step, r.steps)
           for r in leader_changes(df, "g", "n", F.col("m"), chunk_size=chunk).collect()}
    assert got == {g: (c, s, 4) for g, (_, c, s) in examples.items()}


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_steps_and_next_across_chunks(spark, chunk):
    # Index values with gaps; the group's order is by index, not by arrival.
    events = ["view", "click", "view", "purchase", "click"]
    idx = [10, 3, 7, 20, 21]
    df = spark.createDataFrame([(1, i, e) for i, e in zip(idx, events)], "g bigint, n bigint, e string")
    got = sorted((r.step, r.e, r.next_e, r.is_last) for r in ordered_steps(df, "g", "n", ["e"], chunk).collect())
    assert got == [(1, "click", "view", False), (2, "view", "view", False), (3, "view", "purchase", False),
                   (4, "purchase", "click", False), (5, "click", None, True)]
    to_goal = steps_to_next(df, "g", "n", F.col("e") == "purchase", chunk)
    got = sorted((r.step, r.steps_to_target) for r in to_goal.collect())
    assert got == [(1, 3), (2, 2), (3, 1), (4, None), (5, None)]


def test_plays_to_goal_example(spark):
    # view, click, view, purchase, click with terminal purchase.
    df = spark.createDataFrame([(1, i + 1, e) for i, e in enumerate(["view", "click", "view", "purchase", "click"])],
                               "g bigint, n bigint, event string")
    stepped = steps_to_next(df, "g", "n", F.col("event") == "purchase")
    agg = stepped.where(F.col("event") != "purchase").groupBy("event").agg(
        F.avg("steps_to_target").alias("m"), F.count("steps_to_target").alias("f"),
        F.count_if(F.col("steps_to_target").isNull()).alias("u"))
    assert {r.event: (r.m, r.f, r.u) for r in agg.collect()} == {"view": (2.0, 2, 0), "click": (2.0, 1, 1)}


def _brute_force_steps(shares, absorbing):
    states = sorted({s for s, _, _ in shares} - set(absorbing))
    idx = {s: i for i, s in enumerate(states)}
    q = np.zeros((len(states), len(states)))
    for s, d, p in shares:
        if s in idx and d in idx:
            q[idx[s], idx[d]] += p
    t = np.linalg.solve(np.eye(len(states)) - q, np.ones(len(states)))
    return dict(zip(states, t))


def test_expected_steps_match_the_dense_solution(spark):
    edges = [("a", "a", 1), ("a", "b", 1), ("b", "a", 2), ("b", "goal", 1), ("b", "end", 1),
             ("c", "c", 1), ("d", "c", 1), ("d", "goal", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, w bigint")
    shares = transition_shares(df, "src", "dst", "w")
    got = {r.state: r.expected_steps for r in
           expected_steps_to_absorption(shares, ["goal"]).collect()}
    expected = _brute_force_steps([(r.src, r.dst, r.share) for r in shares.collect() if r.src in ("a", "b")],
                                  ["goal", "end"])
    assert got["a"] == pytest.approx(expected["a"], rel=1e-6)
    assert got["b"] == pytest.approx(expected["b"], rel=1e-6)
    # c loops forever and d may fall into c: absorption is not certain.
    assert got["c"] is None and got["d"] is None
    assert set(got) == {"a", "b", "c", "d"}


def test_null_is_a_state_on_the_way_to_absorption(spark):
    shares = spark.createDataFrame([("a", None, 0.5), ("a", "Goal", 0.5), (None, "a", 0.5), (None, "Goal", 0.5)],
                                   "src string, dst string, share double")
    got = {r.state: r.expected_steps for r in expected_steps_to_absorption(shares, ["Goal"]).collect()}
    assert got == {"a": pytest.approx(2.0), None: pytest.approx(2.0)}
    with pytest.raises(RuntimeError):
        expected_steps_to_absorption(shares, ["Goal"], max_rounds=1)


def test_expected_plays_matches_dense_solution(spark):
    root = f"{data_root()}/sf0.01"
    shares = [(r.src_event, r.dst_event, r.share) for r in hockey.play_transition_shares(spark, root).collect()]
    sources = {s for s, _, _ in shares}
    absorbing = {"Goal"} | ({d for _, d, _ in shares} - sources)
    expected = _brute_force_steps([s for s in shares if s[0] not in absorbing], absorbing)
    got = {r.event: r.expected_steps for r in hockey.expected_plays_to_absorption(spark, root).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_season_totals_do_not_fan_out(spark):
    root = f"{data_root()}/odd"
    totals = hockey.hockey_season_totals(spark, root).agg(*[F.sum(c).alias(c) for c in ("saves", "skater_goals")])
    got = totals.first()
    goalies = spark.read.parquet(f"{root}/goalie_game_stats.parquet").dropDuplicates(["game_id", "player_id"])
    skaters = spark.read.parquet(f"{root}/skater_game_stats.parquet").dropDuplicates(["game_id", "player_id"])
    assert got.saves == goalies.agg(F.sum("saves")).first()[0]
    assert got.skater_goals == skaters.agg(F.sum("goals")).first()[0]


def test_venue_spellings_match_sql(spark):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root()}/{folder}"
        assert_same(hockey.venue_spellings(spark, root), duckdb_frame(root, hockey.VENUE_SPELLINGS_SQL),
                    ["venue_key", "spelling"])


def _brute_force_anomalies(plays, games, z_limit):
    """Plain-Python version of the anomaly rules over collected rows."""
    by_game = {}
    for pid, gid, event, h, a in plays:
        by_game.setdefault(gid, []).append((int(pid.rsplit("_", 1)[1]), pid, event, h, a))
    out = set()
    last_total = {}
    for gid, rows in by_game.items():
        rows.sort()
        for step, (prev, cur) in enumerate(zip(rows, rows[1:]), start=2):
            _, _, _, ph, pa = prev
            _, pid, event, h, a = cur
            if (h, a) != (ph, pa) and event != "Goal":
                out.add((gid, pid, step, "score_without_goal"))
            if event == "Goal" and h + a != ph + pa + 1:
                out.add((gid, pid, step, "goal_without_score"))
            if h < ph or a < pa:
                out.add((gid, pid, step, "score_decrease"))
        last_total[gid] = rows[-1][3] + rows[-1][4]
    seasons = {}
    for gid, season, hg, ag, outcome in games:
        seasons.setdefault(season, []).append(hg + ag)
    for gid, season, hg, ag, outcome in games:
        so = 1 if outcome and outcome.endswith("SO") else 0
        if gid in last_total and hg + ag - so != last_total[gid]:
            out.add((gid, None, None, "final_mismatch"))
        vals = seasons[season]
        mean = sum(vals) / len(vals)
        sd = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        if sd > 0 and abs((hg + ag - mean) / sd) >= z_limit:
            out.add((gid, None, None, "unusual_total"))
    return out


def test_anomaly_queue_matches_brute_force(spark):
    root = f"{data_root()}/odd"
    plays = {r[0]: tuple(r) for r in spark.read.parquet(f"{root}/hockey_plays.parquet")
             .select("play_id", "game_id", "event", "goals_home", "goals_away").collect()}
    games = {r[0]: tuple(r) for r in spark.read.parquet(f"{root}/hockey_games.parquet")
             .select("game_id", "season", "home_goals", "away_goals", "outcome").collect()}
    expected = _brute_force_anomalies(list(plays.values()), list(games.values()), 2.0)
    got = {(r.game_id, r.play_id, r.step, r.reason) for r in hockey.score_anomaly_queue(spark, root, 2.0).collect()}
    assert got == expected


def test_anomaly_reasons_on_built_rows(spark):
    # Plays and games made up for the test.
    # Game 1: a score change on a shot, goals that do not move the total, a falling score.
    # Game 2: booked 3-0 after a shootout, but the plays end 1-0.
    plays = [("1_1", 1, "Faceoff", 0, 0), ("1_2", 1, "Shot", 1, 0), ("1_3", 1, "Goal", 1, 0),
             ("1_4", 1, "Goal", 0, 1), ("2_1", 2, "Faceoff", 0, 0), ("2_2", 2, "Goal", 1, 0)]
    games = [(1, 2000, 0, 1, "away win REG"), (2, 2000, 3, 0, "home win SO"), (3, 2000, 1, 1, None)]
    p = spark.createDataFrame(plays, "play_id string, game_id bigint, event string, goals_home bigint, goals_away bigint")
    g = spark.createDataFrame(games, "game_id bigint, season bigint, home_goals bigint, away_goals bigint, outcome string")
    got = {(r.game_id, r.play_id, r.step, r.reason) for r in hockey.scoring_anomalies(p, g, 10.0).collect()}
    assert got == {(1, "1_2", 2, "score_without_goal"), (1, "1_3", 3, "goal_without_score"),
                   (1, "1_4", 4, "goal_without_score"), (1, "1_4", 4, "score_decrease"),
                   (2, None, None, "final_mismatch")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_box_against_exact_ranks(spark, folder):
    root = f"{data_root()}/{folder}"
    skaters = spark.read.parquet(f"{root}/skater_game_stats.parquet").select(
        "game_id", "player_id", "timeOnIce").dropDuplicates()
    games = spark.read.parquet(f"{root}/hockey_games.parquet").select("game_id", "season").dropDuplicates()
    values = skaters.join(games, "game_id").toPandas()
    got = {r.season: r for r in hockey.skater_toi_box_approx(spark, root).collect()}
    assert set(got) == set(values["season"].unique())
    for season, group in values.groupby("season"):
        v = np.sort(group["timeOnIce"].to_numpy())
        r = got[season]
        assert (r.rows, r.min, r.max) == (len(v), v[0], v[-1])
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert q in set(v.tolist())
            assert abs(np.sum(v <= q) / len(v) - p) <= 0.01 + 1.0 / len(v)
        lo_fence, hi_fence = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.lower_whisker == v[v >= lo_fence].min() and r.upper_whisker == v[v <= hi_fence].max()
        assert r.outliers == int(np.sum((v < r.lower_whisker) | (v > r.upper_whisker)))
