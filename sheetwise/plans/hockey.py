"""Hockey reports over six related tables: games, plays, goals, penalties, goalie and skater stats.

The tables hang off one another by ``game_id`` (games to plays, goalie and
skater stats) and ``play_id`` (plays to goals, goals to penalties).  Repeated
rows are exact copies of one row per key, so every report first collapses
them (a partial aggregate, cheap even for a heavily copied key).  Reports
never flatten the tables: joining several children of ``game`` would
multiply rows, so each report reads only the tables it needs and reduces
before it joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.functions.arithmetic import capped_ratio
from sheetwise.functions.numbers import coerce_number, parse_int
from sheetwise.operators.distribution import box_summary_approx
from sheetwise.operators.markov import expected_steps_to_absorption, transition_shares
from sheetwise.operators.measures import filter_members
from sheetwise.operators.quadrants import quadrants
from sheetwise.operators.ranking import top_per_group
from sheetwise.operators.relations import Edge, Relationships, keep_related, related_aggregate, with_related
from sheetwise.operators.sequences import leader_changes, ordered_steps, steps_to_terminal
from sheetwise.operators.series import trend_slope
from sheetwise.sources.tables import play_index, read_once

# Penalty severities kept by the penalty report, matched exactly.
SEVERITIES = ("Bench Minor", "Game Misconduct", "Major", "Match", "Minor", "Misconduct", "Penalty Shot")
# Goalie decisions kept by the goalie report.
DECISIONS = ("L", "W")
# The declared key equalities between the six tables (child, key, parent, key).
HOCKEY_EDGES = (
    ("hockey_plays", "game_id", "hockey_games", "game_id"),
    ("goalie_game_stats", "game_id", "hockey_games", "game_id"),
    ("skater_game_stats", "game_id", "hockey_games", "game_id"),
    ("hockey_goals", "play_id", "hockey_plays", "play_id"),
    ("hockey_penalties", "play_id", "hockey_goals", "play_id"),
)
GOAL_EVENT = "Goal"


def hockey_goal_strength(spark: SparkSession, root: str) -> DataFrame:
    """Game-winning goals per goal strength, from the goals table alone."""
    goals = read_once(spark, root, "hockey_goals", ["strength", "gameWinningGoal"])
    return goals.groupBy("strength").agg(
        F.sum(F.col("gameWinningGoal").cast("bigint")).alias("game_winning_goals"))


GOAL_STRENGTH_SQL = """
WITH g AS (SELECT DISTINCT * FROM hockey_goals)
SELECT strength, CAST(sum(CAST(gameWinningGoal AS BIGINT)) AS BIGINT) AS game_winning_goals FROM g GROUP BY strength
"""


def hockey_goalies(spark: SparkSession, root: str) -> DataFrame:
    """Average save percentage and shots faced per goalie and decision, wins and losses only."""
    goalies = read_once(spark, root, "goalie_game_stats", ["decision", "savePercentage", "shots"])
    kept = filter_members(goalies, "decision", DECISIONS)
    return kept.groupBy("player_id", "decision").agg(
        F.avg("savePercentage").alias("avg_save_pct"), F.avg("shots").alias("avg_shots"))


GOALIES_SQL = """
WITH g AS (SELECT DISTINCT * FROM goalie_game_stats)
SELECT player_id, decision, avg(savePercentage) AS avg_save_pct, avg(shots) AS avg_shots
FROM g WHERE decision IN ('L', 'W') GROUP BY player_id, decision
"""


def hockey_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Total penalty minutes per severity for the seven listed severities."""
    pens = read_once(spark, root, "hockey_penalties", ["penaltySeverity", "penaltyMinutes"])
    kept = filter_members(pens, "penaltySeverity", SEVERITIES)
    return kept.groupBy(F.col("penaltySeverity").alias("severity")).agg(
        F.sum("penaltyMinutes").cast("bigint").alias("minutes"))


PENALTIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM hockey_penalties)
SELECT penaltySeverity AS severity, CAST(sum(penaltyMinutes) AS BIGINT) AS minutes FROM p
WHERE penaltySeverity IN ('Bench Minor', 'Game Misconduct', 'Major', 'Match', 'Minor', 'Misconduct', 'Penalty Shot')
GROUP BY penaltySeverity
"""


def hockey_skaters(spark: SparkSession, root: str) -> DataFrame:
    """Per skater: mean goals and assists per game, total shots and total plus-minus."""
    skaters = read_once(spark, root, "skater_game_stats", ["goals", "assists", "shots", "plusMinus"])
    return skaters.groupBy("player_id").agg(
        F.avg("goals").alias("avg_goals"), F.avg("assists").alias("avg_assists"),
        F.sum("shots").cast("bigint").alias("shots"), F.sum("plusMinus").cast("bigint").alias("plus_minus"))


SKATERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM skater_game_stats)
SELECT player_id, avg(goals) AS avg_goals, avg(assists) AS avg_assists, CAST(sum(shots) AS BIGINT) AS shots,
       CAST(sum(plusMinus) AS BIGINT) AS plus_minus FROM s GROUP BY player_id
"""


def goals_with_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each goal with its play and game, along the declared relationships; missing links stay NULL."""
    # Collapsed by their join keys, so each join finds its side already clustered.
    goals = read_once(spark, root, "hockey_goals", ["strength", "gameWinningGoal"], by_key=True)
    plays = read_once(spark, root, "hockey_plays", ["game_id", "period", "periodTime", "team_id_for"], by_key=True)
    games = read_once(spark, root, "hockey_games", ["season"], by_key=True)
    with_play = goals.join(plays, "play_id", "left")
    with_game = with_play.join(games, "game_id", "left")
    return with_game.select(
        "play_id", "game_id", "season", "period", F.col("periodTime").alias("period_time"), "team_id_for",
        "strength", F.col("gameWinningGoal").alias("game_winning_goal"))


GOALS_WITH_PLAYS_SQL = """
WITH g AS (SELECT DISTINCT * FROM hockey_goals),
p AS (SELECT DISTINCT play_id, game_id, period, periodTime, team_id_for FROM hockey_plays),
gm AS (SELECT DISTINCT game_id, season FROM hockey_games)
SELECT g.play_id, p.game_id, gm.season, p.period, p.periodTime AS period_time, p.team_id_for, g.strength,
       g.gameWinningGoal AS game_winning_goal
FROM g LEFT JOIN p ON g.play_id = p.play_id LEFT JOIN gm ON p.game_id = gm.game_id
"""


def hockey_relationships(spark: SparkSession, root: str, extra: Mapping[str, Sequence[str]] | None = None) -> Relationships:
    """The six tables, copies collapsed, with their declared edges; ``extra`` names further columns by table."""
    def columns(table: str, *names: str) -> list[str]:
        return [*names, *(extra or {}).get(table, ())]

    # Tables looked up or reduced by their own key are collapsed by that key,
    # so the lookups join without reshuffling them.
    tables = {
        "hockey_games": read_once(spark, root, "hockey_games", columns("hockey_games", "season"), by_key=True),
        "hockey_plays": read_once(spark, root, "hockey_plays", columns("hockey_plays", "game_id"), by_key=True),
        "hockey_goals": read_once(spark, root, "hockey_goals", columns("hockey_goals"), by_key=True),
        "hockey_penalties": read_once(spark, root, "hockey_penalties", columns("hockey_penalties", "penaltyMinutes"), by_key=True),
        "goalie_game_stats": read_once(spark, root, "goalie_game_stats", columns("goalie_game_stats", "saves")),
        "skater_game_stats": read_once(spark, root, "skater_game_stats", columns("skater_game_stats", "goals")),
    }
    # Seasons of goals and penalties come from the play with the same play_id.
    edges = [Edge(*e) for e in HOCKEY_EDGES if e[0] != "hockey_penalties"]
    edges.append(Edge("hockey_penalties", "play_id", "hockey_plays", "play_id"))
    # Copies are collapsed on read, so games and plays are one row per key.
    return Relationships(tables, edges, unique={"hockey_games", "hockey_plays"})


def hockey_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Measures of all six tables per season, each source row counted exactly once."""
    rel = hockey_relationships(spark, root)
    measures = {
        "games": ("hockey_games", "count", "*"),
        "plays": ("hockey_plays", "count", "*"),
        "goals": ("hockey_goals", "count", "*"),
        "penalties": ("hockey_penalties", "count", "*"),
        "penalty_minutes": ("hockey_penalties", "sum", "penaltyMinutes"),
        "saves": ("goalie_game_stats", "sum", "saves"),
        "skater_goals": ("skater_game_stats", "sum", "goals"),
    }
    totals = related_aggregate(rel, "hockey_games", ["season"], measures, fill=0)
    return totals.select("season", *[F.col(n).cast("bigint").alias(n) for n in measures])


SEASON_TOTALS_SQL = """
WITH gm AS (SELECT DISTINCT game_id, season FROM hockey_games),
p AS (SELECT DISTINCT play_id, game_id FROM hockey_plays),
g AS (SELECT DISTINCT play_id FROM hockey_goals),
pen AS (SELECT DISTINCT play_id, penaltyMinutes FROM hockey_penalties),
gs AS (SELECT DISTINCT game_id, player_id, saves FROM goalie_game_stats),
ss AS (SELECT DISTINCT game_id, player_id, goals FROM skater_game_stats),
parts AS (
  SELECT season, 1 AS games, 0 AS plays, 0 AS goals, 0 AS penalties, 0 AS penalty_minutes, 0 AS saves,
         0 AS skater_goals FROM gm
  UNION ALL SELECT gm.season, 0, 1, 0, 0, 0, 0, 0 FROM p LEFT JOIN gm ON p.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, 1, 0, 0, 0, 0 FROM g LEFT JOIN p ON g.play_id = p.play_id
            LEFT JOIN gm ON p.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, 0, 1, coalesce(pen.penaltyMinutes, 0), 0, 0 FROM pen
            LEFT JOIN p ON pen.play_id = p.play_id LEFT JOIN gm ON p.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, 0, 0, 0, coalesce(gs.saves, 0), 0 FROM gs LEFT JOIN gm ON gs.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, 0, 0, 0, 0, coalesce(ss.goals, 0) FROM ss LEFT JOIN gm ON ss.game_id = gm.game_id)
SELECT season, CAST(sum(games) AS BIGINT) AS games, CAST(sum(plays) AS BIGINT) AS plays,
       CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(penalties) AS BIGINT) AS penalties,
       CAST(sum(penalty_minutes) AS BIGINT) AS penalty_minutes, CAST(sum(saves) AS BIGINT) AS saves,
       CAST(sum(skater_goals) AS BIGINT) AS skater_goals
FROM parts GROUP BY season
"""


def season_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean saves of a goalie appearance and mean minutes of a penalty per season, beside games and skater goals."""
    measures = {
        "games": ("hockey_games", "count", "*"),
        "skater_goals": ("skater_game_stats", "sum", "goals"),
        "avg_saves": ("goalie_game_stats", "avg", "saves"),
        "avg_penalty_minutes": ("hockey_penalties", "avg", "penaltyMinutes"),
    }
    totals = related_aggregate(hockey_relationships(spark, root), "hockey_games", ["season"], measures)
    return totals.select("season", F.col("games").cast("bigint").alias("games"),
                         F.col("skater_goals").cast("bigint").alias("skater_goals"), "avg_saves", "avg_penalty_minutes")


SEASON_AVERAGES_SQL = """
WITH gm AS (SELECT DISTINCT game_id, season FROM hockey_games),
p AS (SELECT DISTINCT play_id, game_id FROM hockey_plays),
pen AS (SELECT DISTINCT play_id, penaltyMinutes FROM hockey_penalties),
gs AS (SELECT DISTINCT game_id, player_id, saves FROM goalie_game_stats),
ss AS (SELECT DISTINCT game_id, player_id, goals FROM skater_game_stats),
parts AS (
  SELECT season, 1 AS games, 0 AS goals, CAST(NULL AS BIGINT) AS saves, CAST(NULL AS BIGINT) AS minutes FROM gm
  UNION ALL SELECT gm.season, 0, coalesce(ss.goals, 0), NULL, NULL FROM ss LEFT JOIN gm ON ss.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, gs.saves, NULL FROM gs LEFT JOIN gm ON gs.game_id = gm.game_id
  UNION ALL SELECT gm.season, 0, 0, NULL, pen.penaltyMinutes FROM pen
            LEFT JOIN p ON pen.play_id = p.play_id LEFT JOIN gm ON p.game_id = gm.game_id)
SELECT season, CAST(sum(games) AS BIGINT) AS games, CAST(sum(goals) AS BIGINT) AS skater_goals,
       avg(saves) AS avg_saves, avg(minutes) AS avg_penalty_minutes
FROM parts GROUP BY season
"""


def overtime_season_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ice time, save percentage, shots and penalty minutes of the games that went to overtime, per season."""
    rel = hockey_relationships(spark, root, {"hockey_plays": ["periodType"], "goalie_game_stats": ["savePercentage"],
                                             "skater_game_stats": ["timeOnIce", "shots"]})
    rel = keep_related(rel, "hockey_games", "hockey_plays", F.col("periodType") == "OVERTIME")
    profile = related_aggregate(rel, "hockey_games", ["season"], {
        "games": ("hockey_games", "count", "*"),
        "avg_skater_toi": ("skater_game_stats", "avg", "timeOnIce"),
        "avg_save_pct": ("goalie_game_stats", "avg", "savePercentage"),
        "shots": ("skater_game_stats", "sum", "shots"),
        "penalty_minutes": ("hockey_penalties", "sum", "penaltyMinutes")})
    whole = {"games", "shots", "penalty_minutes"}
    return profile.select([F.col(c).cast("bigint").alias(c) if c in whole else c for c in profile.columns])


OVERTIME_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT game_id FROM hockey_plays WHERE periodType = 'OVERTIME'),
gm AS (SELECT DISTINCT game_id, season FROM hockey_games WHERE game_id IN (SELECT game_id FROM o)),
sk AS (SELECT gm.season, avg(timeOnIce) AS toi, sum(shots) AS shots
       FROM (SELECT DISTINCT game_id, player_id, timeOnIce, shots FROM skater_game_stats) s JOIN gm USING (game_id) GROUP BY 1),
gl AS (SELECT gm.season, avg(savePercentage) AS pct
       FROM (SELECT DISTINCT game_id, player_id, savePercentage FROM goalie_game_stats) g JOIN gm USING (game_id) GROUP BY 1),
pen AS (SELECT gm.season, sum(penaltyMinutes) AS minutes FROM (SELECT DISTINCT play_id, penaltyMinutes FROM hockey_penalties) p
        JOIN (SELECT DISTINCT play_id, game_id FROM hockey_plays) pl USING (play_id) JOIN gm USING (game_id) GROUP BY 1),
n AS (SELECT season, count(*) AS games FROM gm GROUP BY 1)
SELECT n.season, games, toi AS avg_skater_toi, pct AS avg_save_pct, CAST(coalesce(shots, 0) AS BIGINT) AS shots,
       CAST(coalesce(minutes, 0) AS BIGINT) AS penalty_minutes
FROM n LEFT JOIN sk USING (season) LEFT JOIN gl USING (season) LEFT JOIN pen USING (season)
"""


def skater_credited_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals by kind and assists per skater and season, from the players credited on goal plays.

    A play credits several players and a player has many plays; each credit keeps its own row, so the goals of
    all skaters add up to the scorers credited.  Credits of plays without a game have no season.
    """
    rel = hockey_relationships(spark, root, {"hockey_goals": ["gameWinningGoal", "strength", "emptyNet"]})
    credits = read_once(spark, root, "hockey_play_players", ["playerType"], by_key=True)
    links = [Edge("hockey_play_players", "play_id", parent, "play_id") for parent in ("hockey_plays", "hockey_goals")]
    rel = Relationships({**rel.tables, "hockey_play_players": credits}, [*rel.edges, *links], rel.unique | {"hockey_goals"})
    rows = with_related(rel, "hockey_play_players", {"hockey_games": ["season"], "hockey_goals": ["gameWinningGoal", "strength", "emptyNet"]})
    scored = F.col("playerType") == "Scorer"
    kinds = {"goals": scored, "assists": F.col("playerType") == "Assist", "game_winning_goals": scored & F.col("gameWinningGoal"),
             "power_play_goals": scored & (F.col("strength") == "Power Play"), "shorthanded_goals": scored & (F.col("strength") == "Shorthanded"),
             "empty_net_goals": scored & (F.col("emptyNet") == "True")}
    return rows.groupBy("season", "player_id").agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])


CREDITED_GOALS_SQL = """
WITH c AS (SELECT DISTINCT play_id, player_id, playerType FROM hockey_play_players),
g AS (SELECT DISTINCT play_id, strength, gameWinningGoal, emptyNet FROM hockey_goals),
p AS (SELECT DISTINCT play_id, game_id FROM hockey_plays),
gm AS (SELECT DISTINCT game_id, season FROM hockey_games)
SELECT season, player_id, count(*) FILTER (playerType = 'Scorer') AS goals, count(*) FILTER (playerType = 'Assist') AS assists,
       count(*) FILTER (playerType = 'Scorer' AND gameWinningGoal) AS game_winning_goals,
       count(*) FILTER (playerType = 'Scorer' AND strength = 'Power Play') AS power_play_goals,
       count(*) FILTER (playerType = 'Scorer' AND strength = 'Shorthanded') AS shorthanded_goals,
       count(*) FILTER (playerType = 'Scorer' AND emptyNet = 'True') AS empty_net_goals
FROM c LEFT JOIN g USING (play_id) LEFT JOIN p USING (play_id) LEFT JOIN gm USING (game_id) GROUP BY 1, 2
"""


def _team_rows(games: DataFrame, *carry: str) -> DataFrame:
    """Each game as two team rows: home and away, with goals for and against and the columns in ``carry``."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_goals").alias("goals_for"),
                 F.col("away_goals").alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_goals").alias("goals_for"),
                 F.col("home_goals").alias("goals_against")),
    )
    return games.select("game_id", "season", *carry, F.inline(sides))


def hockey_score_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Booked final goals per game and team against the goal plays recorded for the team."""
    games = read_once(spark, root, "hockey_games",
                      ["season", "home_team_id", "away_team_id", "home_goals", "away_goals"])
    plays = read_once(spark, root, "hockey_plays", ["game_id", "event", "team_id_for"])
    booked = _team_rows(games).select("game_id", "team_id", F.col("goals_for").alias("booked"))
    game_ids = games.select("game_id", F.lit(True).alias("_game"))
    # One aggregate over the plays: goals per credited team, plus one row per
    # game for everything else, which also marks the games that have plays.
    credited = F.when(F.col("event") == GOAL_EVENT, parse_int(F.col("team_id_for")))
    per_team = plays.groupBy("game_id", credited.alias("team_id")).agg(
        F.count_if(F.col("event") == GOAL_EVENT).alias("_goals"))
    played = per_team.groupBy("game_id").agg(F.lit(True).alias("_plays"))
    goal_teams = per_team.where(F.col("team_id").isNotNull())
    keyed = booked.join(goal_teams, ["game_id", "team_id"], "full_outer")
    keyed = keyed.join(game_ids, "game_id", "left").join(played, "game_id", "left")
    has_plays = F.coalesce(F.col("_plays"), F.lit(False))
    has_game = F.coalesce(F.col("_game"), F.lit(False))
    actual = F.when(has_plays, F.coalesce(F.col("_goals"), F.lit(0)).cast("bigint"))
    out = keyed.select("game_id", "team_id", F.col("booked").cast("bigint").alias("booked"),
                       actual.alias("actual"), has_plays.alias("_p"), has_game.alias("_g"))
    status = (F.when(~F.col("_p"), F.lit("no_plays"))
              .when(~F.col("_g"), F.lit("no_game"))
              .when(F.col("actual") == F.col("booked"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return out.select("game_id", "team_id", "booked", "actual",
                      (F.col("actual") - F.col("booked")).alias("difference"), status.alias("status"))


SCORE_RECONCILE_SQL = """
WITH gm AS (SELECT DISTINCT game_id, home_team_id, away_team_id, home_goals, away_goals FROM hockey_games),
p AS (SELECT DISTINCT play_id, game_id, event, team_id_for FROM hockey_plays),
booked AS (SELECT game_id, home_team_id AS team_id, home_goals AS booked FROM gm
           UNION ALL SELECT game_id, away_team_id, away_goals FROM gm),
goals AS (SELECT game_id, TRY_CAST(trim(team_id_for) AS BIGINT) AS team_id, count(*) AS n FROM p
          WHERE event = 'Goal' AND regexp_matches(trim(team_id_for), '^[+-]?[0-9]+$')
          GROUP BY 1, 2),
keys AS (SELECT game_id, team_id FROM booked UNION SELECT game_id, team_id FROM goals),
played AS (SELECT DISTINCT game_id FROM p)
SELECT k.game_id, k.team_id, CAST(b.booked AS BIGINT) AS booked,
       CASE WHEN pl.game_id IS NULL THEN NULL ELSE CAST(coalesce(g.n, 0) AS BIGINT) END AS actual,
       CASE WHEN pl.game_id IS NULL THEN NULL ELSE coalesce(g.n, 0) - b.booked END AS difference,
       CASE WHEN pl.game_id IS NULL THEN 'no_plays'
            WHEN NOT EXISTS (SELECT 1 FROM gm WHERE gm.game_id = k.game_id) THEN 'no_game'
            WHEN coalesce(g.n, 0) = b.booked THEN 'match' ELSE 'mismatch' END AS status
FROM keys k
LEFT JOIN booked b ON k.game_id = b.game_id AND k.team_id = b.team_id
LEFT JOIN goals g ON k.game_id = g.game_id AND k.team_id = g.team_id
LEFT JOIN played pl ON k.game_id = pl.game_id
"""


def season_top_scorers(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three skaters with the most points per season, ties included."""
    skaters = read_once(spark, root, "skater_game_stats", ["goals", "assists"])
    games = read_once(spark, root, "hockey_games", ["season"])
    marks = skaters.join(games, "game_id", "inner").groupBy("season", "player_id").agg(
        F.sum("goals").cast("bigint").alias("goals"), F.sum("assists").cast("bigint").alias("assists"))
    marks = marks.withColumn("points", F.col("goals") + F.col("assists"))
    return top_per_group(marks, "season", "points", k).select("season", "player_id", "goals", "assists",
                                                              "points", "rank")


SEASON_TOP_SCORERS_SQL = """
WITH s AS (SELECT DISTINCT game_id, player_id, goals, assists FROM skater_game_stats),
gm AS (SELECT DISTINCT game_id, season FROM hockey_games),
m AS (SELECT gm.season, s.player_id, CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists
      FROM s JOIN gm ON s.game_id = gm.game_id GROUP BY 1, 2),
r AS (SELECT *, goals + assists AS points, rank() OVER (PARTITION BY season ORDER BY goals + assists DESC) AS rnk FROM m)
SELECT season, player_id, goals, assists, points, CAST(rnk AS BIGINT) AS rank FROM r WHERE rnk <= 3
"""


def team_season_record(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins, losses and goals for and against per team and season, from booked scores."""
    games = read_once(spark, root, "hockey_games",
                      ["season", "home_team_id", "away_team_id", "home_goals", "away_goals"])
    rows = _team_rows(games)
    return rows.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).cast("bigint").alias("wins"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).cast("bigint").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))


TEAM_SEASON_RECORD_SQL = """
WITH gm AS (SELECT DISTINCT game_id, season, home_team_id, away_team_id, home_goals, away_goals FROM hockey_games),
t AS (SELECT season, home_team_id AS team_id, home_goals AS gf, away_goals AS ga FROM gm
      UNION ALL SELECT season, away_team_id, away_goals, home_goals FROM gm)
SELECT season, team_id, CAST(count(*) AS BIGINT) AS games, CAST(count_if(gf > ga) AS BIGINT) AS wins,
       CAST(count_if(gf < ga) AS BIGINT) AS losses, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against
FROM t GROUP BY season, team_id
"""


def team_strength_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Each team's goals for and against per game beside the means over the teams of the same season."""
    games = read_once(spark, root, "hockey_games", ["season", "home_team_id", "away_team_id", "home_goals", "away_goals"])
    marks = _team_rows(games).groupBy("season", "team_id").agg(F.avg("goals_for").alias("scored"), F.avg("goals_against").alias("conceded"))
    axes = {"scored": ("mean_scored", "scored_high"), "conceded": ("mean_conceded", "conceded_high")}
    return quadrants(marks, axes, pane=["season"], decimals=6).select(
        "season", "team_id", "scored", "conceded", "mean_scored", "mean_conceded", "scored_high", "conceded_high")


TEAM_STRENGTH_SQL = """
WITH gm AS (SELECT DISTINCT game_id, season, home_team_id, away_team_id, home_goals, away_goals FROM hockey_games),
t AS (SELECT season, home_team_id AS team_id, home_goals AS gf, away_goals AS ga FROM gm
      UNION ALL SELECT season, away_team_id, away_goals, home_goals FROM gm),
m AS (SELECT season, team_id, avg(gf) AS scored, avg(ga) AS conceded FROM t GROUP BY 1, 2),
s AS (SELECT *, avg(scored) OVER (PARTITION BY season) AS mean_scored, avg(conceded) OVER (PARTITION BY season) AS mean_conceded FROM m)
SELECT *, round(scored, 6) >= round(mean_scored, 6) AS scored_high, round(conceded, 6) >= round(mean_conceded, 6) AS conceded_high FROM s
"""


def goalie_workload_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Each goalie placed by total shots faced against mean save percentage, split at the means."""
    goalies = read_once(spark, root, "goalie_game_stats", ["shots", "savePercentage"])
    marks = goalies.groupBy("player_id").agg(
        F.sum("shots").cast("bigint").alias("shots"), F.avg("savePercentage").alias("save_pct"))
    out = quadrants(marks, {"shots": ("mean_shots", "shots_high"), "save_pct": ("mean_save_pct", "save_high")})
    return out.select("player_id", "shots", "save_pct", "mean_shots", "mean_save_pct", "shots_high", "save_high")


GOALIE_WORKLOAD_SQL = """
WITH g AS (SELECT DISTINCT game_id, player_id, shots, savePercentage FROM goalie_game_stats),
m AS (SELECT player_id, CAST(sum(shots) AS BIGINT) AS shots, avg(savePercentage) AS save_pct FROM g GROUP BY 1),
w AS (SELECT *, (SELECT avg(shots) FROM m) AS mean_shots, (SELECT avg(save_pct) FROM m) AS mean_save_pct FROM m)
SELECT player_id, shots, save_pct, mean_shots, mean_save_pct, shots >= mean_shots AS shots_high,
       save_pct >= mean_save_pct AS save_high FROM w
"""


def penalty_minutes_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Penalties and minutes per team and season, each penalty linked to its play and game."""
    pens = read_once(spark, root, "hockey_penalties", ["penaltyMinutes"], by_key=True)
    plays = read_once(spark, root, "hockey_plays", ["game_id", "team_id_for"], by_key=True)
    games = read_once(spark, root, "hockey_games", ["season"], by_key=True)
    linked = pens.join(plays, "play_id", "inner").join(games, "game_id", "inner")
    return linked.groupBy("season", parse_int(F.col("team_id_for")).alias("team_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("penalties"),
        F.coalesce(F.sum("penaltyMinutes"), F.lit(0)).cast("bigint").alias("minutes"))


PENALTY_MINUTES_BY_TEAM_SQL = """
WITH pen AS (SELECT DISTINCT play_id, penaltyMinutes FROM hockey_penalties),
p AS (SELECT DISTINCT play_id, game_id, team_id_for FROM hockey_plays),
gm AS (SELECT DISTINCT game_id, season FROM hockey_games)
SELECT gm.season,
       CASE WHEN regexp_matches(trim(p.team_id_for), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p.team_id_for) AS BIGINT) END
         AS team_id,
       CAST(count(*) AS BIGINT) AS penalties, CAST(coalesce(sum(pen.penaltyMinutes), 0) AS BIGINT) AS minutes
FROM pen JOIN p ON pen.play_id = p.play_id JOIN gm ON p.game_id = gm.game_id GROUP BY 1, 2
"""


def skater_toi_box_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate box summary of skater time on ice per season over all appearances."""
    skaters = read_once(spark, root, "skater_game_stats", ["timeOnIce"])
    games = read_once(spark, root, "hockey_games", ["season"])
    appearances = skaters.join(games, "game_id", "inner")
    box = box_summary_approx(appearances, "season", "timeOnIce")
    return box.select("season", F.col("rows").cast("bigint"), F.col("min").cast("bigint"),
                      F.col("max").cast("bigint"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("bigint"))


def goalie_save_ratio_capped(spark: SparkSession, root: str) -> DataFrame:
    """Saves over shots per goalie appearance, held within 0 and 1."""
    goalies = read_once(spark, root, "goalie_game_stats", ["saves", "shots"])
    return goalies.select("game_id", "player_id", capped_ratio(F.col("saves"), F.col("shots"), 0.0, 1.0).alias("ratio"))


GOALIE_SAVE_RATIO_SQL = """
WITH g AS (SELECT DISTINCT game_id, player_id, saves, shots FROM goalie_game_stats)
SELECT game_id, player_id,
       CASE WHEN shots = 0 OR shots IS NULL OR saves IS NULL THEN NULL
            ELSE least(greatest(CAST(saves AS DOUBLE) / shots, 0.0), 1.0) END AS ratio FROM g
"""


def penalty_severity_members(spark: SparkSession, root: str) -> DataFrame:
    """The distinct penalty severities that occur, byte for byte, with their penalty counts."""
    pens = read_once(spark, root, "hockey_penalties", ["penaltySeverity"])
    return pens.groupBy(F.col("penaltySeverity").alias("severity")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


SEVERITY_MEMBERS_SQL = """
SELECT penaltySeverity AS severity, CAST(count(DISTINCT play_id) AS BIGINT) AS rows FROM hockey_penalties GROUP BY 1
"""


def plays_coerced(spark: SparkSession, root: str) -> DataFrame:
    """The play log's text-typed numbers retyped; placeholders such as ``NA`` become NULL."""
    plays = read_once(spark, root, "hockey_plays", ["game_id", "team_id_for", "team_id_against", "x", "y",
                                                     "st_x", "st_y"])
    return plays.select(
        "play_id", "game_id",
        parse_int(F.col("team_id_for")).alias("team_id_for"),
        parse_int(F.col("team_id_against")).alias("team_id_against"),
        *[coerce_number(F.col(c), "double").alias(c) for c in ("x", "y", "st_x", "st_y")])


def _num_sql(col: str) -> str:
    return f"TRY_CAST(regexp_replace(replace(trim({col}), ',', ''), '%$', '') AS DOUBLE)"


def _int_sql(col: str) -> str:
    clean = f"regexp_replace(replace(trim({col}), ',', ''), '%$', '')"
    return f"CASE WHEN regexp_matches({clean}, '^[+-]?[0-9]+$') THEN TRY_CAST({clean} AS BIGINT) END"


PLAYS_COERCED_SQL = (
    "WITH p AS (SELECT DISTINCT play_id, game_id, team_id_for, team_id_against, x, y, st_x, st_y FROM hockey_plays) "
    f"SELECT play_id, game_id, {_int_sql('team_id_for')} AS team_id_for, {_int_sql('team_id_against')} AS team_id_against, "
    f"{_num_sql('x')} AS x, {_num_sql('y')} AS y, {_num_sql('st_x')} AS st_x, {_num_sql('st_y')} AS st_y FROM p")


def _ordered_plays(spark: SparkSession, root: str, columns) -> DataFrame:
    plays = read_once(spark, root, "hockey_plays", ["game_id", *columns])
    return plays.withColumn("n", play_index())


def game_lead_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per game: who led first, how often the lead changed and at which play it first changed."""
    plays = _ordered_plays(spark, root, ["goals_home", "goals_away"])
    leads = leader_changes(plays, "game_id", "n", F.col("goals_home") - F.col("goals_away"))
    return leads.select(
        "game_id", "steps",
        F.when(F.col("first_leader_a"), F.lit("home")).otherwise(F.lit("away")).alias("first_leader"),
        "lead_changes", "first_change_step")


LEAD_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT play_id, game_id, goals_home, goals_away FROM hockey_plays),
o AS (SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY CAST(split_part(play_id, '_', -1) AS BIGINT)) AS step,
             goals_home - goals_away AS m FROM p),
s AS (SELECT *, CASE WHEN step = 1 THEN (CASE WHEN m > 0 THEN 1 ELSE -1 END)
                     WHEN m > 0 THEN 1 WHEN m < 0 THEN -1 END AS sgn FROM o),
l AS (SELECT *, last_value(sgn IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY step
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS leader FROM s),
c AS (SELECT *, lag(leader) OVER (PARTITION BY game_id ORDER BY step) AS prev FROM l)
SELECT game_id, CAST(count(*) AS BIGINT) AS steps,
       CASE WHEN max(CASE WHEN step = 1 THEN leader END) > 0 THEN 'home' ELSE 'away' END AS first_leader,
       CAST(count_if(prev IS NOT NULL AND prev != leader) AS BIGINT) AS lead_changes,
       CAST(min(CASE WHEN prev IS NOT NULL AND prev != leader THEN step END) AS BIGINT) AS first_change_step
FROM c GROUP BY game_id
"""


def play_transitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per consecutive pair of plays in a game: ``(src, dst)`` events."""
    plays = _ordered_plays(spark, root, ["event"])
    stepped = ordered_steps(plays, "game_id", "n", ["event"])
    return stepped.where(~F.col("is_last")).select(F.col("event").alias("src"), F.col("next_event").alias("dst"))


def play_transition_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each play type's transitions going to each next play type."""
    shares = transition_shares(play_transitions(spark, root), "src", "dst")
    return shares.select(F.col("src").alias("src_event"), F.col("dst").alias("dst_event"), "transitions", "share")


TRANSITION_SHARES_SQL = """
WITH p AS (SELECT DISTINCT play_id, game_id, event FROM hockey_plays),
o AS (SELECT event AS src, lead(event) OVER (PARTITION BY game_id ORDER BY CAST(split_part(play_id, '_', -1) AS BIGINT)) AS dst,
             lead(play_id) OVER (PARTITION BY game_id ORDER BY CAST(split_part(play_id, '_', -1) AS BIGINT)) AS nxt FROM p),
t AS (SELECT src, dst, count(*) AS n FROM o WHERE nxt IS NOT NULL GROUP BY 1, 2)
SELECT src AS src_event, dst AS dst_event, CAST(n AS BIGINT) AS transitions,
       n / sum(n) OVER (PARTITION BY src) AS share FROM t
"""


def plays_to_goal(spark: SparkSession, root: str) -> DataFrame:
    """Observed mean plays from each play type to the next goal of the same game, with unfinished counts."""
    plays = _ordered_plays(spark, root, ["event"])
    return steps_to_terminal(plays, "game_id", "n", "event", [GOAL_EVENT])


PLAYS_TO_GOAL_SQL = """
WITH p AS (SELECT DISTINCT play_id, game_id, event FROM hockey_plays),
o AS (SELECT game_id, event, row_number() OVER (PARTITION BY game_id ORDER BY CAST(split_part(play_id, '_', -1) AS BIGINT)) AS step
      FROM p),
n AS (SELECT *, min(CASE WHEN event = 'Goal' THEN step END) OVER (PARTITION BY game_id ORDER BY step
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_goal FROM o)
SELECT event, avg(next_goal - step) AS mean_steps, CAST(count(next_goal) AS BIGINT) AS finished,
       CAST(count_if(next_goal IS NULL) AS BIGINT) AS unfinished
FROM n WHERE event IS DISTINCT FROM 'Goal' GROUP BY event
"""


def expected_plays_to_absorption(spark: SparkSession, root: str) -> DataFrame:
    """Expected plays from each play type until a goal or a play type with no successor."""
    shares = play_transition_shares(spark, root)
    steps = expected_steps_to_absorption(shares, [GOAL_EVENT], "src_event", "dst_event", "share")
    return steps.select(F.col("state").alias("event"), "expected_steps")


def skater_points_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each skater's points per game across appearances in date order."""
    skaters = read_once(spark, root, "skater_game_stats", ["goals", "assists"])
    games = read_once(spark, root, "hockey_games", ["date_time_GMT"])
    apps = skaters.join(games, "game_id", "inner").where(F.col("date_time_GMT").isNotNull())
    apps = apps.withColumn("points", F.col("goals") + F.col("assists"))
    trend = trend_slope(apps, "player_id", ["date_time_GMT", "game_id"], "points")
    return trend.select("player_id", F.col("steps").alias("games"), "slope")


POINTS_TREND_SQL = """
WITH s AS (SELECT DISTINCT game_id, player_id, goals, assists FROM skater_game_stats),
gm AS (SELECT DISTINCT game_id, date_time_GMT FROM hockey_games),
a AS (SELECT s.player_id, goals + assists AS y,
             row_number() OVER (PARTITION BY s.player_id ORDER BY gm.date_time_GMT, s.game_id) - 1 AS x
      FROM s JOIN gm ON s.game_id = gm.game_id WHERE gm.date_time_GMT IS NOT NULL)
SELECT player_id, CAST(count(*) AS BIGINT) AS games,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope
FROM a GROUP BY player_id
"""




# A venue suffix in parentheses, such as "(temporary)", does not make a different venue.
VENUE_SUFFIX = r"\s*\([^)]*\)\s*$"


def venue_key(venue):
    """Canonical comparison key of a venue spelling: no suffix, single blanks, trimmed, lower case."""
    no_suffix = F.regexp_replace(venue, VENUE_SUFFIX, "")
    single = F.regexp_replace(no_suffix, r"\s+", " ")
    return F.lower(F.trim(single))


def venue_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Venue spellings that differ only in case, blanks or a suffix, grouped under one key.

    One row per (venue_key, spelling) with the games played under that
    spelling, the number of spellings of the key, and the canonical spelling:
    the one used by most games, ties to the smallest text.
    """
    games = read_once(spark, root, "hockey_games", ["venue"]).where(F.col("venue").isNotNull())
    per_spelling = games.groupBy(venue_key(F.col("venue")).alias("venue_key"), F.col("venue").alias("spelling")).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"))
    per_key = per_spelling.groupBy("venue_key").agg(
        F.min(F.struct((-F.col("games")).alias("g"), F.col("spelling").alias("s"))).alias("_best"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"))
    per_key = per_key.select("venue_key", F.col("_best.s").alias("canonical"), "spellings")
    return per_spelling.join(per_key, "venue_key", "inner").select(
        "venue_key", "spelling", "games", "canonical", "spellings")


VENUE_SPELLINGS_SQL = r"""
WITH g AS (SELECT DISTINCT game_id, venue FROM hockey_games WHERE venue IS NOT NULL),
s AS (SELECT lower(trim(regexp_replace(regexp_replace(venue, '\s*\([^)]*\)\s*$', ''), '\s+', ' ', 'g'))) AS venue_key,
             venue AS spelling, CAST(count(*) AS BIGINT) AS games FROM g GROUP BY 1, 2),
k AS (SELECT venue_key, arg_min(spelling, (-games, spelling)) AS canonical, CAST(count(*) AS BIGINT) AS spellings
      FROM s GROUP BY 1)
SELECT s.venue_key, s.spelling, s.games, k.canonical, k.spellings FROM s JOIN k USING (venue_key)
"""

# Outcomes decided by a shootout add one goal for the winner that no play records.
SHOOTOUT_SUFFIX = "SO"
# A game's total goals is unusual when it lies this many standard deviations from its season's mean.
UNUSUAL_TOTAL_Z = 3.0


def score_anomaly_queue(spark: SparkSession, root: str, z_limit: float = UNUSUAL_TOTAL_Z) -> DataFrame:
    """Games and plays whose scoring veers from the usual pattern, queued for follow-up.

    Reasons, one row each (``play_id`` and ``step`` NULL for game-level rows):

    * ``score_without_goal``: the score after a play differs from the score
      after the previous play, but the play is not a goal;
    * ``goal_without_score``: a goal play after which the total score did not
      rise by exactly one;
    * ``score_decrease``: either side's score fell from one play to the next;
    * ``final_mismatch``: the booked final total differs from the score after
      the game's last play (a shootout's extra goal allowed for);
    * ``unusual_total``: the booked total lies at least ``z_limit`` standard
      deviations from the mean total of the season's games.

    Consecutive plays are paired with the chunked ordered scan, so a game
    with a huge play log is still spread over many tasks.
    """
    plays = read_once(spark, root, "hockey_plays", ["game_id", "event", "goals_home", "goals_away"])
    games = read_once(spark, root, "hockey_games", ["season", "home_goals", "away_goals", "outcome"])
    return scoring_anomalies(plays, games, z_limit)


def scoring_anomalies(plays: DataFrame, games: DataFrame, z_limit: float = UNUSUAL_TOTAL_Z) -> DataFrame:
    """The rules of :func:`score_anomaly_queue` over plays and games already collapsed to one row per key."""
    plays = plays.withColumn("n", play_index())
    carry = ["play_id", "event", "goals_home", "goals_away"]
    stepped = ordered_steps(plays, "game_id", "n", carry)
    pairs = stepped.where(~F.col("is_last"))
    before = F.col("goals_home") + F.col("goals_away")
    after = F.col("next_goals_home") + F.col("next_goals_away")
    is_goal = F.col("next_event") == GOAL_EVENT
    moved = (F.col("next_goals_home") != F.col("goals_home")) | (F.col("next_goals_away") != F.col("goals_away"))
    play_rules = F.array(
        F.when(moved & ~is_goal, F.struct(F.lit("score_without_goal").alias("reason"),
                                          F.format_string("%d-%d to %d-%d", "goals_home", "goals_away",
                                                          "next_goals_home", "next_goals_away").alias("detail"))),
        F.when(is_goal & (after != before + 1), F.struct(F.lit("goal_without_score").alias("reason"),
                                                         F.format_string("total %d to %d", before, after).alias("detail"))),
        F.when((F.col("next_goals_home") < F.col("goals_home")) | (F.col("next_goals_away") < F.col("goals_away")),
               F.struct(F.lit("score_decrease").alias("reason"),
                        F.format_string("%d-%d to %d-%d", "goals_home", "goals_away",
                                        "next_goals_home", "next_goals_away").alias("detail"))),
    )
    play_rows = pairs.select("game_id", F.col("next_play_id").alias("play_id"), (F.col("step") + 1).alias("step"),
                             F.explode(F.filter(play_rules, lambda c: c.isNotNull())).alias("c"))
    play_rows = play_rows.select("game_id", "play_id", "step", "c.reason", "c.detail")

    last = stepped.where(F.col("is_last")).select("game_id", (F.col("goals_home") + F.col("goals_away")).alias("_last"))
    shootout = F.coalesce(F.col("outcome").endswith(SHOOTOUT_SUFFIX), F.lit(False)).cast("int")
    booked = F.col("home_goals") + F.col("away_goals")
    final = games.join(last, "game_id", "inner").where(booked - shootout != F.col("_last")).select(
        "game_id", F.lit(None).cast("string").alias("play_id"), F.lit(None).cast("bigint").alias("step"),
        F.lit("final_mismatch").alias("reason"),
        F.format_string("booked %d, plays %d", booked, F.col("_last")).alias("detail"))
    season_stats = games.groupBy("season").agg(F.avg(booked).alias("_mean"), F.stddev_pop(booked).alias("_sd"))
    z = F.try_divide(booked - F.col("_mean"), F.col("_sd"))
    unusual = games.join(season_stats, "season", "inner").where(F.abs(z) >= z_limit).select(
        "game_id", F.lit(None).cast("string").alias("play_id"), F.lit(None).cast("bigint").alias("step"),
        F.lit("unusual_total").alias("reason"), F.format_string("total %d, z %.2f", booked, z).alias("detail"))
    return play_rows.unionByName(final).unionByName(unusual)


def team_goal_differential_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each team's goal differential across its games, per season.

    Each booked game gives a home and an away team row; per (season, team)
    the games are ordered by start time, then game id, and the slope of
    goals for minus goals against on the 0-based position is reported.
    """
    games = read_once(spark, root, "hockey_games",
                      ["season", "date_time_GMT", "home_team_id", "away_team_id", "home_goals", "away_goals"])
    rows = _team_rows(games, "date_time_GMT").withColumn("differential", F.col("goals_for") - F.col("goals_against"))
    trend = trend_slope(rows, ["season", "team_id"], ["date_time_GMT", "game_id"], "differential")
    return trend.select("season", "team_id", F.col("steps").alias("games"), "slope")


TEAM_DIFFERENTIAL_TREND_SQL = """
WITH gm AS (SELECT DISTINCT game_id, season, date_time_GMT, home_team_id, away_team_id, home_goals, away_goals
            FROM hockey_games),
t AS (SELECT game_id, season, date_time_GMT, home_team_id AS team_id, home_goals - away_goals AS d FROM gm
      UNION ALL SELECT game_id, season, date_time_GMT, away_team_id, away_goals - home_goals FROM gm),
x AS (SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY date_time_GMT, game_id) - 1 AS x FROM t)
SELECT season, team_id, CAST(count(*) AS BIGINT) AS games,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_slope(d, x) END AS slope
FROM x GROUP BY season, team_id
"""


def goalie_decision_members(spark: SparkSession, root: str) -> DataFrame:
    """The distinct goalie decisions, byte for byte, with the appearances behind each."""
    goalies = read_once(spark, root, "goalie_game_stats", ["decision"])
    return goalies.groupBy("decision").agg(F.count(F.lit(1)).cast("bigint").alias("appearances"))


GOALIE_DECISIONS_SQL = """
SELECT decision, CAST(count(*) AS BIGINT) AS appearances
FROM (SELECT DISTINCT game_id, player_id, decision FROM goalie_game_stats) GROUP BY 1
"""


def skater_toi_box(spark: SparkSession, root: str) -> DataFrame:
    """Exact box summary of skater time on ice per season.

    Times are whole seconds of one game, so the exact quartiles come from the
    count of each time and hold a few thousand numbers per season.
    """
    skaters = read_once(spark, root, "skater_game_stats", ["timeOnIce"])
    games = read_once(spark, root, "hockey_games", ["season"])
    times = skaters.join(games, "game_id").groupBy("season", "timeOnIce").agg(F.count(F.lit(1)).alias("n"))
    quarters = F.percentile(F.col("timeOnIce"), [0.25, 0.5, 0.75], F.col("n"))
    box = times.groupBy("season").agg(
        F.sum(F.when(F.col("timeOnIce").isNotNull(), F.col("n"))).alias("rows"), F.min("timeOnIce").alias("min"),
        F.max("timeOnIce").alias("max"), quarters.alias("q"),
        F.collect_list(F.struct("timeOnIce", "n")).alias("times"))
    low = F.col("q")[0] - 1.5 * (F.col("q")[2] - F.col("q")[0])
    high = F.col("q")[2] + 1.5 * (F.col("q")[2] - F.col("q")[0])
    values = F.transform("times", lambda x: x["timeOnIce"].cast("double"))
    beyond = F.filter("times", lambda x: (x["timeOnIce"] < low) | (x["timeOnIce"] > high))
    return box.select(
        "season", "rows", "min", "max", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        F.array_min(F.filter(values, lambda x: x >= low)).alias("lower_whisker"),
        F.array_max(F.filter(values, lambda x: x <= high)).alias("upper_whisker"),
        F.aggregate(beyond, F.lit(0).cast("bigint"), lambda total, x: total + x["n"]).alias("outliers"))


SKATER_TOI_BOX_SQL = """
WITH a AS (SELECT g.season, CAST(s.timeOnIce AS DOUBLE) AS v
           FROM (SELECT DISTINCT game_id, player_id, timeOnIce FROM skater_game_stats) s
           JOIN (SELECT DISTINCT game_id, season FROM hockey_games) g USING (game_id)),
     q AS (SELECT season, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM a GROUP BY 1),
     f AS (SELECT a.*, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS low, q.q3 + 1.5 * (q.q3 - q.q1) AS high FROM a JOIN q USING (season))
SELECT season, CAST(count(v) AS BIGINT) AS rows, CAST(min(v) AS BIGINT) AS min, CAST(max(v) AS BIGINT) AS max, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3, min(v) FILTER (v >= low) AS lower_whisker,
       max(v) FILTER (v <= high) AS upper_whisker, CAST(count(*) FILTER (v < low OR v > high) AS BIGINT) AS outliers
FROM f GROUP BY season
"""
