"""Hitter and pitcher reports: quadrants, top performers, outcome shares, per-nine rates.

Players are grouped by name, so namesakes add up, and rates really are
summed across a player's rows: the reports add rates row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.functions.arithmetic import choose_measure
from sheetwise.operators.measures import guarded_ratio, measures_long, outcome_shares, ratio_of_sums, summed_rate
from sheetwise.operators.quadrants import quadrants
from sheetwise.operators.ranking import keep_members, top_members
from sheetwise.session import materialize
from sheetwise.sources.tables import read_table

# Statistic choices of the top-performer report and the column each sums.
HITTER_STATISTICS = {
    "Home Runs": "home_run",
    "RBIs": "run_batted_in",
    "OPS": "on_base_plus_slugging",
    "Batting Average": "avg",
    "Hits": "hits",
    "Runs": "runs",
}


def _hitters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hitting_stats")


def _pitchers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pitching_stats")


def _top_long(per_player: DataFrame, by: str, measures: list[str], n: int = 10) -> DataFrame:
    # The per-player table feeds both the top-N choice and the long rows;
    # written once, it is not re-aggregated from the raw rows per branch.
    per_player = materialize(per_player)
    chosen = top_members(per_player.select("player_name", by), "player_name", by, n)
    kept = keep_members(per_player, chosen, "player_name")
    return measures_long(kept, ["player_name"], measures)


def hitter_quadrant(hitters: DataFrame) -> DataFrame:
    marks = hitters.groupBy("player_name", "position").agg(
        F.sum("slugging_percentage").alias("slg"),
        F.sum("on_base_percentage").alias("obp"),
        F.sum("home_run").cast("bigint").alias("home_runs"),
    )
    out = quadrants(marks, {"slg": ("mean_slg", "slg_high"), "obp": ("mean_obp", "obp_high")})
    return out.select("player_name", "position", "slg", "obp", "home_runs", "mean_slg", "mean_obp",
                      "slg_high", "obp_high")


def hitters_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Each hitter and position placed by summed slugging against summed on-base, split at the means."""
    return hitter_quadrant(_hitters(spark, root))


def quadrant_sql(marks_sql: str, axes: dict[str, tuple[str, str]], columns: list[str]) -> str:
    means = ", ".join(f"(SELECT avg({c}) FROM marks) AS {m}" for c, (m, _) in axes.items())
    flags = ", ".join(f"{c} >= {m} AS {f}" for c, (m, f) in axes.items())
    return (f"WITH marks AS ({marks_sql}), withm AS (SELECT *, {means} FROM marks) "
            f"SELECT {', '.join(columns)}, {', '.join(m for m, _ in axes.values())}, {flags} FROM withm")


HITTERS_QUADRANT_SQL = quadrant_sql(
    "SELECT player_name, position, sum(slugging_percentage) AS slg, sum(on_base_percentage) AS obp, "
    "CAST(sum(home_run) AS BIGINT) AS home_runs FROM hitting_stats GROUP BY player_name, position",
    {"slg": ("mean_slg", "slg_high"), "obp": ("mean_obp", "obp_high")},
    ["player_name", "position", "slg", "obp", "home_runs"])


def true_outcomes(hitters: DataFrame, n: int = 10) -> DataFrame:
    """Home-run, walk, strikeout and remaining shares of plate appearances, top ``n`` by home-run share."""
    shares = outcome_shares(
        {"home_runs": F.col("home_run"), "walks": F.col("a_walk"), "strikeouts": F.col("strikeouts")},
        F.col("at_bat") + F.col("a_walk"))
    per_player = hitters.groupBy("player_name").agg(*[c.alias(k) for k, c in shares.items()])
    return _top_long(per_player, "home_runs", ["home_runs", "walks", "strikeouts", "other"], n)


def hitters_true_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome shares of plate appearances for the ten hitters with the highest home-run share."""
    return true_outcomes(_hitters(spark, root))


def long_sql(per_player_sql: str, order_by: str, measures: list[str], n: int = 10) -> str:
    unions = " UNION ALL ".join(
        f"SELECT player_name, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM top" for m in measures)
    return (f"WITH p AS ({per_player_sql}), top AS (SELECT * FROM p ORDER BY {order_by} DESC NULLS LAST, "
            f"player_name ASC NULLS LAST LIMIT {n}) {unions}")


HITTERS_TRUE_OUTCOMES_SQL = long_sql(
    "SELECT player_name, hr / pa AS home_runs, w / pa AS walks, k / pa AS strikeouts, "
    "1 - (hr / pa + w / pa + k / pa) AS other FROM (SELECT player_name, "
    "CAST(sum(home_run) AS DOUBLE) AS hr, CAST(sum(a_walk) AS DOUBLE) AS w, CAST(sum(strikeouts) AS DOUBLE) AS k, "
    "CAST(NULLIF(sum(at_bat + a_walk), 0) AS DOUBLE) AS pa FROM hitting_stats GROUP BY player_name)",
    "home_runs", ["home_runs", "walks", "strikeouts", "other"])


def top_performers(hitters: DataFrame, statistic: str = "Home Runs", n: int = 10) -> DataFrame:
    """The ``n`` hitters with the largest sum of the chosen statistic; an unknown choice gives NULLs."""
    options = {label: F.col(col) for label, col in HITTER_STATISTICS.items()}
    per_player = hitters.groupBy("player_name").agg(F.sum(choose_measure(statistic, options)).alias("value"))
    return top_members(per_player, "player_name", "value", n)


def hitters_top_performers(spark: SparkSession, root: str, statistic: str = "Home Runs") -> DataFrame:
    """Ten hitters with the largest sum of a chosen statistic (home runs by default)."""
    return top_performers(_hitters(spark, root), statistic)


HITTERS_TOP_PERFORMERS_SQL = """
SELECT player_name, CAST(sum(home_run) AS DOUBLE) AS value FROM hitting_stats GROUP BY player_name
ORDER BY value DESC NULLS LAST, player_name ASC NULLS LAST LIMIT 10
"""


def top_strikeouts(hitters: DataFrame, n: int = 10) -> DataFrame:
    """Six summed batting measures, in long form, for the ``n`` hitters with the most strikeouts."""
    per_player = hitters.groupBy("player_name").agg(
        F.sum("avg").alias("avg"), F.sum("home_run").alias("home_runs"), F.sum("run_batted_in").alias("rbi"),
        F.sum("on_base_percentage").alias("obp"), F.sum("slugging_percentage").alias("slg"),
        F.sum("strikeouts").alias("strikeouts"))
    return _top_long(per_player, "strikeouts", ["avg", "home_runs", "rbi", "obp", "slg", "strikeouts"], n)


def hitters_top_strikeouts(spark: SparkSession, root: str) -> DataFrame:
    """Summed batting measures in long form for the ten hitters with the most strikeouts."""
    return top_strikeouts(_hitters(spark, root))


HITTERS_TOP_STRIKEOUTS_SQL = long_sql(
    "SELECT player_name, sum(avg) AS avg, sum(home_run) AS home_runs, sum(run_batted_in) AS rbi, "
    "sum(on_base_percentage) AS obp, sum(slugging_percentage) AS slg, sum(strikeouts) AS strikeouts "
    "FROM hitting_stats GROUP BY player_name",
    "strikeouts", ["avg", "home_runs", "rbi", "obp", "slg", "strikeouts"])


def batting_average(hitters: DataFrame) -> DataFrame:
    """Batting average per hitter as total hits over total at-bats (a ratio of sums)."""
    return hitters.groupBy("player_name").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.sum("at_bat").cast("bigint").alias("at_bats"),
        ratio_of_sums(F.col("hits"), F.col("at_bat")).alias("batting_average"),
    )


def hitters_batting_average(spark: SparkSession, root: str) -> DataFrame:
    """Total hits over total at-bats per hitter."""
    return batting_average(_hitters(spark, root))


HITTERS_BATTING_AVERAGE_SQL = """
SELECT player_name, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(at_bat) AS BIGINT) AS at_bats,
       CAST(sum(hits) AS DOUBLE) / NULLIF(sum(at_bat), 0) AS batting_average
FROM hitting_stats GROUP BY player_name
"""


def pitcher_quadrant(pitchers: DataFrame) -> DataFrame:
    marks = pitchers.groupBy("player_name").agg(
        F.sum("whip").alias("whip"), F.sum("earned_run_average").alias("era"),
        F.sum("win").cast("bigint").alias("wins"), F.sum("strikeouts").cast("bigint").alias("strikeouts"))
    out = quadrants(marks, {"whip": ("mean_whip", "whip_high"), "era": ("mean_era", "era_high")})
    return out.select("player_name", "whip", "era", "wins", "strikeouts", "mean_whip", "mean_era",
                      "whip_high", "era_high")


def pitchers_quadrant(spark: SparkSession, root: str) -> DataFrame:
    """Each pitcher placed by summed WHIP against summed ERA, split at the means."""
    return pitcher_quadrant(_pitchers(spark, root))


PITCHERS_QUADRANT_SQL = quadrant_sql(
    "SELECT player_name, sum(whip) AS whip, sum(earned_run_average) AS era, CAST(sum(win) AS BIGINT) AS wins, "
    "CAST(sum(strikeouts) AS BIGINT) AS strikeouts FROM pitching_stats GROUP BY player_name",
    {"whip": ("mean_whip", "whip_high"), "era": ("mean_era", "era_high")},
    ["player_name", "whip", "era", "wins", "strikeouts"])


def durability(pitchers: DataFrame) -> DataFrame:
    """Innings (as written), complete games and shutouts per pitcher, innings descending."""
    per_player = pitchers.groupBy("player_name").agg(
        F.sum("innings_pitched").alias("innings"),
        F.sum("complete_game").cast("bigint").alias("complete_games"),
        F.sum("shutout").cast("bigint").alias("shutouts"))
    return per_player.orderBy(F.col("innings").desc_nulls_last(), F.col("player_name").asc_nulls_last())


def pitchers_durability(spark: SparkSession, root: str) -> DataFrame:
    """Innings, complete games and shutouts per pitcher, by innings descending."""
    return durability(_pitchers(spark, root))


PITCHERS_DURABILITY_SQL = """
SELECT player_name, sum(innings_pitched) AS innings, CAST(sum(complete_game) AS BIGINT) AS complete_games,
       CAST(sum(shutout) AS BIGINT) AS shutouts FROM pitching_stats GROUP BY player_name
"""


def _per_nine(col: str):
    return summed_rate(F.col(col), F.col("innings_pitched"), 9.0)


def profile(pitchers: DataFrame, n: int = 10) -> DataFrame:
    """Summed per-nine rates and a WHIP-guarded strikeout-to-walk ratio, top ``n`` by that ratio."""
    per_player = pitchers.groupBy("player_name").agg(
        _per_nine("strikeouts").alias("k_per_9"), _per_nine("base_on_balls").alias("bb_per_9"),
        _per_nine("home_run").alias("hr_per_9"),
        guarded_ratio(F.col("strikeouts"), F.col("base_on_balls"), F.col("whip")).alias("k_per_bb"))
    return _top_long(per_player, "k_per_bb", ["k_per_9", "bb_per_9", "hr_per_9", "k_per_bb"], n)


def pitchers_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-nine rates and guarded strikeouts per walk for the ten pitchers with the best ratio."""
    return profile(_pitchers(spark, root))


def _rate_sql(col: str) -> str:
    return f"sum(CASE WHEN innings_pitched = 0 THEN NULL ELSE {col} * 9.0 / innings_pitched END)"


PITCHERS_PROFILE_SQL = long_sql(
    f"SELECT player_name, {_rate_sql('strikeouts')} AS k_per_9, {_rate_sql('base_on_balls')} AS bb_per_9, "
    f"{_rate_sql('home_run')} AS hr_per_9, CASE WHEN sum(whip) = 0 THEN NULL ELSE "
    "CAST(sum(strikeouts) AS DOUBLE) / NULLIF(sum(base_on_balls), 0) END AS k_per_bb "
    "FROM pitching_stats GROUP BY player_name",
    "k_per_bb", ["k_per_9", "bb_per_9", "hr_per_9", "k_per_bb"])


def power_control(pitchers: DataFrame) -> DataFrame:
    marks = pitchers.groupBy("player_name").agg(
        _per_nine("base_on_balls").alias("bb_per_9"), _per_nine("strikeouts").alias("k_per_9"),
        F.sum("earned_run_average").alias("era"), F.sum("games_started").cast("bigint").alias("starts"))
    out = quadrants(marks, {"bb_per_9": ("mean_bb_per_9", "bb_high"), "k_per_9": ("mean_k_per_9", "k_high")})
    return out.select("player_name", "bb_per_9", "k_per_9", "era", "starts", "mean_bb_per_9", "mean_k_per_9",
                      "bb_high", "k_high")


def pitchers_power_control(spark: SparkSession, root: str) -> DataFrame:
    """Each pitcher placed by summed walks per nine against summed strikeouts per nine."""
    return power_control(_pitchers(spark, root))


PITCHERS_POWER_CONTROL_SQL = quadrant_sql(
    f"SELECT player_name, {_rate_sql('base_on_balls')} AS bb_per_9, {_rate_sql('strikeouts')} AS k_per_9, "
    "sum(earned_run_average) AS era, CAST(sum(games_started) AS BIGINT) AS starts "
    "FROM pitching_stats GROUP BY player_name",
    {"bb_per_9": ("mean_bb_per_9", "bb_high"), "k_per_9": ("mean_k_per_9", "k_high")},
    ["player_name", "bb_per_9", "k_per_9", "era", "starts"])


def hitters_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Names that several career rows carry, with the rows and the different careers among them.

    Reports grouped by name add such rows up.  Two careers or more are true
    namesakes; a single one was delivered repeatedly.
    """
    rows = read_table(spark, root, "hitting_stats")
    careers = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    names = careers.groupBy("player_name").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("careers"))
    return names.where("rows > 1")


HITTERS_NAMESAKES_SQL = """
WITH c AS (SELECT player_name, count(*) AS n FROM hitting_stats GROUP BY ALL),
     d AS (SELECT player_name, count(*) AS careers FROM (SELECT DISTINCT * FROM hitting_stats) GROUP BY 1)
SELECT c.player_name, CAST(c.n AS BIGINT) AS rows, CAST(d.careers AS BIGINT) AS careers
FROM c JOIN d ON c.player_name IS NOT DISTINCT FROM d.player_name WHERE c.n > 1
"""
