"""Comparison of a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

from decimal import Decimal

import duckdb

TABLES = (
    "hockey_games", "hockey_plays", "hockey_goals", "hockey_penalties", "goalie_game_stats",
    "skater_game_stats", "hockey_play_players", "bestsellers", "video_game_sales", "hitting_stats", "pitching_stats",
    "kv_lines", "landing_lines", "lineitem", "orders", "part", "customer", "supplier", "events", "nation",
)


class Result:
    """Column names and rows of an SQL query result."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duckdb_frame(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same(spark_df, expected: Result, key: list[str] | None = None) -> None:
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got_rows = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    exp_rows = [tuple(_norm(v) for v in row) for row in expected.rows]
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    if key:
        idx = [columns.index(k) for k in key]

        def by_key(r):
            return tuple((r[i] is None, r[i]) for i in idx)

        got_rows.sort(key=by_key)
        exp_rows.sort(key=by_key)
    else:
        got_rows.sort(key=_sort_key)
        exp_rows.sort(key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
