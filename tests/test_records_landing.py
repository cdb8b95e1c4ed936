import json
import os

import pytest

from sheetwise.operators import records as kv
from sheetwise.plans import extracts, profiles, records
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame


# Key/value lines of one session, made up for the test.
EXAMPLE = ["b||1", " a || 2 ", "b||3", "nosep", "x||y||z", "||v", "k|| ", "p|||q", " STOP ", "late||9"]


def _example_lines(spark):
    rows = [(7, i + 1, line) for i, line in enumerate(EXAMPLE)] + [(7, 3, "b||3")]
    return spark.createDataFrame(rows, "session_id bigint, seq bigint, line string")


def test_key_value_worked_example(spark, scratch_dir):
    kept = kv.take_until_stop(_example_lines(spark))
    assert sorted(r.seq for r in kept.collect()) == list(range(1, 9))
    assert sorted(r.seq for r in kv.kv_rejects(kept).collect()) == [4, 5, 6]
    objects = kv.kv_collect(kv.kv_parse(kept)).collect()
    assert len(objects) == 1
    assert list(json.loads(objects[0].json).items()) == [("b", "3"), ("a", "2"), ("k", ""), ("p", "|q")]
    assert objects[0].pairs == 4


def test_json_lines_written(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    out = os.path.join(scratch_dir, "kv")
    objects = records.kv_to_json(spark, root, out)
    written = spark.read.text(f"{out}/objects").collect()
    assert len(written) == objects.count()
    expected = {r.session_id: r.json for r in duckdb_frame(root, records.KV_JSON_SQL).rows and
                [type("R", (), {"session_id": row[0], "json": row[1]}) for row in duckdb_frame(root, records.KV_JSON_SQL).rows]}
    got = {r.session_id: r.json for r in objects.collect()}
    assert set(got) == set(expected)
    for k, v in got.items():
        assert list(json.loads(v).items()) == list(json.loads(expected[k]).items())
    assert spark.read.json(f"{out}/rejects").count() == records.kv_rejects(spark, root).count()


def test_snapshots_keep_rows_and_metadata(spark, scratch_dir):
    root = f"{data_root()}/odd"
    snap = extracts.books_extract(spark, root, scratch_dir)
    assert_same(snap, duckdb_frame(root, extracts.BOOKS_EXTRACT_SQL))
    meta = {f.name: f.metadata for f in snap.schema.fields}
    assert meta["user_rating"] == {"caption": "user_rating", "role": "measure"}
    assert meta["author"]["role"] == "dimension"
    vg = extracts.video_games_extract(spark, root, scratch_dir)
    assert vg.columns[:3] == ["name", "platform", "year_of_release"]
    assert {f.name: f.metadata for f in vg.schema.fields}["na_sales"]["caption"] == "NA_Sales"
    report = extracts.hockey_extract(spark, root, scratch_dir)
    assert_same(report, duckdb_frame(root, extracts.HOCKEY_EXTRACT_SQL), ["table_name"])
    from sheetwise.sources.extract import read_snapshot
    goals = read_snapshot(spark, scratch_dir, "hockey_goals")
    assert dict(goals.dtypes)["game_winning_goal"] == "bigint"
    rel = read_snapshot(spark, scratch_dir, "hockey_relationships").collect()
    assert len(rel) == 5
    together = extracts.read_together(spark, scratch_dir)
    from pyspark.sql import functions as F
    plays, games = together["hockey_plays"], together["hockey_games"]
    linked = plays.join(games, F.col("hockey_plays.game_id") == F.col("hockey_games.game_id"), "inner")
    assert linked.select("hockey_plays.game_id", "hockey_games.season").count() > 0


def test_approx_profile_within_tolerance(spark):
    root = f"{data_root()}/sf0.01"
    exact = {(r.table_name, r.column_name): r for r in profiles.column_profile_exact(spark, root).collect()}
    approx = {(r.table_name, r.column_name): r for r in profiles.column_profile_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a.data_type, a.row_count, a.null_count) == (e.data_type, e.row_count, e.null_count)
        if e.distinct_count == 0:
            assert a.distinct_count == 0
        else:
            assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count, (k, a, e)
