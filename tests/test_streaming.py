import os

from pyspark.sql import Window, functions as F

from sheetwise.streaming import kv_latest
from tests.conftest import data_root
from tests.oracle import assert_same


def _batch_latest(spark, root):
    lines = spark.read.parquet(f"{root}/kv_lines.parquet")
    return kv_latest.latest_for_sessions(lines)


def test_stream_equals_batch_when_split_and_restarted(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    lines = spark.read.parquet(f"{root}/kv_lines.parquet")
    # Deliver the lines in arrival order as several files, with late and repeated rows.
    source = os.path.join(scratch_dir, "incoming")
    bucket = F.floor(F.percent_rank().over(Window.orderBy("received_at", "session_id", "seq")) * 5)
    staged = lines.withColumn("_b", bucket).withColumn("_b", F.least(F.col("_b"), F.lit(4)))
    for b in range(5):
        part = staged.where(F.col("_b") == b).drop("_b")
        if b == 3:
            part = part.unionByName(staged.where(F.col("_b") == 0).drop("_b").limit(50))
        part.coalesce(1).write.parquet(os.path.join(source, f"part-{b}"))
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    glob = os.path.join(source, "part-*")
    first = kv_latest.start(spark, glob, state, ckpt, max_files_per_trigger=1)
    first.processAllAvailable()
    first.stop()
    second = kv_latest.start(spark, glob, state, ckpt, max_files_per_trigger=2)
    second.awaitTermination()
    got = kv_latest.read_latest(spark, state)
    expected = _batch_latest(spark, root).collect()

    class Expected:
        columns = ["session_id", "key", "value", "seq"]
        rows = [tuple(r) for r in expected]

    assert_same(got.select(*Expected.columns), Expected, ["session_id", "key"])


def test_registered_run_matches_batch(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    got = kv_latest.kv_latest_stream(spark, root, os.path.join(scratch_dir, "run"))
    expected = _batch_latest(spark, root).collect()

    class Expected:
        columns = ["session_id", "key", "value", "seq"]
        rows = [tuple(r) for r in expected]

    assert_same(got, Expected, ["session_id", "key"])


def test_late_terminator_retracts_earlier_pairs(spark, scratch_dir):
    # Lines made up for the test, delivered in three files.
    schema = "session_id bigint, seq bigint, line string, received_at timestamp_ntz"
    first = [(1, 1, "a||1", None), (1, 2, "b||2", None), (1, 4, "a||4", None), (2, 1, "k||x", None)]
    second = [(1, 3, " Stop ", None), (2, 2, "k||y", None)]
    third = [(1, 2, "b||2", None), (2, 5, "STOP", None), (2, 6, "k||z", None)]
    source = os.path.join(scratch_dir, "incoming")
    for i, rows in enumerate([first, second, third]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    query = kv_latest.start(spark, os.path.join(source, "part-*"), state, ckpt, max_files_per_trigger=1, buckets=4)
    query.awaitTermination()
    got = sorted(tuple(r) for r in kv_latest.read_latest(spark, state).collect())
    assert got == [(1, "a", "1", 1), (1, "b", "2", 2), (2, "k", "y", 2)]
