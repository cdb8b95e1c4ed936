"""Latest value of every key per session over an open-ended stream of typed lines.

The stream's own checkpoint records which input files each micro-batch
read, so after a stop the job resumes where it left off.  Each micro-batch
(``foreachBatch``) keeps its state in three tables below ``state_dir``, all
bucketed by a hash of the session id so that a batch reads and rewrites only
the buckets of the sessions it touched:

* ``lines``: the stop lines and valid pairs delivered so far, appended as one
  folder per batch attempt.  A late terminator can retract pairs accepted
  earlier, so they stay available; repeats are exact copies and collapse on
  read.  Lines that are neither stops nor valid pairs never matter and are
  not kept.
* ``latest``: the state table, one row per (session, key), written as a new
  version of each touched bucket.
* ``commits``: one row per bucket written by a finished batch, naming the
  version readers use for it.

A batch re-run after a failure writes a new attempt and new versions from
the same input, so a retry never loses or double counts anything: the lines
collapse by (session, seq) and readers follow the newest committed version
of each bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from sheetwise.functions.text import is_terminator, strip_space
from sheetwise.operators.records import split_pairs
from sheetwise.session import literal_table

LINE_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])
LATEST_COLUMNS = ["session_id", "key", "value", "seq"]
LATEST_SCHEMA = "session_id bigint, key string, value string, seq bigint"
DEFAULT_BUCKETS = 16


def table_glob(root: str, name: str) -> str:
    """A glob naming exactly the table ``<root>/<name>.parquet`` (file or folder) for a file stream."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def bucket_of(session: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(session)), F.lit(buckets)).cast("int")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Stop lines and valid pairs of delivered lines: ``(session_id, seq, is_stop, key, value)``."""
    split = split_pairs(lines.select("session_id", "seq", "line").dropDuplicates())
    stop = is_terminator(F.col("line"))
    kept = split.where(stop | F.col("valid"))
    return kept.select(
        "session_id", "seq", stop.alias("is_stop"),
        F.when(~stop, strip_space(F.element_at("_parts", 1))).alias("key"),
        F.when(~stop, strip_space(F.element_at("_parts", 2))).alias("value"))


def latest_from_parsed(parsed: DataFrame) -> DataFrame:
    """Batch rule over parsed lines: pairs below the session's first stop, last value per key."""
    stops = parsed.where(F.col("is_stop")).groupBy("session_id").agg(F.min("seq").alias("_stop"))
    pairs = parsed.where(~F.col("is_stop")).join(stops, "session_id", "left")
    pairs = pairs.where(F.col("_stop").isNull() | (F.col("seq") < F.col("_stop")))
    return pairs.groupBy("session_id", "key").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def latest_for_sessions(lines: DataFrame) -> DataFrame:
    """The batch result for raw lines: what the stream converges to."""
    return latest_from_parsed(parse_lines(lines)).select(*LATEST_COLUMNS)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _current_paths(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> list[str]:
    """Folders holding the newest committed version of each bucket (at most one per bucket)."""
    commits = _read_or_none(spark, f"{state_dir}/commits")
    if commits is None:
        return []
    if buckets is not None:
        commits = commits.where(F.col("bucket").isin(buckets))
    newest = Window.partitionBy("bucket").orderBy(F.col("batch_id").desc(), F.col("version").desc())
    rows = (commits.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .select("bucket", "version").collect())
    return [f"{state_dir}/latest/version={r.version}/bucket={r.bucket}" for r in rows]


def read_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table as of the newest committed batch (empty before the first)."""
    paths = _current_paths(spark, state_dir)
    if not paths:
        return literal_table(spark, [], LATEST_SCHEMA)
    return spark.read.option("basePath", f"{state_dir}/latest").parquet(*paths).select(*LATEST_COLUMNS)


def upsert_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int,
                 buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold one micro-batch of lines into the state tables."""
    attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    parsed = parse_lines(batch).withColumn("bucket", bucket_of("session_id", buckets))
    # One task per bucket writes it, so a batch adds at most one file per bucket.
    (parsed.repartition("bucket").write.mode("errorifexists").partitionBy("bucket")
     .parquet(f"{state_dir}/lines/attempt={attempt}"))
    # Sessions of the whole batch count as touched, even those with no kept line.
    touched = batch.select("session_id").distinct().withColumn("bucket", bucket_of("session_id", buckets))
    # At most ``buckets`` values: the bucket list is bounded by the setting.
    touched_buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    if not touched_buckets:
        return
    previous_paths = _current_paths(spark, state_dir, touched_buckets)
    if _read_or_none(spark, f"{state_dir}/commits") is None:
        # First batch of this state folder: its own lines are the whole history.
        history = parsed
    else:
        history = spark.read.parquet(f"{state_dir}/lines").where(F.col("bucket").isin(touched_buckets))
        history = history.join(touched.select("session_id"), "session_id", "left_semi").drop("attempt")
    fresh = latest_from_parsed(history.dropDuplicates(["session_id", "seq"]).drop("bucket"))
    fresh = fresh.withColumn("bucket", bucket_of("session_id", buckets))
    out = fresh.select(*LATEST_COLUMNS, "bucket")
    if previous_paths:
        previous = spark.read.option("basePath", f"{state_dir}/latest").parquet(*previous_paths)
        kept = previous.select(*LATEST_COLUMNS, "bucket").join(touched.select("session_id"), "session_id", "left_anti")
        out = kept.unionByName(out)
    (out.repartition("bucket").write.mode("errorifexists").partitionBy("bucket")
     .parquet(f"{state_dir}/latest/version={attempt}"))
    commit = literal_table(spark, [(batch_id, attempt, b) for b in touched_buckets],
                           "batch_id bigint, version string, bucket int")
    commit.coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")


def start(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True,
          processing_time: str | None = None, buckets: int = DEFAULT_BUCKETS):
    """Start the stream over Parquet files at ``source`` (a folder or glob); returns the query.

    ``available_now`` processes what is there and stops; otherwise the job
    runs until stopped, triggering every ``processing_time``.  ``buckets``
    must stay the same for the life of ``state_dir``.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)
    writer = (lines.writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, state_dir, df, bid, buckets))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kv_latest_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over ``<root>/kv_lines.parquet`` until caught up; return the state table.

    ``work_dir`` holds the stream checkpoint and state; pass the same folder
    again to resume.  Without it a new folder below the shared checkpoint
    folder is used.
    """
    from sheetwise.session import checkpoint_root

    work = work_dir or f"{checkpoint_root(spark)}/sheetwise/kv_latest/{uuid.uuid4().hex}"
    query = start(spark, table_glob(root, "kv_lines"), f"{work}/state", f"{work}/checkpoint")
    query.awaitTermination()
    return read_latest(spark, f"{work}/state")
