"""Session helpers shared by reports, tests and command-line runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, and skew handling splits hot join keys.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sheetwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster pass ``master=None`` and leave ``shuffle_partitions`` unset so
    the cluster's own sizing applies; tests pass a small local master.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when the cluster
    names none is ``fallback`` used, and then it is also set on the context so
    ``DataFrame.checkpoint`` works.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table below a data folder."""
    return os.path.join(root, f"{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where a reduced table (marks, per-key summaries) feeds several
    branches that would otherwise each re-read and re-aggregate the raw
    rows.  The copy is a reliable checkpoint, so it survives the loss of
    executors, and it cuts the lineage.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)
    return df.checkpoint(eager=True)


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table of literal rows built on the JVM side (no Python workers).

    ``schema`` is a DDL string such as ``"a bigint, b string"``; an empty
    ``rows`` gives an empty table of that schema.
    """
    from pyspark.sql import functions as F, types as T

    struct = T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    records = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*records)))
