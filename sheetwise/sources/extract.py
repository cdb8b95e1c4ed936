"""Snapshots (extracts) of raw tables and column profiles.

A snapshot is a typed, snake_case Parquet copy of a raw table that reports
query instead of the raw file.  Every write goes to new version folders, so readers in flight keep their copy.
Once all tables of a write are complete, one record publishes them together and thereby
replaces the versions before: readers only ever see published tables, so a write that stopped half way changes nothing, and
related tables always come from one version.  Replaced versions stay on disk until
storage clean-up removes what :func:`replaced_snapshots` lists.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from sheetwise.functions.names import snake_case
from sheetwise.session import literal_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def role_of(data_type: T.DataType) -> str:
    """``measure`` for numbers, ``dimension`` for everything else."""
    return "measure" if isinstance(data_type, NUMERIC_TYPES) else "dimension"


def rename_fields(df: DataFrame, retype: Mapping[str, Column] | None = None) -> DataFrame:
    """Rename columns to snake_case and attach ``caption`` (original name) and ``role`` metadata.

    ``retype`` maps an original column name to a replacement expression over
    ``df`` (for example a boolean retyped to 0/1).
    """
    retype = dict(retype or {})
    cols = []
    for field in df.schema.fields:
        expr = retype.get(field.name, F.col(f"`{field.name}`"))
        cols.append(expr.alias(snake_case(field.name)))
    out = df.select(*cols)
    for original, field in zip(df.schema.fields, out.schema.fields):
        meta = {"caption": original.name, "role": role_of(field.dataType)}
        out = out.withMetadata(field.name, meta)
    return out


def new_version() -> str:
    """A sortable, unique version label for one snapshot write."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{rest:09d}-" + uuid.uuid4().hex[:8]


def write_snapshots(tables: Mapping[str, DataFrame], base: str) -> dict[str, DataFrame]:
    """Write a set of tables as one new version, publish it, and return the rows read back."""
    base, version = base.rstrip("/"), new_version()
    out = {}
    for name, df in tables.items():
        path = f"{base}/{name}/version={version}"
        df.write.parquet(path)
        out[name] = df.sparkSession.read.parquet(path)
    spark = next(iter(tables.values())).sparkSession
    # A single small file, which appears whole or not at all.
    literal_table(spark, [(name, version) for name in tables], "name string, version string").coalesce(1).write.mode("append").parquet(f"{base}/published")
    return out


def write_snapshot(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``df`` as the new version of snapshot ``name`` and return the rows read back from it."""
    return write_snapshots({name: df}, base)[name]


def read_snapshots(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The newest tables called ``names`` that were published together."""
    names, base = list(dict.fromkeys(names)), base.rstrip("/")
    published = spark.read.parquet(f"{base}/published").where(F.col("name").isin(names))
    whole = published.groupBy("version").agg(F.count_distinct("name").alias("n")).where(F.col("n") == len(names))
    version = whole.agg(F.max("version")).first()[0]
    if version is None:
        raise ValueError(f"no published version holds {', '.join(names)}")
    return {name: spark.read.parquet(f"{base}/{name}/version={version}") for name in names}


def read_snapshot(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest published version of snapshot ``name``."""
    return read_snapshots(spark, base, [name])[name]


def replaced_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Tables of published versions that nothing reads any more: ``name``, ``version`` and ``folder``.

    A version is replaced once all of its tables have a newer one, as some may still be read together.
    """
    published = spark.read.parquet(f"{base.rstrip('/')}/published")
    newest = published.groupBy("name").agg(F.max("version").alias("newest"))
    current = published.join(newest, "name").where("version = newest").select("version").distinct()
    return published.join(current, "version", "left_anti").select(
        "name", "version", F.concat(F.lit(base.rstrip("/") + "/"), "name", F.lit("/version="), "version").alias("folder"))


def relationship_table(spark: SparkSession, edges: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Declared key equalities ``(child, child_key, parent, parent_key)`` as a table to keep beside snapshots."""
    return literal_table(spark, list(edges), "child string, child_key string, parent string, parent_key string")


def _value_text(col: Column, data_type: T.DataType) -> Column:
    """Text form of a value that is equal exactly when the values are equal (``-0.0`` is ``0.0``)."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def _profile_entries(df: DataFrame, table_name: str, counts: DataFrame) -> DataFrame:
    """One row per column of ``df``, with zeros where an empty table gave no counts."""
    listed = literal_table(df.sparkSession, [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
                           "c int, column_name string, data_type string")
    found = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ("row_count", "null_count", "distinct_count")]
    return listed.join(counts, "c", "left").select(F.lit(table_name).alias("table_name"), "column_name", "data_type", *found)


def column_profile(df: DataFrame, table_name: str, exact: bool = True, lg_config_k: int = 14) -> DataFrame:
    """One row per column: type, rows, NULLs and distinct non-NULL values.

    Exact counts stack the table into (column, value) pairs and count them
    with two aggregates: (column, value) first, reduced map-side so a column
    with few values collapses before the shuffle, then per column on the
    small result.  ``exact=False`` estimates distinct values with a
    DataSketches HLL sketch per column (``hll_sketch_agg`` with
    ``2**lg_config_k`` slots, about 0.8% relative error at the default, exact
    for small counts) grouped by column over the same stacked pairs; each
    task keeps one sketch of a few kilobytes per column and only the sketches
    are shuffled.  NaN is not NULL.
    """
    if exact:
        entries = F.array(*[F.struct(F.lit(i).alias("c"), _value_text(F.col(f"`{f.name}`"), f.dataType).alias("v"))
                            for i, f in enumerate(df.schema.fields)])
        pairs = df.select(F.inline(entries)).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        counts = pairs.groupBy("c").agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("v").alias("distinct_count"))
        return _profile_entries(df, table_name, counts)
    entries = F.array(*[F.struct(F.lit(i).alias("c"), _value_text(F.col(f"`{f.name}`"), f.dataType).alias("v"))
                        for i, f in enumerate(df.schema.fields)])
    counts = df.select(F.inline(entries)).groupBy("c").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("v"), lg_config_k)).alias("distinct_count"))
    return _profile_entries(df, table_name, counts)
