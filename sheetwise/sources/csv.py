"""Headered CSV files read by position, then typed.

Headers in dropped files do not always describe their rows, so columns are
taken by position: every field is read as text under the declared names,
then retyped by :func:`sheetwise.functions.numbers.coerce_types`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

from sheetwise.functions.numbers import coerce_types


def csv_write(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8, comma-separated files with a header row, so that :func:`csv_scan` with ``exact`` gives every row back.

    NULL is an empty field and empty text a pair of quotes; outer blanks, quotes, backslashes and line breaks stay in text.
    """
    (df.write.option("header", "true").option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def csv_scan(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]], header: bool = True, exact: bool = False) -> DataFrame:
    """Read UTF-8, comma-separated files at ``path`` with columns taken by position.

    With ``exact``, quoted fields may span lines and an empty field in quotes is empty text, not NULL; a file is then
    read by one task, so large tables should come in several files.

    ``schema`` lists ``(name, type)`` in file order.  Quoted fields may hold
    commas and doubled quotes; a header row is skipped, not matched by name.
    Text that does not parse as its declared type becomes NULL.
    """
    as_text = T.StructType([T.StructField(name, T.StringType()) for name, _ in schema])
    reader = (spark.read.option("header", str(header).lower()).option("enforceSchema", "true")
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if exact:
        # A text that no file holds stands for NULL, as an empty one would swallow empty text too.
        reader = reader.option("multiLine", "true").option("lineSep", "\n").option("nullValue", uuid.uuid4().hex).option("emptyValue", "")
    raw = reader.schema(as_text).csv(path)
    return coerce_types(raw, dict(schema))


def csv_collection(spark: SparkSession, paths: Mapping[str, str],
                   schemas: Mapping[str, Sequence[tuple[str, str]]]) -> dict[str, DataFrame]:
    """Several CSV sources read as one collection, each aliased by its table name.

    Column names shared by several tables are then addressed as
    ``F.col("<table>.<column>")`` in joins along the declared keys.
    """
    return {name: csv_scan(spark, path, schemas[name]).alias(name) for name, path in paths.items()}
