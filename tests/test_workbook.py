import pytest
from pyspark.sql import functions as F

from sheetwise.plans import books, workbook
from sheetwise.sources.csv import csv_scan, csv_write
from sheetwise.sources.extract import read_snapshot, read_snapshots, replaced_snapshots, write_snapshot, write_snapshots
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_frame

# Texts that a careless CSV file mixes up.
TEXTS = [None, "", " ", "  outer blanks  ", 'a,"b"', '"', '""', "\\", '\\"', "ends\\", "line\nbreak", "cr\rhere", "crlf\r\nend", "\n", "#", "\\N", "null", "é🙂", "a\tb", "NA"]


def test_csv_files_give_every_text_back(spark, scratch_dir):
    df = spark.createDataFrame([(i, t, i / 3 if i % 2 else None, None) for i, t in enumerate(TEXTS)], "i bigint, t string, x double, u string")
    csv_write(df.repartition(3), f"{scratch_dir}/csv")
    got = csv_scan(spark, f"{scratch_dir}/csv", [("n", "bigint"), ("t", "string"), ("x", "double"), ("u", "string")], exact=True)
    assert got.columns == ["n", "t", "x", "u"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))


def test_refresh_reads_the_file_and_repeats_itself(spark, scratch_dir):
    root = f"{data_root()}/odd"
    raw = spark.read.parquet(f"{root}/bestsellers.parquet")
    csv_write(raw, f"{scratch_dir}/raw")
    first, second = (workbook.refresh_books(spark, f"{scratch_dir}/raw", f"{scratch_dir}/snapshots") for _ in range(2))
    for totals in (first, second):
        assert_same(totals, duckdb_frame(root, workbook.WORKBOOK_TOTALS_SQL), ["report"])
    table = read_snapshot(spark, f"{scratch_dir}/snapshots", "bestsellers")
    assert table.exceptAll(raw).isEmpty() and raw.exceptAll(table).isEmpty()
    stored = read_snapshot(spark, f"{scratch_dir}/snapshots", "books_top_by_year")
    assert_same(stored, duckdb_frame(root, books.TOP_BOOKS_BY_YEAR_SQL), ["year", "name"])
    assert replaced_snapshots(spark, f"{scratch_dir}/snapshots").count() == 5  # the file's table and four reports


def test_readers_see_whole_published_versions_only(spark, scratch_dir):
    table = lambda n: spark.range(n)
    write_snapshots({"a": table(1), "b": table(1)}, scratch_dir)
    write_snapshots({"a": table(2), "b": table(2)}, scratch_dir)
    with pytest.raises(Exception):  # stops after its first table
        write_snapshots({"a": table(3), "b": table(3).select(F.raise_error(F.lit("stop")).alias("id"))}, scratch_dir)
    assert {name: df.count() for name, df in read_snapshots(spark, scratch_dir, ["a", "b"]).items()} == {"a": 2, "b": 2}
    write_snapshot(table(4), scratch_dir, "a")
    assert read_snapshot(spark, scratch_dir, "a").count() == 4
    assert [df.count() for df in read_snapshots(spark, scratch_dir, ["a", "b"]).values()] == [2, 2]
    old = replaced_snapshots(spark, scratch_dir).collect()
    assert sorted(r.name for r in old) == ["a", "b"]
    assert sorted(spark.read.parquet(r.folder).count() for r in old) == [1, 1]
    with pytest.raises(ValueError):
        read_snapshots(spark, scratch_dir, ["a", "c"])
