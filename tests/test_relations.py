import pytest
from pyspark.sql import functions as F

from sheetwise.operators.relations import Edge, Relationships, keep_related, related_aggregate, with_related


@pytest.fixture(scope="module")
def shop(spark):
    """Orders of customers, their lines, and payments; some rows have no partner."""
    table = spark.createDataFrame
    tables = {
        "customer": table([(1, "a"), (2, "a"), (3, "b"), (4, "b")], "cid int, area string"),
        "sale": table([(10, 1), (11, 1), (12, 2), (13, 3), (14, None), (15, 99)], "oid int, cid int"),
        "line": table([(10, "x", 5), (10, "y", 1), (11, "y", 2), (12, "x", 7), (13, "y", 3), (14, "x", 9), (77, "x", 4)], "oid int, item string, n int"),
        "payment": table([(1, 100), (1, 50), (2, 20), (3, 30), (None, 5)], "cid int, amount int"),
        "stray": table([(1,)], "z int"),
    }
    edges = [Edge("sale", "cid", "customer", "cid"), Edge("line", "oid", "sale", "oid"), Edge("payment", "cid", "customer", "cid")]
    return Relationships(tables, edges, unique={"customer"})


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_filter_travels_along_the_edges_both_ways(shop):
    kept = keep_related(shop, "customer", "line", F.col("item") == "x").tables
    assert rows(kept["customer"]) == [(1, "a"), (2, "a")]
    assert rows(kept["sale"]) == [(10, 1), (11, 1), (12, 2)]  # all sales of these customers, with x or not
    assert rows(kept["line"]) == [(10, "x", 5), (10, "y", 1), (11, "y", 2), (12, "x", 7)]
    assert rows(kept["payment"]) == [(1, 100), (1, 50), (2, 20)]
    assert rows(kept["stray"]) == [(1,)]
    downwards = keep_related(shop, "line", "payment", F.col("amount") == 30).tables
    assert rows(downwards["line"]) == [(13, "y", 3)] and rows(downwards["customer"]) == [(3, "b")]
    own = keep_related(shop, "sale", "sale", F.col("oid") == 12).tables
    assert rows(own["payment"]) == [(2, 20)]
    with pytest.raises(ValueError):
        keep_related(shop, "customer", "stray", F.lit(True))


def test_measures_of_filtered_tables_count_each_row_once(shop):
    kept = keep_related(shop, "customer", "line", F.col("item") == "x")
    got = related_aggregate(kept, "customer", ["area"], {"sold": ("line", "sum", "n"), "paid": ("payment", "sum", "amount"), "sales": ("sale", "count", "*")})
    assert rows(got) == [("a", 15, 170, 3)]


def test_rows_find_columns_of_the_tables_above_them(shop):
    got = rows(with_related(shop, "line", {"customer": ["area"]}))
    assert got == sorted([(10, "x", 5, "a"), (10, "y", 1, "a"), (11, "y", 2, "a"), (12, "x", 7, "a"), (13, "y", 3, "b"), (14, "x", 9, None), (77, "x", 4, None)], key=str)
    with pytest.raises(ValueError):
        with_related(shop, "line", {"payment": ["amount"]})


def test_a_bridge_keeps_each_link_once(spark):
    """Players and plays are linked many to many; a play listed twice doesn't double its credits."""
    table = spark.createDataFrame
    tables = {"credit": table([(1, "p"), (1, "q"), (2, "p"), (9, "q")], "play int, player string"), "goal": table([(1, "even"), (1, "even")], "play int, kind string"),
              "play": table([(1, 5), (2, 5), (2, 5)], "play int, game int"), "game": table([(5, 2001)], "game int, season int")}
    edges = [Edge("credit", "play", "goal", "play"), Edge("credit", "play", "play", "play"), Edge("play", "game", "game", "game")]
    got = with_related(Relationships(tables, edges), "credit", {"game": ["season"], "goal": ["kind"]})
    assert rows(got) == sorted([(1, "p", 2001, "even"), (1, "q", 2001, "even"), (2, "p", 2001, None), (9, "q", None, None)], key=str)
