"""Joins along declared key equalities and fan-out-free aggregation across tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Edge:
    """A declared equality ``child.child_key = parent.parent_key`` (many-to-one)."""

    child: str
    child_key: str
    parent: str
    parent_key: str


@dataclass
class Relationships:
    """The related tables of one source and the key equalities between them."""

    tables: dict[str, DataFrame]
    edges: list[Edge] = field(default_factory=list)
    # Tables already reduced to one row per key (for example by collapsing
    # copies); lookups into them skip their own de-duplication.
    unique: set[str] = field(default_factory=set)

    def parent_of(self, table: str) -> Edge | None:
        for edge in self.edges:
            if edge.child == table:
                return edge
        return None


def _neighbours(rel: Relationships, table: str) -> list[tuple[str, str, str]]:
    """Tables linked with ``table`` as (own key, other table, its key), whichever way the edge points."""
    up = [(e.child_key, e.parent, e.parent_key) for e in rel.edges if e.child == table]
    return up + [(e.parent_key, e.child, e.child_key) for e in rel.edges if e.parent == table]


def _routes(rel: Relationships, start: str) -> dict[str, tuple[str, str, str]]:
    """For each table that edges connect with ``start``: the table before it on the way, its key there, and the own key."""
    found, waiting = {}, [start]
    while waiting:
        here = waiting.pop(0)
        for key, other, other_key in _neighbours(rel, here):
            if other != start and other not in found:
                found[other] = here, key, other_key
                waiting.append(other)
    return found


def _those_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows whose key occurs in another table; keys repeated there are reduced before they are shuffled."""
    keys = other.select(F.col(other_key).alias("_key")).distinct()
    return df.join(keys, df[key] == keys["_key"], "left_semi")


def keep_related(rel: Relationships, entity: str, table: str, condition: Column) -> Relationships:
    """Keep the rows of ``entity`` that have a related row in ``table`` for which ``condition`` holds, and all that belongs to them.

    For example, the games with a play in overtime, with all their plays, penalties and players.  The filter
    travels along the declared edges in both directions as semi-joins: from ``table`` to ``entity``, then on to every
    other table.  So it never multiplies rows.  Rows without a link to a kept entity go; tables that no edge connects
    stay as they are.
    """
    way, now = _routes(rel, entity), table
    if table != entity and table not in way:
        raise ValueError(f"no edges connect {table} with {entity}")
    chosen = rel.tables[table].where(condition)
    while now != entity:
        before, before_key, key = way[now]
        chosen, now = _those_in(rel.tables[before], before_key, chosen, key), before
    tables = {**rel.tables, entity: chosen}
    for name, (before, before_key, key) in way.items():  # nearer tables come first
        tables[name] = _those_in(rel.tables[name], key, tables[before], before_key)
    return Relationships(tables, rel.edges, rel.unique)


def with_related(rel: Relationships, table: str, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows of ``table`` with ``columns`` of the tables it refers to, directly or through others.

    Serves tables that link many rows on both sides, such as the players credited for a play: each row finds one row of each
    table above it, so none is lost or counted twice, and what is missing is NULL.
    """
    above, waiting = {}, [table]
    while waiting:
        here = waiting.pop(0)
        for edge in rel.edges:
            if edge.child == here and edge.parent not in above and edge.parent != table:
                above[edge.parent] = edge
                waiting.append(edge.parent)
    needed = set()
    for name in columns:
        if name not in above:
            raise ValueError(f"{table} doesn't refer to {name}")
        while name != table:
            needed.add(name)
            name = above[name].child
    keys = {name: {e.child_key for e in above.values() if e.child == name and e.parent in needed} for name in needed}
    out = rel.tables[table]
    for name, edge in above.items():
        if name in needed:
            wanted = [F.col(c).alias(f"_{name}.{c}") for c in keys[name] | set(columns.get(name, ()))]
            found = rel.tables[name].select(F.col(edge.parent_key).alias("_key"), *wanted)
            found = found if name in rel.unique else found.dropDuplicates(["_key"])
            key = edge.child_key if edge.child == table else f"_{edge.child}.{edge.child_key}"
            out = out.join(found, F.col(f"`{key}`") == F.col("_key"), "left").drop("_key")
    return out.select(*rel.tables[table].columns, *[F.col(f"`_{name}.{c}`").alias(c) for name in columns for c in columns[name]])


def related_aggregate(rel: Relationships, dims_table: str, dims: Sequence[str],
                      measures: Mapping[str, tuple[str, str, str | Column]], fill: object = 0) -> DataFrame:
    """Measures from several tables by a dimension of one table, each row counted once.

    ``measures`` maps an output name to ``(table, how, value)``, where ``how``
    is ``count``, ``sum`` or ``avg``; others raise an error, since partial
    results are summed as they climb.  An average climbs as a sum and a count
    and is NULL where there is nothing to average.  Every measure table is first reduced by its own link key,
    then the reduced rows climb the declared edges one at a time,
    re-aggregating after each lookup.  Because each lookup side is one row per
    key, a join can never multiply rows, and rows whose link is missing keep a
    NULL dimension instead of being lost.  The per-table results are stacked
    with one union and summed per dimension, a single small shuffle.  Sums of
    nothing become ``fill``.

    Parent keys are identifiers and never NULL.  When every read of a table
    carries the same non-NULL key filter (see
    :func:`sheetwise.sources.tables.read_once` with ``by_key``), adaptive
    execution reuses the table's shuffle across its lookups and its own
    measures.
    """
    dims = list(dims)
    dim_table = rel.tables[dims_table]
    by_table: dict[str, dict[str, Column]] = {}
    for name, (table, how, value) in measures.items():
        if how not in ("count", "sum", "avg"):
            raise ValueError(f"measure {name}: {how} can't be put together from partial results, use count, sum or avg")
        aggs = by_table.setdefault(table, {})
        aggs[name] = F.count(value) if how == "count" else F.sum(value)
        if how == "avg":
            aggs[f"_n_{name}"] = F.count(value)

    results: list[DataFrame] = []
    for table, aggs in by_table.items():
        df = rel.tables[table]
        if table == dims_table:
            part = df.groupBy(*dims).agg(*[a.alias(n) for n, a in aggs.items()])
            results.append(part)
            continue
        edge = rel.parent_of(table)
        if edge is None:
            raise ValueError(f"table {table} has no path to {dims_table}")
        # First reduction: aggregate by the link key, keeping the partial sums.
        current = df.groupBy(F.col(edge.child_key).alias("_link")).agg(*[a.alias(n) for n, a in aggs.items()])
        names = list(aggs)
        while True:
            parent = rel.tables[edge.parent]
            if edge.parent == dims_table:
                lookup = parent.select(F.col(edge.parent_key).alias("_link"), *dims)
                if edge.parent not in rel.unique:
                    lookup = lookup.dropDuplicates(["_link"])
                joined = current.join(lookup, "_link", "left")
                current = joined.groupBy(*dims).agg(*[F.sum(n).alias(n) for n in names])
                break
            up = rel.parent_of(edge.parent)
            if up is None:
                raise ValueError(f"table {edge.parent} has no path to {dims_table}")
            lookup = parent.select(F.col(edge.parent_key).alias("_link"), F.col(up.child_key).alias("_up"))
            if edge.parent not in rel.unique:
                lookup = lookup.dropDuplicates(["_link"])
            joined = current.join(lookup, "_link", "left")
            current = joined.groupBy(F.col("_up").alias("_link")).agg(*[F.sum(n).alias(n) for n in names])
            edge = up
        results.append(current)

    names = [n for aggs in by_table.values() for n in aggs]
    stacked = None
    for part in results:
        padded = part.select(*dims, *[F.col(n) if n in part.columns else F.lit(None).cast("bigint").alias(n)
                                      for n in names])
        stacked = padded if stacked is None else stacked.unionByName(padded)
    combined = stacked.groupBy(*dims).agg(*[F.sum(n).alias(n) for n in names])
    averages = {n for n, (_, how, _) in measures.items() if how == "avg"}
    combined = combined.select(*dims, *[F.try_divide(F.col(n), F.col(f"_n_{n}")).alias(n) if n in averages else F.col(n)
                                        for n in measures])
    if fill is not None:
        combined = combined.fillna({n: fill for n in measures if n not in averages})
    return combined
