"""Nearest neighbours by inner product, through vantage-point trees.

Adding one coordinate that gives all vectors of a shard the same length turns the largest inner product
into the smallest distance, for which the triangle inequality holds.  Each shard has a
tree: a node splits its vectors by their distance from a vantage point, and a query skips
a side that the inequality rules out.  ``reach`` scales the distance still of interest: at 1
only what can't matter is skipped, below 1 more is, at some loss of recall.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.llm.arrow import batches_of
from sheetwise.llm.vectors import deal, search_shards, usable
from sheetwise.session import materialize

_LEAF = 128
# Pairs of vectors multiplied at once.
_PAIRS = 4096


class _Tree:
    """Vectors ordered so that each node of the tree is a range of them."""

    def __init__(self, ids, vectors):
        self.ids, self.vectors = ids, vectors
        lengths = np.einsum("nd,nd->n", vectors, vectors)
        self.norm = np.sqrt(lengths.max()) * (1 + 1e-12)
        self.raised = np.concatenate([vectors, np.sqrt(np.maximum(self.norm ** 2 - lengths, 0))[:, None]], 1)
        order = np.arange(len(ids))
        self.root = self._split(order, np.random.default_rng(11))

    def _split(self, rows, rng):
        if len(rows) <= _LEAF:
            return rows
        vantage = self.raised[rows[rng.integers(len(rows))]]
        apart = np.linalg.norm(self.raised[rows] - vantage, axis=1)
        order = np.argsort(apart, kind="stable")
        half = len(rows) // 2
        return (vantage, apart[order[half - 1]], apart[order[half]],
                self._split(rows[order[:half]], rng), self._split(rows[order[half:]], rng))


class _Search:
    """The best ``k`` of one tree for a block of queries."""

    def __init__(self, tree, queries, k, reach):
        self.tree, self.queries, self.reach = tree, queries, reach
        self.raised = np.concatenate([queries, np.zeros((len(queries), 1))], 1)
        self.base = np.einsum("nd,nd->n", queries, queries) + tree.norm ** 2
        self.score = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        # Matrix products differ in their last digits with the shape of the matrix; this is more than that.
        self.doubt = 1e-13 * self.base
        self.walk(tree.root, np.arange(len(queries)))

    def walk(self, node, rows):
        """Take each query to the leaf on its own side first, then to what lies across each split on the way back."""
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            self.look(node, rows)
            return
        vantage, inner, outer, near, far = node
        apart = np.linalg.norm(self.raised[rows] - vantage, axis=1)
        inside = apart <= (inner + outer) / 2
        self.walk(near, rows[inside])
        self.walk(far, rows[~inside])
        limit = self.limit(rows)
        self.visit(far, rows[inside & (outer - apart <= limit)])
        self.visit(near, rows[~inside & (apart - inner <= limit)])

    def visit(self, node, rows):
        """Search a subtree for queries from elsewhere; they stay together, so that a leaf meets them all at once."""
        if not len(rows):
            return
        if isinstance(node, np.ndarray):
            self.look(node, rows)
            return
        vantage, inner, outer, near, far = node
        apart = np.linalg.norm(self.raised[rows] - vantage, axis=1)
        self.visit(near, rows[apart - inner <= self.limit(rows)])
        self.visit(far, rows[outer - apart <= self.limit(rows)])

    def limit(self, rows):
        """Distance beyond which nothing can enter the lists of these queries, times ``reach``."""
        return self.reach * np.sqrt(np.maximum(self.base[rows] - 2 * self.score[rows, -1] + self.doubt[rows], 0)) + 1e-9

    def look(self, leaf, rows):
        """Put the vectors of a leaf that may belong there into the lists of these queries."""
        rough = self.queries[rows] @ self.tree.vectors[leaf].T
        query, other = np.nonzero(rough >= (self.score[rows, -1] - self.doubt[rows])[:, None])
        found, line, new = np.unique(query, return_inverse=True, return_counts=True)
        rows, other, k = rows[found], leaf[other], self.score.shape[1]
        own = _products(self.queries, rows[line], self.tree.vectors, other)
        # Only lists with candidates are sorted again, each together with its own.
        line = np.concatenate([np.repeat(np.arange(len(rows)), k), line])
        score = np.concatenate([self.score[rows].ravel(), own])
        ids = np.concatenate([self.ids[rows].ravel(), self.tree.ids[other]])
        order = np.lexsort((ids, -score, line))
        start = np.cumsum(k + new) - (k + new)
        best = order[start[:, None] + np.arange(k)]
        self.score[rows], self.ids[rows] = score[best], ids[best]


def _products(a: np.ndarray, rows: np.ndarray, b: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of rows of ``a`` with rows of ``b``, summed from first to last, so that equal vectors get equal scores."""
    total = np.zeros(len(rows))
    for low in range(0, len(rows), _PAIRS):
        part = slice(low, low + _PAIRS)
        total[part] += np.cumsum(a[rows[part]] * b[others[part]], axis=1)[:, -1]
    return total


def _answer(tree, ids, vectors, k, reach):
    found = _Search(tree, vectors, k + 1, reach)
    query = np.repeat(ids, k + 1)
    other, score = found.ids.ravel(), found.score.ravel()
    keep = np.isfinite(score) & (other != query)
    yield from batches_of(query_id=query[keep], vec_id=other[keep], score=score[keep])


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
                       reach: float = 1.0, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  A
    row is never its own neighbour.  Vectors that are null, empty, zero or hold a null or non-finite
    number take no part, nor do rows without an id; only vectors of one length are compared.
    Fewer candidates than ``k`` give fewer rows.  Ids are distinct integers.
    """
    def part(df):
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(usable("vector") & F.col("id").isNotNull()).withColumn("length", F.size("vector"))

    index = part(vectors)
    dealt = materialize(deal(index, ["length"], shard_rows))
    shards = dealt.groupBy("length").agg(F.max("shards").alias("shards"))
    found = search_shards(dealt, part(queries).join(shards, "length"), ["length"], _Tree,
                          lambda t, i, v: _answer(t, i, v, k, reach), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_product(df, df.where("vec_id % 20 = 0"))
