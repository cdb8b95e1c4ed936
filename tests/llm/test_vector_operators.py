import numpy as np
import pytest

from sheetwise.llm.components import connected_components
from sheetwise.llm.vantage_search import _LEAF, _Search, _Tree, nearest_by_product
from sheetwise.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of near vectors with copies, and vectors that are null, zero or hold what isn't a number."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 600)] + 0.2 * rng.normal(size=(600, 16))).astype(np.float32)
    points[100:130] = points[100]
    rows = [(i, p.tolist(), int(i % 3) if i % 50 else None, "x") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return spark.createDataFrame(rows + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA)


def test_links_match_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000]
    x = np.array([r.embedding for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-1 if r.label is None else r.label for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    got = {r.id: r for r in near_duplicate_vectors(vectors, shard_rows=100).collect()}
    assert len(got) == vectors.count()
    found, true = sum(got[i].n_links for i in range(600)), linked.sum()
    assert 0.97 * true <= found <= true
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(6))


def test_dense_groups_keep_every_link_and_stay_apart(spark):
    """Groups far larger than a beam, spread over shards, one of them a chain of two clusters with repeated vectors."""
    rng = np.random.default_rng(9)
    a, b = np.eye(16)[:2]
    bridge = np.cos(np.linspace(0, 1, 5))[:, None] * a + np.sin(np.linspace(0, 1, 5))[:, None] * b
    near = lambda centre, n: centre + 0.01 * rng.normal(size=(n, 16))
    x = np.concatenate([near(a, 150), bridge, near(bridge[-1], 120), near(np.eye(16)[5], 90)]).astype(np.float32)
    x[20:30], x[200:204] = x[20], x[200]
    x = x[rng.permutation(len(x))]
    got = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(x)], SCHEMA), shard_rows=120).collect()
    x = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = x @ x.T >= 0.93
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert {r.id: (r.n_links, r.component_id) for r in got} == {i: (linked[i].sum() - 1, reach[i].argmax()) for i in range(len(x))}
    assert len({r.component_id for r in got}) == 2


def test_nearest_match_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 1000]
    x = np.array([r.embedding for r in rows])
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    got = nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=5, shard_rows=150).collect()
    assert len(got) == 30 * 5
    for r in got:
        order = np.lexsort((np.arange(600), -score[r.query_id].round(9)))
        assert r.score == pytest.approx(score[r.query_id][order[r["rank"] - 1]], abs=1e-9)
    assert nearest_by_product(vectors.where("false"), vectors).count() == 0


@pytest.mark.parametrize("shard_rows", [70, 4096])
def test_equal_scores_come_in_the_order_of_their_ids(spark, shard_rows):
    """Most of these vectors are repeated, often across the last place of a list, and in several shards."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 24)).astype(np.float32)[rng.integers(0, 60, 700)]
    df = spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(x)], SCHEMA).repartition(5)
    exact = [[sum(float(a) * float(b) for a, b in zip(p, q)) for q in x] for p in x[::50]]
    expected = {50 * i: [j for j in sorted(range(700), key=lambda j: (-s[j], j)) if j != 50 * i][:20] for i, s in enumerate(exact)}
    got = nearest_by_product(df, df.where("vec_id % 50 = 0"), shard_rows=shard_rows).orderBy("query_id", "rank").collect()
    assert {q: [r.vec_id for r in got if r.query_id == q] for q in expected} == expected


def test_a_leaf_meets_queries_in_few_groups(monkeypatch):
    """Where no side can be ruled out, a leaf is searched once for each split above it and not for each path of the queries."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(32 * _LEAF, 64))
    x[1::7] = x[1]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    looks, look = [], _Search.look
    monkeypatch.setattr(_Search, "look", lambda self, leaf, rows: (looks.append(len(rows)), look(self, leaf, rows)))
    found = _Search(_Tree(np.arange(len(x)), x), x[:500], 10, 1.0)
    assert len(looks) <= 32 * (5 + 1)
    score = (x[:500] @ x.T).round(12)
    expected = np.lexsort((np.broadcast_to(np.arange(len(x)), score.shape), -score), axis=1)[:, :10]
    assert (found.ids == expected).all()


def test_a_tree_needs_no_length_from_outside():
    x = np.random.default_rng(2).normal(size=(300, 8))
    tree = _Tree(np.arange(300), x)
    assert np.linalg.norm(tree.raised, axis=1) == pytest.approx(np.linalg.norm(x, axis=1).max())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(None, 3), (7, 7), (200, 200)]
    got = {r.node: r.least for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}
