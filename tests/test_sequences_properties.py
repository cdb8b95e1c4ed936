from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from sheetwise.operators.sequences import leader_changes, ordered_steps, sorted_positions, steps_to_next


def _brute_leads(margins):
    leader, changes, first = None, 0, None
    for step, m in enumerate(margins, start=1):
        if step == 1:
            new = "a" if m > 0 else "b"
        elif m > 0:
            new = "a"
        elif m < 0:
            new = "b"
        else:
            new = leader
        if leader is not None and new != leader:
            changes += 1
            first = first or step
        leader = new if leader is None or new is not None else leader
        if step == 1:
            first_leader = new
    return len(margins), first_leader == "a", changes, first


games_strategy = st.lists(
    st.lists(st.integers(min_value=-2, max_value=2), min_size=1, max_size=12), min_size=1, max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=games_strategy, chunk=st.integers(min_value=1, max_value=5), gap=st.integers(min_value=1, max_value=3))
def test_leader_changes_match_brute_force(spark, games, chunk, gap):
    rows = [(g, 1 + i * gap, m) for g, ms in enumerate(games) for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "g bigint, n bigint, m bigint")
    got = {r.g: (r.steps, r.first_leader_a, r.lead_changes, r.first_change_step)
           for r in leader_changes(df, "g", "n", F.col("m"), chunk_size=chunk).collect()}
    assert got == {g: _brute_leads(ms) for g, ms in enumerate(games)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.sampled_from(["a", "b", "t"]), min_size=1, max_size=15),
       chunk=st.integers(min_value=1, max_value=4), gap=st.integers(min_value=1, max_value=3))
def test_ordered_steps_match_brute_force(spark, events, chunk, gap):
    rows = [(0, 5 + i * gap, e) for i, e in enumerate(events)]
    df = spark.createDataFrame(rows, "g bigint, n bigint, e string")
    got = sorted((r.step, r.e, r.next_e, r.is_last) for r in ordered_steps(df, "g", "n", ["e"], chunk).collect())
    expected = [(i + 1, e, events[i + 1] if i + 1 < len(events) else None, i + 1 == len(events))
                for i, e in enumerate(events)]
    assert got == expected
    to_t = sorted((r.step, r.steps_to_target) for r in steps_to_next(df, "g", "n", F.col("e") == "t", chunk).collect())
    nxt = []
    for i in range(len(events)):
        later = [j for j in range(i + 1, len(events)) if events[j] == "t"]
        nxt.append((i + 1, later[0] - i if later else None))
    assert to_t == nxt


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.integers(min_value=-2**62, max_value=2**62), max_size=40),
       ranges=st.integers(min_value=1, max_value=6))
def test_sorted_positions_match_sorted_order(spark, keys, ranges):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = sorted((r.k, r.step) for r in sorted_positions(df, "k", ranges=ranges).collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.sets(st.tuples(st.sampled_from(["a", "b", None]), st.text("xyz", max_size=4)), max_size=40),
       ranges=st.integers(min_value=1, max_value=6))
def test_sorted_positions_within_groups(spark, rows, ranges):
    df = spark.createDataFrame([*rows], "g string, k string")
    got = {(r.g, r.k): r.n for r in sorted_positions(df, "k", "g", "n", ranges).collect()}
    assert got == {(g, k): 1 + sum(h == g and x < k for h, x in rows) for g, k in rows}


def test_a_large_group_with_sparse_keys_is_numbered_by_many_tasks(spark):
    df = spark.range(4000).select((F.col("id") * 10**12).alias("k"), F.lit("one").alias("g"))
    numbered = sorted_positions(df, "k", "g", ranges=8)
    assert numbered.where("step != k div 1000000000000 + 1").isEmpty() and numbered.count() == 4000
    rows = df.repartitionByRange(8, "g", "k").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert rows < 1500
