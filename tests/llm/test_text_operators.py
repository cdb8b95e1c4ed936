import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from sheetwise.llm.packing import packing_plan
from sheetwise.llm.repeated_passages import remove_repeated_passages
from sheetwise.llm.shingle_join import similar_documents
from sheetwise.llm.size_shards import size_shards
from sheetwise.llm.source_mix import mix_sources, mixed_rows, source_targets, split_quotas
from sheetwise.llm.suffix_tree import score_texts
from sheetwise.llm.toxic_spans import labelled_sample, learn, score_toxicity, train
from sheetwise.llm.warc import derivatives, derive_records

SCHEMA = "doc_id long, text string, source string, row string, id string"


def made_up_rows():
    """Made-up texts: copies, near copies, shared passages, a long text, and null, empty and blank ones."""
    rng = random.Random(5)
    words = ["ab", "cd", "Ef", "gh,", "ij", "kl", "éa", "op", "qr", "st"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(45), text(80).split()
    texts = [text(60) + " " + passage, passage + "\n" + text(30), text(5) + "\t" + passage + " " + text(9), None, "", " \n ", "one", "ONE", "one two three"]
    for k in range(6):
        near = list(base)
        near[10 * k] = "zz"
        texts += [" ".join(near)]
    texts += [" ".join(base)] * 3 + ["\x0b".join(base).upper(), text(4000), "a " * 50]
    rows = [(i, t, [None, "x", "y"][i % 3], "clash", None) for i, t in enumerate(texts)]
    return rows + [(None, "lone null id", None, None, None), rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def test_repeated_passages_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    for size in (9, 35):
        counts = collections.Counter(tuple(w[i:i + size]) for _, w in rows for i in range(len(w) - size + 1))
        expected = collections.Counter()
        for key, w in rows:
            gone = [False] * len(w)
            for i in range(len(w) - size + 1):
                if counts[tuple(w[i:i + size])] > 1:
                    gone[i:i + size] = [True] * size
            expected[key, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()] += 1
        got = remove_repeated_passages(docs, min_words=size).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
        assert collections.Counter(map(tuple, got)) == expected


def test_copies_go_where_one_task_sees_a_window_in_many_surroundings(spark):
    """Each made-up word opens ten texts of one partition, seven of which have a copy in the other partition."""
    parts = ([], [])
    for w in range(800):
        texts = [f"w{w} a{w}-{k} b{w}-{k} c{w}-{k}" for k in range(10)]
        parts[w % 2].extend((f"{w}-{k}", k < 7, t) for k, t in enumerate(texts))
        parts[1 - w % 2].extend((f"{w}-{k}-copy", True, t) for k, t in enumerate(texts[:7]))
    df = spark.sparkContext.parallelize(parts, 2).flatMap(lambda rows: rows).toDF("doc_id string, copied boolean, text string")
    got = remove_repeated_passages(df, min_words=4).select("row.doc_id", "row.copied", "n_removed").collect()
    assert len(got) == 800 * 17
    assert [r for r in got if r.n_removed != (4 if r.copied else 0)] == []


def test_similar_documents_match_brute_force(docs):
    rows = []
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        rows.append((r.doc_id, {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()))
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), x in zip(rows, group) if x == g and k is not None), default=None) for g in group}
    expected = collections.Counter((k, len(s), least[g]) for (k, s), g in zip(rows, group))
    assert collections.Counter(map(tuple, similar_documents(docs).collect())) == expected


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    """Made-up texts of 60 words; near copies differ in the last one."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(2, a), (1, a + "x"), (None, a), (None, b), (None, b), (None, b + "x"), (3, c), (3, c + "x"), (3, c), (None, None), (None, None), (4, " \n")]
    got = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), (r.text or " ")[0]) for r in got) == [("1", "a"), ("3", "c"), ("4", " "), ("None", " "), ("None", " "), ("None", "b")]


def test_size_shards_hold_every_row_once(docs):
    got = size_shards(docs, shards=4, keep=("text", "row")).collect()
    assert sorted(r["size"] for r in got) == sorted(len((r.text or "").encode()) + 1 for r in docs.collect())
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(4)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_targets_refill_and_quotas_stay_exact():
    targets = source_targets({"a": 10, "b": 100, None: 890}, [1, 2, 3])
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(1000)
    assert source_targets({"a": 0, "b": 5}, [1, 2]) == {"a": 0.0, "b": 5.0}
    quotas = np.array([7, 0, 30, 4])
    dealt = split_quotas(quotas, 5, np.random.default_rng(1))
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 1


def test_mix_repeats_rows_within_the_limit(docs):
    mix = mix_sources(docs, [1, 2, 3])
    rows = mix.collect()
    assert len(rows) == docs.count() and max(len(r.shards) for r in rows) <= 3
    assert mixed_rows(mix).columns == docs.columns
    assert mixed_rows(mix).count() == sum(len(r.shards) for r in rows)
    assert sorted((r.row.doc_id or -1, len(r.shards)) for r in mix_sources(docs.repartition(3), [1, 2, 3]).collect()) == sorted((r.row.doc_id or -1, len(r.shards)) for r in rows)


def test_packing_plan_uses_each_piece_once():
    rng = np.random.default_rng(3)
    for counts in (np.bincount(rng.integers(1, 65, 5000), minlength=65), np.bincount([64, 1], minlength=65), np.zeros(65, int)):
        plan, used = packing_plan(counts), np.zeros(65, int)
        for lengths, times in plan:
            assert sum(lengths) <= 64 and times > 0
            np.add.at(used, list(lengths), times)
        assert (used == counts).all()
        total = sum(times for _, times in plan)
        assert total <= 1.02 * (counts * np.arange(65)).sum() / 64 + 1


def test_scores_know_training_words(docs):
    got = {r.row.doc_id: r for r in score_texts(docs, docs.doc_id != 8).collect()}
    assert got[3].n_tokens == got[4].n_tokens == 1 and got[3].score == got[4].score
    assert got[8].n_tokens == 4 and got[8].n_known == 2  # "one" in another case, and the end
    assert all(r.score < 0 and r.base_score < 0 for r in got.values())


def test_scores_do_not_depend_on_how_many_counts_every_task_holds(docs):
    """The rows hold equal ones, whose joined counts must not add up."""
    def scores(**options):
        found = score_texts(docs, docs.doc_id != 8, **options).select("row.doc_id", "row.text", "n_tokens", "n_known", "base_score", "score")
        return sorted(map(tuple, found.collect()), key=str)

    for a, b in zip(scores(), scores(common=3), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])


def test_a_word_seen_twice_is_learnt_in_a_large_corpus(spark):
    """The last row isn't learnt from; one wild guess for its first character is left, none for the others."""
    filler = spark.range(1000).selectExpr("id as doc_id", "repeat('abba cddc ', 3000) as text")
    rare = spark.range(1000, 1003).selectExpr("id as doc_id", "'zyxwvuts' as text")
    got = score_texts(filler.unionByName(rare), F.col("doc_id") < 1002).where("row.doc_id = 1002").first()
    assert got.score > -12


def test_toxic_words_are_found_with_their_places(spark):
    rng = random.Random(2)  # made-up sentences; "grubbish" plays the insult
    plain = [" ".join(rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(30)) + "." for _ in range(200)]
    toxic = np.arange(200) % 2 == 0
    texts = [t.replace(" ", " grubbish ", 1) + " grubbish" if x else t for t, x in zip(plain, toxic)]
    model = train(texts, toxic)
    df = spark.createDataFrame([(1, "é old Grubbish, new", "x"), (2, "old new", "x"), (3, None, "x"), (4, "", "x")], "doc_id int, text string, score string")
    got = {r.row.doc_id: r for r in score_toxicity(df, model).collect()}
    assert got[1].score > 0.5 > max(got[k].score for k in (2, 3, 4))
    assert [(s.start, s.end) for s in got[1].spans] == [(7, 15)]
    assert len(score_toxicity(df, train([], np.zeros(0, bool))).collect()) == 4


def test_derived_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>x</script><p>Hello<b> you</b></p>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\n\r\n" + page
    response = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    about, text = derivatives(response)
    assert text[2] == about[2] == "<urn:uuid:1>" and text[7].endswith("\r\n\r\nA & B\nHello you")
    assert "http-header-x-a: 1" in about[7] and about[6].startswith("sha1:")
    df = spark.createDataFrame([(1, response), (2, None), (3, b""), (4, b"junk")], "record int, response binary")
    assert sorted((r.row.record, r.type) for r in derive_records(df).collect()) == [(1, "conversion"), (1, "metadata")]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert similar_documents(none).count() == 0
    assert size_shards(none).count() == 0
    assert mix_sources(none, [1, 2, 3]).count() == 0
    assert score_texts(none, none.doc_id.isNotNull()).count() == 0


def test_a_model_is_learnt_from_a_bounded_sample(spark):
    """Made-up documents; "grubbish" plays the insult.  The longest text would fill the sample alone, and some rows have no text, id or label."""
    rng = random.Random(3)
    plain = lambda n: " ".join(rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(n))
    rows = [(i, plain(30) + (" grubbish." if i % 2 else ".")) for i in range(400)] + [(400, plain(50_000)), (401, None), (None, "grubbish")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(400, 1), (401, 0), (None, 1), (7, None)], "doc_id long, toxic long")
    sample = labelled_sample(docs, labels, rows=100, words=5000)
    assert sample.groupBy("toxic").agg(F.sum("size").alias("words")).where("words > 2500 or words < 2000").count() == 0
    assert sample.count() > 100 and sample.agg(F.max("size")).first()[0] < 40
    found = score_toxicity(docs, learn(sample)).where("score >= 0.5").select("row.doc_id")
    assert {r.doc_id for r in found.collect()} == {i for i in range(400) if i % 2} | {None}
    assert score_toxicity(docs, learn(labelled_sample(docs, labels.where("false"), 10))).where("score >= 0.5").count() == 0
