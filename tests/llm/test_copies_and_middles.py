import hashlib
import random
import re

import pytest

from sheetwise.llm.exact_copies import equal_groups, exact_copies
from sheetwise.llm.fill_in_middle import fill_in_middle, rearranged_documents, restored

SCHEMA = "doc_id long, text string, row string, output string, head long"


def made_up_texts():
    """Made-up texts: long ones that share beginnings, with runs of letters, signs and characters of several bytes; odd ones."""
    rng = random.Random(8)
    piece = lambda n: "".join(rng.choice(["ab", "C", " ", "é", "字", "-", "\n", "🙂", "z" * 40, "7"]) for _ in range(n))
    shared = piece(900)
    texts = [shared + piece(rng.randrange(300)) + rng.choice(["", shared]) for _ in range(120)]
    texts += texts[:30] + [t.upper() for t in texts[:10]] + [shared] * 5
    return texts + [None, "", "", " ", "a", "A", "É", "é", "a" * 20_000, "é" * 9000, "ab" * 9000, "x<S>y", "<", "<S"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", 5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [(None, "a", None, None, None), (None, "lone", None, None, None), rows[3], rows[3]], SCHEMA).repartition(5)


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("task_bytes", [64 << 20, 2000])
def test_exact_copies_match_brute_force(docs, task_bytes):
    """With few bytes allowed for a task, shared beginnings are split several times over."""
    groups = {}
    for r in docs.collect():
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    expected = []
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        expected += [(i, top, len(ids), hashlib.sha256(text).hexdigest()) for i in ids]
    got = exact_copies(docs, task_bytes=task_bytes).collect()
    assert sorted(((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    stay = [r for r in got if r.kept]
    assert len(stay) == len({r.text_sha256 for r in stay}) == len(groups) and all(r.id == r.keep_id for r in stay)


def test_case_can_matter(docs):
    got = exact_copies(docs, lower=False)
    assert got.where("kept").count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def test_equal_groups_look_beyond_long_beginnings():
    same = b"x" * 5000
    assert equal_groups([same, b"", same + b"a", same, b"", same + b"b", b"x"]) == [[0, 3], [1, 4], [2], [5], [6]]
    assert equal_groups([]) == []


def by_hand(doc_id, text, seed=1):
    """The rule, applied to one text unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_the_rule_and_restore_the_text(docs):
    done = fill_in_middle(docs)
    rows = done.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output").collect()
    assert sorted(map(tuple, rows), key=str) == sorted((by_hand(r.doc_id, r.text) for r in docs.collect()), key=str)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    back = done.select("row.doc_id", restored(done.output, done.form).alias("text")).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=str)


def test_digests_are_those_of_output_and_text(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(*row[:5], digest(row[5]), digest(r.text or "")) for r in docs.collect() for row in [by_hand(r.doc_id, r.text)]]
    assert sorted(map(tuple, rearranged_documents(spark, scratch_dir).collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_copies(none).count() == 0 and fill_in_middle(none).count() == 0
