import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from sheetwise.llm.packing import pack_documents


def test_pieces_hold_the_ids_of_the_tokenizer_and_fill_sequences(spark):
    """Made-up texts: long and odd ones, one with the name of a special token, repeated rows and rows without an id."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's  a test.\n\n x", None, "", " ", "<|endoftext|> end", "é字🙂 \t 12345", "word " * 300, "a" * 500, *[f"text {i} " * (i % 40) for i in range(150)]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], None), (None, "lone", None), (None, "lone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    got = pack_documents(docs, path, length=64, keep_ids=True).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        parts = [np.array(ids[a:b], "<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
        expected += [(i, k, a, len(p) // 4, zlib.crc32(p), p) for k, (a, p) in enumerate(zip(cuts, parts))]
    found = [(r.id, r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)

    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert pack_documents(docs.where("false"), path).count() == 0
