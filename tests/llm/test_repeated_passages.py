import re
from collections import Counter

import pytest

from cinewire.llm import repeated_passages
from cinewire.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, no_documents


def check(docs, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()]
    counts = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for row, w in zip(docs.collect(), words):
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((row.doc_id, len(w), len(gone), " ".join(v for i, v in enumerate(w) if i not in gone)))
    got = [tuple(r) for r in remove_repeated_passages(docs, width=width).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(e[2] for e in expected) > 200


@pytest.mark.parametrize("width", [1 << 20, 8])
def test_equals_brute_force_even_with_a_full_sketch(spark, width):
    check(documents(spark), width)


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    text = b" ".join(b"%d" % (i % 700) for i in range(3000))
    whole = {at + i: h for at, runs in repeated_passages.pieces(text, 35) for i, h in enumerate(runs.hashes(35, 0))}
    monkeypatch.setattr(repeated_passages, "PIECE_WORDS", 400)
    parts = {at + i: h for at, runs in repeated_passages.pieces(text, 35) for i, h in enumerate(runs.hashes(35, 0))}
    assert whole == parts and len(whole) == 3000 - 34
    assert whole[0] == whole[700] != whole[1]


def test_no_rows(spark):
    assert remove_repeated_passages(no_documents(spark), width=1 << 20).count() == 0
