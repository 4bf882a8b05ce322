import pytest

from cinewire.llm.source_mixing import mix_sources, source_targets, with_copies
from tests.llm.rows import documents, no_documents, prose, table


def test_targets_share_out_what_limited_sources_leave(spark):
    sizes = table(spark, [("b", 1000), ("a", 100), ("c", 900), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # 3000 words by 5, 2, 1, 5: a stops at 200 and the null source at 0; b and c share 2800 by 2 to 1.
    assert got[None] == 0 and got["a"] == 200
    assert got["b"] == pytest.approx(5600 / 3) and got["c"] == pytest.approx(2800 / 3)


def test_mixture_meets_targets_and_repeats(spark):
    docs = documents(spark, [prose(i, 20 + i % 70) for i in range(600)])
    rows = with_copies(docs).select("doc_id", "source", "_mix.*").collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, with_copies(docs.repartition(3)).select(
        "doc_id", "source", "_mix.*").collect()))
    assert max(r.copies for r in rows) <= 2
    for source in ("web", "books", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        # The threshold stands beside one document at most, which is taken or left whole.
        largest = max(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= largest / 2 + 100
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_no_rows(spark):
    assert mix_sources(no_documents(spark)).count() == 0
