import random
import re
import time

import pytest

from cinewire.llm.contamination import BenchmarkWindows, drop_contaminated, with_contamination
from tests.llm.rows import documents, no_documents, prose, table


def marked(docs, benchmark, **options):
    return {r.doc_id: (r.text, r.contamination) for r in with_contamination(docs, benchmark, **options).collect()}


def test_windows_are_found_and_mapped_to_the_text(spark):
    item, short = prose(20, 25), "Only; four words here"
    words = item.split()
    more = [f"Before it. {', '.join(words[5:17]).upper()}! after", f"x {' '.join(words[:9])} y", "ONLY four\nwords - here",
            "lonely four words here", item]
    docs = documents(spark, more)
    benchmark = table(spark, [(7, item), (8, short), (9, None), (10, "?!"), (7, item), (12, item)],
                                      "item_id long, text string")
    for block_bytes in (1 << 19, 40):
        found = marked(docs, benchmark, block_bytes=block_bytes)
        text, hit = found[12]
        assert (hit.n_hit, hit["items"]) == (12, ["12", "7"])
        assert text[hit.spans[0].start:hit.spans[0].end] == ", ".join(words[5:17]).upper()
        assert found[13][1].n_hit == found[15][1].n_hit == 0
        assert (found[14][1].n_hit, found[14][1]["items"]) == (4, ["8"])
        assert found[16][1].n_hit == 25
        assert found[0][1].n_words == 0 and found[11][1].n_words == 1
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3


def test_empty_tables(spark):
    docs, benchmark = documents(spark), table(spark, [], "item_id long, text string")
    assert all(c.n_hit == 0 for _, c in marked(docs, benchmark).values())
    assert with_contamination(no_documents(spark), benchmark).count() == 0


def search_everywhere(text, items, width):
    """Hit word places and items found by comparing every window with every place of the text."""
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))

    text, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(width, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(text) - size + 1):
                if text[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return hit, found


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 10])
def test_search_equals_brute_force(width):
    draw = random.Random(width)
    for _ in range(60):
        # Three different words, so that windows overlap, repeat and nearly match.
        items = [(str(i), " ".join(draw.choices("aBé", k=draw.randrange(16)))) for i in range(6)]
        text = ", ".join(draw.choices("Abéx", weights=[9, 9, 9, 1], k=draw.randrange(90)))
        n_words, runs, found = BenchmarkWindows(tuple((n, t.encode()) for n, t in items), width).find(text.encode())
        hit, expected = search_everywhere(text, items, width)
        assert ({w for first, end in runs for w in range(first, end)}, found) == (hit, expected)
        assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))


def test_large_benchmark_fits_one_automaton():
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = tuple((str(i), " ".join(draw.choices(vocabulary, k=100)).encode()) for i in range(10_000))
    started = time.monotonic()
    windows = BenchmarkWindows(items, 10)
    text = b" ".join(text for _, text in items[:500])
    assert windows.find(text)[1:] == ([(0, 50_000)], {str(i) for i in range(500)})
    assert time.monotonic() - started < 30
    # At most one node for each word, not one for each word of each window.
    assert windows.automaton.get_stats()["nodes_count"] < 1_000_000
