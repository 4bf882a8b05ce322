"""Duplicate groups against a brute-force union-find; near duplicates on built texts."""

import datetime
import hashlib
import random

import duckdb
import pytest

from cinewire.plans import duplicates as D
from cinewire.plans.feed import clean_articles, scored
from cinewire.sources.tables import ARTICLE_FEED_SCHEMA

T0 = datetime.datetime(2025, 1, 1)


def _clean_title(t):
    return t.strip() if t is not None else None


def _clean_text(t):
    return " ".join(t.split()) if t is not None else None


def brute_force_groups(rows):
    rows = sorted({(r[0], r[1], r[2]): r for r in rows}.values())
    rows = [r for r in rows if r[3] is not None and r[4] is not None]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    owner = {}
    for i, (tp, sp, lp, ticker, title, text, url) in enumerate(rows):
        ct, cx = _clean_title(title), _clean_text(text) or ""
        fp = hashlib.sha256((ct + cx[:200]).encode()).hexdigest()
        for key in (("t", ct), ("f", fp), ("u", url)):
            if key in owner:
                a, b = find(owner[key]), find(i)
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = i
    comps = {}
    for i in range(len(rows)):
        comps.setdefault(find(i), []).append(i)
    groups = sorted((min(m), m) for m in comps.values() if len(m) >= 2)
    out = set()
    for gid, (_, members) in enumerate(groups, start=1):
        for i in members:
            out.add((rows[i][0], rows[i][1], rows[i][2], gid, len(members)))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_root, folder_name):
    path = f"{data_root}/{folder_name}/article_feed.parquet"
    rows = duckdb.connect().execute(
        f"SELECT ticker_pos, source_pos, link_pos, ticker, title, text, url FROM '{path}'").fetchall()
    got = {tuple(r) for r in D.article_duplicate_groups(spark.read.parquet(path)).collect()}
    assert got == brute_force_groups(rows)


def test_near_duplicates(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(5000)]
    base = " ".join(rnd.choice(vocab) for _ in range(400))
    other = " ".join(rnd.choice(vocab) for _ in range(400))
    words = base.split()
    near = " ".join(words[:390] + ["changed"] * 3 + words[393:])
    texts = [base, near, base + "  ", other, None, "", "short text"]
    rows = [("ALDER", "t", t, f"u{i}", 0, 0, i, T0, T0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, ARTICLE_FEED_SCHEMA)
    got = {(r.link_pos, r.near_link_pos) for r in D.near_duplicate_articles(df).collect()}
    assert got == {(1, 0)}


def plain_phrases(text, n):
    words = (_clean_text(text) or "").split(" ")
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words != [""] else set()


def test_near_duplicates_equal_all_pairs(spark, sf01):
    """Reprints are near copies of one another; every text is compared with every other."""
    rows = duckdb.connect().execute(
        f"SELECT copy_id, text FROM '{sf01}/republished_articles.parquet' ORDER BY copy_id").fetchall()
    feed = spark.createDataFrame([("ALDER", "t", text, "u", 0, 0, i, T0, T0) for i, text in rows], ARTICLE_FEED_SCHEMA)
    texts = {}
    for i, text in rows:
        texts.setdefault(_clean_text(text), (i, plain_phrases(text, 5)))
    want = set()
    for i, text in rows:
        own, mine = texts[_clean_text(text)]
        near = [other for other, theirs in texts.values()
                if other < own and mine and theirs and len(mine & theirs) >= 0.8 * len(mine | theirs)]
        want |= {(i, min(near))} if near else set()
    assert want
    assert {(r.link_pos, r.near_link_pos) for r in D.near_duplicate_articles(feed).collect()} == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reach_equals_all_pairs(spark, data_root, folder_name):
    feed, republished = (spark.read.parquet(f"{data_root}/{folder_name}/{name}.parquet")
                         for name in ("article_feed", "republished_articles"))
    stories = [(r, plain_phrases(r.text, 3)) for r in scored(clean_articles(feed)).filter("ticker is not null").collect()]
    found = {}
    for copy in republished.collect():
        mine = plain_phrases(copy.text, 3)
        for i, (_, theirs) in enumerate(stories):
            if mine and 2 * len(mine & theirs) >= len(mine):
                found.setdefault(i, []).append(copy)
    want = {}
    for ticker in {story.ticker for story, _ in stories}:
        own = [(i, story.sentiment_score) for i, (story, _) in enumerate(stories) if story.ticker == ticker]
        reach = {i: 1 + len({c.site for c in found.get(i, [])}) for i, _ in own}
        want[ticker] = (len(own), sum(i in found for i, _ in own), len({c.copy_id for i, _ in own for c in found.get(i, [])}),
                        pytest.approx(sum(s for _, s in own) / len(own)),
                        pytest.approx(sum(s * reach[i] for i, s in own) / sum(reach.values())))
    got = {r.ticker: tuple(r)[1:] for r in D.reach_weighted_sentiment(feed, republished).collect()}
    assert got == want and sum(row[2] for row in got.values()) > 10
