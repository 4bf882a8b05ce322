"""Hand-worked feed cases: cleaning, fingerprint dedup, title uniqueness and reloads."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cinewire.functions.text import WHITE_SPACE_CLASS
from cinewire.plans import feed as FD
from cinewire.sources.scores_table import read_scores
from cinewire.sources.tables import ARTICLE_FEED_SCHEMA

T0 = datetime.datetime(2025, 1, 1)


def feed_rows(spark, rows):
    data = [(tk, title, text, f"https://x.example/{i}", tpos, 0, i, T0, T0)
            for i, (tk, tpos, title, text) in enumerate(rows)]
    return spark.createDataFrame(data, ARTICLE_FEED_SCHEMA)


# Made-up articles for the test: invented tickers, titles and texts.
@pytest.fixture()
def golden(spark):
    return feed_rows(spark, [
        ("ALDER", 0, " Bank up\t", "Profit\n\n rose\xa0fast "),
        ("ALDER", 0, "Bank up", "Profit rose fast"),
        ("ALDER", 0, "Bank up", "Other text"),
        ("ALDER", 0, "No Title", " \t"),
        ("Brisk Motors", 1, "Bank up", "Profit rose fast"),
        ("Brisk Motors", 1, "EV launch", "a" * 200 + "X"),
        ("Brisk Motors", 1, "EV launch", "a" * 200 + "Y"),
    ])


def test_clean_and_dedup(golden):
    out = FD.clean_articles(golden).orderBy("ticker_pos", "link_pos").collect()
    assert [(r.ticker, r.link_pos, r.title, r.text) for r in out] == [
        ("ALDER", 0, "Bank up", "Profit rose fast"),
        ("ALDER", 2, "Bank up", "Other text"),
        ("ALDER", 3, "No Title", ""),
        ("Brisk Motors", 4, "Bank up", "Profit rose fast"),
        ("Brisk Motors", 5, "EV launch", "a" * 200 + "X"),
    ]


def test_cleaning_is_idempotent(golden):
    once = FD.clean_articles(golden)
    twice = FD.clean_articles(once.withColumns({"fetched_at": F.lit(T0), "arrived_at": F.lit(T0)}))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_load_then_reload(spark, golden, scratch):
    table = os.path.join(scratch, "scores")
    first = FD.load_article_feed(spark, golden, table, T0).orderBy("id").collect()
    assert [(r.id, r.ticker, r.title, r.sentiment_score) for r in first][:2] == [
        (1, "ALDER", "Bank up", first[0].sentiment_score), (2, "ALDER", "No Title", 0.5)]
    assert [(r.id, r.title) for r in first] == [(1, "Bank up"), (2, "No Title"), (3, "EV launch")]
    assert FD.load_article_feed(spark, golden, table, T0).count() == 0
    assert FD.load_article_feed(spark, golden.limit(0), table, T0).count() == 0
    assert read_scores(spark, table).count() == 3


def test_empty_feed_leaves_missing_table_missing(spark, golden, scratch):
    table = os.path.join(scratch, "scores")
    assert FD.load_article_feed(spark, golden.limit(0), table, T0).count() == 0
    assert not os.path.exists(table)


def test_rejects_reasons(spark, golden):
    stored = read_scores(spark, "/nonexistent/scores")
    out = FD.insert_rejects(golden, stored).orderBy("link_pos").collect()
    assert [(r.link_pos, r.reason) for r in out] == [
        (1, "duplicate"), (2, "title_taken"), (4, "title_taken"), (6, "duplicate")]


def test_white_space_class_matches_python(spark):
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()] + ["a", "​", "﻿", "_"]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c: r.ws for r in df.select("c", F.col("c").rlike("^" + WHITE_SPACE_CLASS + "$").alias("ws")).collect()}
    assert all(got[c] == c.isspace() for c in chars)
