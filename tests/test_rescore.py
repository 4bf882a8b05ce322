"""Scoring the stored table again, and replacing a table whole."""

import os

import pytest
from pyspark.sql import functions as F

from cinewire.plans.stored import rescore_stored_articles, rescored
from cinewire.plans.stored_sql import RESCORE_STORED_ARTICLES_SQL
from cinewire.sources import replacement
from cinewire.sources.scores_table import SENTIMENT_SCHEMA, append_rows, read_scores, snapshot_table
from tests.compare import assert_same_rows, duck_connection

KEPT = ["id", "ticker", "title", "source_url", "processed_date"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_duckdb_and_replaces_the_table(spark, data_root, folder_name, scratch):
    folder = f"{data_root}/{folder_name}"
    table = snapshot_table(spark, f"{folder}/sentiment_scores.parquet", scratch)
    before = read_scores(spark, table).select(*KEPT).toPandas()
    result = rescore_stored_articles(spark, spark.read.parquet(f"{folder}/article_feed.parquet"), table).toPandas()
    assert_same_rows(result, duck_connection(folder).execute(RESCORE_STORED_ARTICLES_SQL).fetchdf())
    stored = read_scores(spark, table)
    assert_same_rows(stored.select(*KEPT).toPandas(), before)
    assert_same_rows(stored.select("id", "article_text", "sentiment_score").toPandas(),
                     result[["id", "article_text", "sentiment_score"]])


def test_blank_texts_and_another_scorer(spark, sf01):
    stored = spark.createDataFrame([(1, "A", "t", " \xa0\n", "u", 0.9, None), (2, "A", "v", "text", "u", None, None),
                                    (3, None, None, None, None, 0.1, None)], SENTIMENT_SCHEMA)
    feed = spark.read.parquet(f"{sf01}/article_feed.parquet")
    rows = rescored(stored, feed, lambda text: F.length(text) / 10).orderBy("id").collect()
    assert [(r.article_text, r.sentiment_score, r.previous_score) for r in rows] == [
        (" \xa0\n", 0.5, 0.9), ("text", 0.4, None), (None, 0.5, 0.1)]


def test_failed_replacement_leaves_the_old_table(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "numbers")
    spark.range(5).write.parquet(table)
    failing = spark.read.parquet(table).select(F.assert_true(F.col("id") < 3), "id")
    with pytest.raises(Exception, match="true"):
        replacement.replace_table(spark, failing.select("id", *failing.columns[:1]), table)
    assert spark.read.parquet(table).count() == 5
    rename = replacement.Folders.rename

    def broken(self, path, to):
        if ".new-" in path:
            raise OSError("disk is gone")
        rename(self, path, to)

    monkeypatch.setattr(replacement.Folders, "rename", broken)
    with pytest.raises(OSError, match="gone"):
        replacement.replace_table(spark, spark.range(2), table)
    assert spark.read.parquet(table).count() == 5
    monkeypatch.undo()
    replacement.replace_table(spark, spark.read.parquet(table).filter("id > 0"), table)
    replacement.replace_table(spark, spark.read.parquet(table).filter("id > 1"), table)
    assert spark.read.parquet(table).count() == 3


def test_run_that_died_between_renames(spark, sf01, scratch):
    table = snapshot_table(spark, f"{sf01}/sentiment_scores.parquet", scratch)
    n = read_scores(spark, table).count()
    replacement.Folders(spark, table).rename(table, f"{table}.before-1")
    assert read_scores(spark, table).count() == n and not os.path.exists(table)
    one = read_scores(spark, table).limit(1)
    assert append_rows(spark, one, table).count() == 1
    assert read_scores(spark, table).count() == n + 1 and os.path.exists(table)
