"""The feed and stored-table jobs agree with their SQL statement run in DuckDB."""

import pytest

from cinewire.plans import feed as FD
from cinewire.plans import feed_sql as FS
from cinewire.plans import stored as ST
from cinewire.plans import stored_sql as SS
from cinewire.sources.scores_table import snapshot_table
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (FD.clean_article_text_job, FS.CLEAN_ARTICLE_TEXT_SQL),
    (FD.content_fingerprints_job, FS.CONTENT_FINGERPRINTS_SQL),
    (FD.clean_articles_job, FS.CLEAN_ARTICLES_SQL),
    (FD.score_articles_job, FS.SCORE_ARTICLES_SQL),
    (FD.insert_rejects_job, FS.INSERT_REJECTS_SQL),
    (FD.shared_title_articles_job, FS.SHARED_TITLE_ARTICLES_SQL),
    (FD.ticker_mentions_job, FS.TICKER_MENTIONS_SQL),
    (ST.sentiment_table_check_job, SS.SENTIMENT_TABLE_CHECK_SQL),
    (ST.ticker_sentiment_summary_job, SS.TICKER_SENTIMENT_SUMMARY_SQL),
    (ST.ticker_sentiment_daily_job, SS.TICKER_SENTIMENT_DAILY_SQL),
    (ST.latest_stored_per_ticker_job, SS.LATEST_STORED_PER_TICKER_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    actual = job(spark, folder).toPandas()
    expected = duck_connection(folder).execute(sql).fetchdf()
    assert len(expected) > 0 or job in (ST.sentiment_table_check_job,)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_load_matches_duckdb(spark, data_root, folder_name, scratch):
    folder = f"{data_root}/{folder_name}"
    feed = spark.read.parquet(f"{folder}/article_feed.parquet")
    table = snapshot_table(spark, f"{folder}/sentiment_scores.parquet", scratch)
    actual = FD.load_article_feed(spark, feed, table, FD.feed_load_time(feed)).toPandas()
    expected = duck_connection(folder).execute(FS.LOAD_ARTICLE_FEED_SQL).fetchdf()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
