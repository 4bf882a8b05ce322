"""Streams: final results equal the batch jobs, whatever the batching, across restarts and replays."""

import datetime
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cinewire.plans import exports as E
from cinewire.plans import ratings as R
from cinewire.sources.scores_table import read_scores, snapshot_table
from cinewire.sources.tables import ARTICLE_FEED_SCHEMA, RATINGS_SCHEMA
from cinewire.streaming import exports as SE
from cinewire.streaming import feed as SF
from cinewire.streaming import ratings as SR
from cinewire.streaming import streams_sql as SS
from cinewire.streaming.runner import file_stream
from tests.compare import assert_same_rows, duck_connection


def land_in_files(spark, df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(*order_col)))
    pdf = ranked.toPandas()
    base = datetime.datetime(2025, 1, 1).timestamp()
    paths = []
    for b in range(1, parts + 1):
        chunk = pdf[pdf["_bucket"] == b].drop(columns="_bucket")
        path = os.path.join(folder, f"part-{b:04d}.parquet")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path + ".dir")
        src = glob.glob(os.path.join(path + ".dir", "*.parquet"))[0]
        os.rename(src, path)
        os.utime(path, (base + b, base + b))
        paths.append(path)
    return paths


def test_title_stats_and_top_rated(spark, sf01):
    out = spark.sparkContext.getCheckpointDir() + "/t-stats"
    stream = file_stream(spark, sf01, RATINGS_SCHEMA, "ratings.parquet")
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    SR.stream_title_stats(spark, stream, movies, out)
    con = duck_connection(sf01)
    assert_same_rows(spark.read.parquet(out + "/title_stats").toPandas(),
                     con.execute(SS.STREAM_TITLE_STATS_SQL).fetchdf())
    assert_same_rows(SR.stream_top_rated_job(spark, sf01).toPandas(),
                     con.execute(SS.STREAM_TOP_RATED_SQL).fetchdf())


def test_title_stats_batching_and_restart(spark, sf01, scratch):
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet")
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    land = os.path.join(scratch, "land")
    paths = land_in_files(spark, ratings, land, ["unix_timestamp", "user_id", "movie_id"], 4)
    hidden = [p + ".later" for p in paths[2:]]
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    out = os.path.join(scratch, "out")
    SR.stream_title_stats(spark, file_stream(spark, land, RATINGS_SCHEMA, "*.parquet", 1), movies, out)
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    SR.stream_title_stats(spark, file_stream(spark, land, RATINGS_SCHEMA, "*.parquet", 1), movies, out)
    expected = R.title_rating_stats(ratings, movies).toPandas()
    assert_same_rows(spark.read.parquet(out + "/title_stats").toPandas(), expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck_connection(folder)
    assert_same_rows(SF.stream_article_yield_job(spark, folder).toPandas(),
                     con.execute(SS.STREAM_ARTICLE_YIELD_SQL).fetchdf())
    assert_same_rows(SF.stream_clean_dedup_job(spark, folder).toPandas(),
                     con.execute(SS.STREAM_CLEAN_DEDUP_SQL).fetchdf())
    assert_same_rows(SR.stream_title_stats_job(spark, folder).toPandas(),
                     con.execute(SS.STREAM_TITLE_STATS_SQL).fetchdf())
    assert_same_rows(SR.stream_top_rated_job(spark, folder).toPandas(),
                     con.execute(SS.STREAM_TOP_RATED_SQL).fetchdf())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_stream_matches_sql(spark, data_root, folder_name, scratch):
    folder = f"{data_root}/{folder_name}"
    table = snapshot_table(spark, f"{folder}/sentiment_scores.parquet", scratch)
    before = read_scores(spark, table).agg(F.max("id")).first()[0] or 0
    SF.ingest_feed_stream(spark, SF.feed_file_stream(spark, folder), table, os.path.join(scratch, "run"))
    got = read_scores(spark, table).filter(F.col("id") > before).toPandas()
    assert_same_rows(got, duck_connection(folder).execute(SS.INGEST_FEED_STREAM_SQL).fetchdf())


def test_ingest_stream_batching_restart_and_replay(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/article_feed.parquet")
    land = os.path.join(scratch, "land")
    paths = land_in_files(spark, feed, land, ["arrived_at", "ticker_pos", "source_pos", "link_pos"], 5)
    out = os.path.join(scratch, "out")
    table = snapshot_table(spark, f"{sf01}/sentiment_scores.parquet", out)
    before = read_scores(spark, table).agg(F.max("id")).first()[0]
    later = paths[3:]
    for p in later:
        os.rename(p, p + ".later")
    SF.ingest_feed_stream(spark, file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), table, out)
    for p in later:
        os.rename(p + ".later", p)
    SF.ingest_feed_stream(spark, file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), table, out)
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(
        os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    SF.ingest_feed_stream(spark, file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), table, out)
    got = read_scores(spark, table).filter(F.col("id") > before)
    assert got.groupBy("title").count().filter("count > 1").count() == 0
    expected = duck_connection(sf01).execute(SS.INGEST_FEED_STREAM_SQL).fetchdf()
    cols = ["ticker", "title", "article_text", "source_url", "sentiment_score"]
    assert_same_rows(got.toPandas()[cols], expected[cols])
    ids = [r.id for r in got.orderBy("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > before


def test_clean_dedup_independent_of_batching(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/article_feed.parquet")
    land = os.path.join(scratch, "land")
    land_in_files(spark, feed, land, ["arrived_at", "ticker_pos", "source_pos", "link_pos"], 4)
    out = os.path.join(scratch, "out")
    SF.stream_clean_dedup(file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), out)
    assert_same_rows(SF.read_kept(spark, out).toPandas(),
                     duck_connection(sf01).execute(SS.STREAM_CLEAN_DEDUP_SQL).fetchdf())


def undo_last_commit(out):
    """Make the stream believe that its last batch was never finished."""
    last = max(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_rating_exports_stream_equals_batch(spark, sf01, scratch):
    files = spark.read.parquet(f"{sf01}/dataset_files.parquet")
    got = SE.stream_rating_exports_job(spark, sf01).toPandas()
    want = E.load_rating_exports(spark, files, os.path.join(scratch, "batch")).toPandas()
    assert_same_rows(got, want)


def test_streams_start_with_an_empty_file(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/article_feed.parquet")
    land = os.path.join(scratch, "land")
    empty = feed.limit(0)
    paths = land_in_files(spark, feed, land, ["arrived_at", "ticker_pos", "source_pos", "link_pos"], 2)
    first = os.path.join(land, "part-0000.parquet")
    empty.coalesce(1).write.parquet(first + ".dir")
    os.rename(glob.glob(os.path.join(first + ".dir", "*.parquet"))[0], first)
    base = datetime.datetime(2025, 1, 1).timestamp()
    os.utime(first, (base, base))
    out = os.path.join(scratch, "out")
    table = snapshot_table(spark, f"{sf01}/sentiment_scores.parquet", out)
    before = read_scores(spark, table).agg(F.max("id")).first()[0]
    SF.ingest_feed_stream(spark, file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), table, out)
    got = read_scores(spark, table).filter(F.col("id") > before)
    expected = duck_connection(sf01).execute(SS.INGEST_FEED_STREAM_SQL).fetchdf()
    cols = ["ticker", "title", "article_text", "source_url", "sentiment_score"]
    assert_same_rows(got.toPandas()[cols], expected[cols])
    out2 = os.path.join(scratch, "out2")
    SF.stream_clean_dedup(file_stream(spark, land, ARTICLE_FEED_SCHEMA, "*.parquet", 1), out2)
    assert_same_rows(SF.read_kept(spark, out2).toPandas(),
                     duck_connection(sf01).execute(SS.STREAM_CLEAN_DEDUP_SQL).fetchdf())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ticker_mentions_stream_matches_sql(spark, data_root, folder_name):
    from cinewire.plans.feed_sql import TICKER_MENTIONS_SQL
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(SF.stream_ticker_mentions_job(spark, folder).toPandas(),
                     duck_connection(folder).execute(TICKER_MENTIONS_SQL).fetchdf())


@pytest.mark.parametrize("job", [SR.stream_title_stats_job, SF.stream_article_yield_job, SF.stream_clean_dedup_job])
def test_tables_of_several_files_are_read_whole(spark, data_root, scratch, job):
    small = os.path.join(data_root, "sf0.001")
    for name in ("ratings", "movies", "article_feed"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    whole, parts = job(spark, small), job(spark, scratch)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0
