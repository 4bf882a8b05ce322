"""Reports over the stored scores table, and scoring all of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinewire.functions.text import NEUTRAL_SCORE, has_edge_white_space, placeholder_score, strip_white_space
from cinewire.operators.relational import first_rows, rank_within
from cinewire.plans.feed import Scorer, cleaned
from cinewire.sources.replacement import replace_table
from cinewire.sources.scores_table import SCORE_COLUMNS, SEQ, read_scores
from cinewire.sources.tables import table_path
from cinewire.workspace import cut_lineage

# Number of most recent rows listed per ticker.
LATEST_K = 5


def sentiment_table_check(scores: DataFrame) -> DataFrame:
    """One row per stored row and rule it breaks: (id, rule)."""
    title_n = scores.groupBy("title").agg(F.count(F.lit(1)).alias("_tn"))
    id_n = scores.groupBy("id").agg(F.count(F.lit(1)).alias("_in"))
    rows = (scores.join(title_n, scores["title"].eqNullSafe(title_n["title"]), "left").drop(title_n["title"])
            .join(id_n, scores["id"].eqNullSafe(id_n["id"]), "left").drop(id_n["id"]))
    score = F.col("sentiment_score")
    rules = [
        ("null_ticker", F.col("ticker").isNull()),
        ("null_title", F.col("title").isNull()),
        ("repeated_title", F.col("title").isNotNull() & (F.col("_tn") > 1)),
        ("repeated_id", F.col("id").isNotNull() & (F.col("_in") > 1)),
        ("score_range", score.isNotNull() & ((score < 0) | (score > 1))),
        ("untrimmed_title", F.coalesce(has_edge_white_space(F.col("title")), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return rows.select("id", F.explode(broken).alias("rule"))


def ticker_sentiment_summary(scores: DataFrame) -> DataFrame:
    """Per ticker: stored rows, scored rows, mean/min/max score and the latest load time."""
    s = F.col("sentiment_score")
    return (scores.filter(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("articles"), F.count(s).alias("scored"),
                 F.avg(s).alias("mean_score"), F.min(s).alias("min_score"), F.max(s).alias("max_score"),
                 F.max("processed_date").alias("last_processed")))


def utc_day(ts_col: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def ticker_sentiment_daily(scores: DataFrame) -> DataFrame:
    """Per ticker and UTC day: stored rows and mean score."""
    return (scores.filter(F.col("ticker").isNotNull())
            .groupBy("ticker", utc_day("processed_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("articles"), F.avg("sentiment_score").alias("mean_score")))


def latest_stored_per_ticker(scores: DataFrame, k: int = LATEST_K) -> DataFrame:
    """The k most recently stored rows of every ticker (ties by id descending)."""
    ranked = rank_within(scores.filter(F.col("ticker").isNotNull()), ["ticker"],
                         [F.desc("processed_date"), F.desc("id")], k)
    return ranked.select("ticker", F.col("rank").cast("int"), "id", "title", "processed_date")


def rescored(scores: DataFrame, feed: DataFrame, scorer: Scorer = placeholder_score) -> DataFrame:
    """``scores`` with missing texts filled from ``feed`` and new scores; the old ones become ``previous_score``.

    A missing text comes from the first feed row with the same URL and cleaned title
    that has any text.  Rows without text, or with white space alone, score ``NEUTRAL_SCORE``.
    """
    missing = scores.filter("article_text IS NULL").select(F.col("source_url").alias("url"), "title")
    texts = cleaned(feed).filter("text <> ''").join(missing, ["url", "title"], "left_semi")
    texts = first_rows(texts, ["url", "title"], SEQ, ["text"]).select(F.col("url").alias("source_url"), "title", "text")
    text = F.col("article_text")
    blank = text.isNull() | (strip_white_space(text) == "")
    return (scores.join(texts, ["source_url", "title"], "left")
            .withColumn("article_text", F.coalesce("article_text", "text"))
            .withColumn("previous_score", F.col("sentiment_score"))
            .withColumn("sentiment_score", F.when(blank, NEUTRAL_SCORE).otherwise(scorer(text)).cast("double"))
            .select(*SCORE_COLUMNS, "previous_score"))


def rescore_stored_articles(spark: SparkSession, feed: DataFrame, table: str,
                            scorer: Scorer = placeholder_score) -> DataFrame:
    """Fill and score every row of the scores ``table`` again; return (id, article_text, both scores).

    The whole table is replaced at once; a run that fails before leaves it as it was.
    """
    rows = cut_lineage(rescored(read_scores(spark, table), feed, scorer))
    replace_table(spark, rows.select(*SCORE_COLUMNS), table)
    return rows.select("id", "article_text", "sentiment_score", "previous_score")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_scores(spark, table_path(folder, "sentiment_scores"))


def sentiment_table_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_table_check(_scores(spark, folder))


def ticker_sentiment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_sentiment_summary(_scores(spark, folder))


def ticker_sentiment_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_sentiment_daily(_scores(spark, folder))


def latest_stored_per_ticker_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_stored_per_ticker(_scores(spark, folder))
