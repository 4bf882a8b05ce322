"""Jobs over the feed of scraped article records.

``seq`` = (ticker_pos, source_pos, link_pos) is the order in which the
scraper met a row; every "first wins" rule means lowest ``seq``.  Rows that
share a ``seq`` are copies, so exact repeats collapse on ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.functions.text import (
    NEUTRAL_SCORE, collapse_white_space, fingerprint, placeholder_score, strip_white_space)
from cinewire.operators.matching import names_within
from cinewire.operators.relational import first_rows
from cinewire.sources.scores_table import SEQ, insert_if_absent, new_titles, read_scores
from cinewire.sources.tables import read_table, table_path
from cinewire.workspace import cut_lineage

ARTICLE_COLUMNS = ["ticker", "ticker_pos", "source_pos", "link_pos", "title", "text", "url"]

Scorer = Callable[[Column], Column]


def distinct_rows(feed: DataFrame) -> DataFrame:
    """The feed with exact repeats removed (rows sharing ``seq`` are copies)."""
    return feed.dropDuplicates(SEQ)


def cleaned(feed: DataFrame) -> DataFrame:
    """Titles stripped of edge white space; texts with white-space runs made one space."""
    return feed.withColumns({
        "title": strip_white_space(F.col("title")),
        "text": collapse_white_space(F.col("text")),
    })


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the content fingerprint of (already cleaned) title and text."""
    return df.withColumn("fingerprint", fingerprint(F.col("title"), F.col("text")))


def clean_article_text(feed: DataFrame) -> DataFrame:
    """One cleaned row per distinct feed row."""
    return cleaned(distinct_rows(feed)).select(*SEQ, "title", "text")


def content_fingerprints(feed: DataFrame) -> DataFrame:
    """The fingerprint of every distinct feed row."""
    return with_fingerprint(cleaned(distinct_rows(feed))).select(*SEQ, "fingerprint")


def dedup_by_fingerprint(rows: DataFrame, order: list[str] = SEQ) -> DataFrame:
    """Within each ticker (null tickers form one group) keep the first row per fingerprint.

    Exact copies of a row share its order columns and fingerprint, so they
    collapse in the same aggregate.
    """
    return first_rows(with_fingerprint(rows), ["ticker", "fingerprint"], order, rows.columns)


def clean_articles(feed: DataFrame) -> DataFrame:
    """Cleaned articles, dropping those that repeat an earlier one of the same ticker."""
    rows = cleaned(feed.select(*ARTICLE_COLUMNS))
    return dedup_by_fingerprint(rows).select(*ARTICLE_COLUMNS)


def scored(articles: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Add sentiment_score: 0.5 for empty text, else the scorer's value (default placeholder)."""
    text = F.col("text")
    value = placeholder_score(text) if scorer is None else scorer(text)
    blank = text.isNull() | (text == "")
    return articles.withColumn(
        "sentiment_score", F.when(blank, F.lit(NEUTRAL_SCORE)).otherwise(value).cast("double"))


def score_articles(feed: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """The score of every cleaned, deduplicated article."""
    return scored(clean_articles(feed), scorer).select(*SEQ, "sentiment_score")


def load_candidates(articles: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Cleaned, deduplicated articles that may be stored: non-null ticker and title, scored."""
    keyed = articles.filter(F.col("ticker").isNotNull() & F.col("title").isNotNull())
    return scored(keyed, scorer)


def load_article_feed(spark: SparkSession, feed: DataFrame, table: str, load_time=None,
                      scorer: Scorer | None = None) -> DataFrame:
    """Append every new title of the cleaned feed to the scores table; return the appended rows."""
    candidates = load_candidates(clean_articles(feed), scorer)
    return insert_if_absent(spark, candidates, table, load_time)


def insert_rejects(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct feed row a load would not store, with the reason.

    'duplicate': an earlier row of the same ticker has the same fingerprint;
    'null_key': a null ticker or title; 'title_taken': the title is stored
    already or kept by an earlier row.
    """
    rows = distinct_rows(feed).select(*SEQ)
    kept = cut_lineage(clean_articles(feed))
    candidates = load_candidates(kept)
    appended_seq = new_titles(candidates, stored).select(*SEQ)
    kept_seq = kept.select(*SEQ, "ticker", "title")
    duplicate = rows.join(kept_seq.select(*SEQ), SEQ, "left_anti").select(*SEQ, F.lit("duplicate").alias("reason"))
    null_key = (kept_seq.filter(F.col("ticker").isNull() | F.col("title").isNull())
                .select(*SEQ, F.lit("null_key").alias("reason")))
    taken = (candidates.select(*SEQ).join(appended_seq, SEQ, "left_anti")
             .select(*SEQ, F.lit("title_taken").alias("reason")))
    return duplicate.unionByName(null_key).unionByName(taken)


def shared_title_articles(feed: DataFrame) -> DataFrame:
    """Cleaned titles found under two or more tickers, and the ticker of the first such row."""
    rows = (feed.filter(F.col("ticker").isNotNull() & F.col("title").isNotNull())
            .select("ticker", *SEQ, strip_white_space(F.col("title")).alias("title")))
    grouped = rows.groupBy("title").agg(
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
        F.min(F.struct(*SEQ, "ticker")).alias("_first"))
    return (grouped.filter(F.size("tickers") >= 2)
            .select("title", "tickers", F.col("_first.ticker").alias("first_ticker")))


def ticker_matches(df: DataFrame, text_col: str, tickers: DataFrame) -> DataFrame:
    """Rows of ``df`` paired with each ticker whose name occurs in ``text_col``, ignoring case.

    The output has the columns of ``df`` plus the matching ticker as
    ``matched`` and its ticker_pos as ``matched_pos``.
    """
    names = tickers.select(F.col("ticker").alias("matched"), F.col("ticker_pos").alias("matched_pos"))
    return names_within(df, text_col, names, "matched")


def mention_counts(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """(matched_pos, mentions, filed_elsewhere) of the tickers that titles name; repeated feed rows count once.

    ``feed`` may be a stream.  Repeats are dropped after the matching: a join may leave rows
    unread that cannot match, and what keeps state must read all of its rows.
    """
    hits = ticker_matches(feed.select(*SEQ, "title"), "title", tickers).dropDuplicates([*SEQ, "matched_pos"])
    return hits.groupBy("matched_pos").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(F.col("ticker_pos") != F.col("matched_pos"), 1)).alias("filed_elsewhere"))


def for_every_ticker(tickers: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of ``mention_counts`` for all tickers, 0 for those that are never named."""
    return (tickers.select("ticker", "ticker_pos")
            .join(counts.withColumnRenamed("matched_pos", "ticker_pos"), "ticker_pos", "left")
            .select("ticker", "ticker_pos",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mentions", "filed_elsewhere")]))


def ticker_mentions(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker: distinct feed rows whose title names it, and how many are filed elsewhere."""
    return for_every_ticker(tickers, mention_counts(feed, tickers))


# ---------------------------------------------------------------- jobs over a folder

def feed_load_time(feed: DataFrame) -> Column:
    """Default load time of a feed load: when the last feed file landed."""
    latest = feed.agg(F.max("arrived_at")).first()[0]
    return F.lit(latest).cast("timestamp")


def clean_article_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_article_text(read_table(spark, folder, "article_feed"))


def content_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_fingerprints(read_table(spark, folder, "article_feed"))


def clean_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_articles(read_table(spark, folder, "article_feed"))


def score_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_articles(read_table(spark, folder, "article_feed"))


def insert_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return insert_rejects(read_table(spark, folder, "article_feed"),
                          read_scores(spark, table_path(folder, "sentiment_scores")))


def shared_title_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_title_articles(read_table(spark, folder, "article_feed"))


def ticker_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return ticker_mentions(read_table(spark, folder, "article_feed"),
                           read_table(spark, folder, "tickers"))
