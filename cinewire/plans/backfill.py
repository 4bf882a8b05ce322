"""Making up for missed news runs over a crawl that is already there.

A run sees the pages fetched before it.  So a page counts from the first run after its
fetch until the first run after the next usable fetch of its URL, and a link and the
article it leads to meet where their times overlap.  All runs are worked out in one plan:
listings and articles are parsed once each, not once for each run.

A run can only store something for a ticker when the articles found for it have changed
since the run before, so other runs are left out early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinewire.operators.relational import first_rows, rank_within
from cinewire.plans.crawl import (
    MAX_ARTICLES, article_candidates, article_columns, listing_urls, search_urls)
from cinewire.plans.feed import Scorer, cleaned, load_candidates, with_fingerprint
from cinewire.sources.pages import usable_fetches
from cinewire.sources.scores_table import SEQ, append_rows, read_scores, rows_to_append
from cinewire.workspace import cut_lineage

# Runs take place from Monday to Friday at this hour, UTC.
RUN_HOUR = 19
SATURDAY, SUNDAY = 7, 1


def first_run_day(time: Column) -> Column:
    """The day of the first run at or after ``time``."""
    day = F.to_date(time + F.make_dt_interval(hours=F.lit(24 - RUN_HOUR)) - F.expr("INTERVAL '0.000001' SECOND"))
    return F.date_add(day, F.when(F.dayofweek(day) == SATURDAY, 2).when(F.dayofweek(day) == SUNDAY, 1).otherwise(0))


def page_versions(web_pages: DataFrame, urls: DataFrame, end: Column) -> DataFrame:
    """(url, html, since, until) of the requested ``urls``: each page as runs saw it from one day to before another."""
    wanted = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    seen = (usable_fetches(web_pages).join(wanted, "url", "left_semi")
            .groupBy("url", first_run_day(F.col("fetched_at")).alias("since"))
            .agg(F.max_by("html", "fetched_at").alias("html")))
    following = F.lead("since").over(Window.partitionBy("url").orderBy("since"))
    return seen.select("url", "html", "since", F.coalesce(following, end).alias("until"))


def articles_over_time(tickers: DataFrame, sources: DataFrame, web_pages: DataFrame, end: Column) -> DataFrame:
    """Every article that a run could find for a ticker, with the days from ``since`` to before ``until`` it is found on."""
    urls = search_urls(tickers, sources)
    listings = page_versions(web_pages, listing_urls(urls, sources), end)
    listed = article_candidates(tickers, sources, urls, listings, carry=["since", "until"])
    listed = cut_lineage(listed.withColumnsRenamed({"since": "_since", "until": "_until"}))
    wanted = listed.select("url", "container_class").distinct()
    articles = article_columns(wanted.join(page_versions(web_pages, wanted, end), "url")).filter("has_container")
    return (listed.join(articles, ["url", "container_class"])
            .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
            .filter("since < until").drop("_since", "_until", "has_container", "container_class"))


def found_by_runs(articles: DataFrame, max_articles: int = MAX_ARTICLES) -> DataFrame:
    """(run, since, ticker, title, ``SEQ``) of the distinct articles that each run finds for tickers with any change."""
    days = F.explode(F.sequence("since", F.date_sub("until", 1)))
    rows = with_fingerprint(cleaned(articles)).select("ticker", *SEQ, "title", "fingerprint", "_cards", "since", days.alias("run"))
    changes = articles.select("ticker_pos", F.explode(F.array("since", "until")).alias("run")).distinct()
    rows = rows.filter(~F.dayofweek("run").isin(SATURDAY, SUNDAY)).join(changes, ["ticker_pos", "run"], "left_semi")
    cards = rank_within(rows.filter("_cards"), ["run", "ticker_pos", "source_pos"], [F.asc("link_pos")], max_articles)
    found = rows.filter("NOT _cards").unionByName(cards.drop("rank"))
    return first_rows(found, ["run", "ticker", "fingerprint"], SEQ, ["title", "since"])


def backfill_news_runs(spark: SparkSession, tickers: DataFrame, sources: DataFrame, web_pages: DataFrame,
                       table: str, scorer: Scorer | None = None) -> DataFrame:
    """Append to ``table`` what the runs over the whole crawl would have stored; return the appended rows.

    Each run does what ``ingest_news`` does with the pages fetched by then, from the first
    run after the crawl's earliest fetch to the first after its latest.  ``processed_date``
    is the time of the run, and ids follow the runs' order.  A second call appends nothing.
    """
    last_fetch = web_pages.agg(F.max("fetched_at")).first()[0]
    end = F.date_add(first_run_day(F.lit(last_fetch).cast("timestamp")), 1)
    articles = cut_lineage(articles_over_time(tickers, sources, web_pages, end))
    found = found_by_runs(articles).filter("ticker IS NOT NULL AND title IS NOT NULL")
    first = first_rows(found, ["title"], ["run", *SEQ], ["since"])
    texts = cleaned(articles).select("ticker", *SEQ, "since", "text", "url")
    candidates = load_candidates(first.join(texts, [*SEQ, "since"]), scorer)
    time = F.col("run").cast("timestamp") + F.make_dt_interval(hours=F.lit(RUN_HOUR))
    rows = rows_to_append(candidates, read_scores(spark, table), time, ["run", *SEQ])
    return append_rows(spark, rows, table)
