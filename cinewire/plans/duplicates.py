"""Copies among scraped articles: exact groups through shared keys, and near-duplicate texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.functions.text import collapse_white_space
from cinewire.operators.components import connected_components
from cinewire.operators.overlap import held_sets, phrases
from cinewire.operators.relational import first_rows, number_rows
from cinewire.plans.feed import Scorer, clean_articles, cleaned, distinct_rows, scored, with_fingerprint
from cinewire.sources.scores_table import SEQ
from cinewire.sources.tables import read_table
from cinewire.workspace import cut_lineage

# Words of the phrases that texts are compared by.
PHRASE_WORDS = 5
# Share of two texts' phrases that both have, from which on they are near duplicates.
NEAR_DUPLICATE_SIMILARITY = 0.8
# The same for copies on other sites: words of a phrase, and the share of a copy's phrases that the story has.
COPY_PHRASE_WORDS = 3
COPIED_SHARE = 0.5


def article_duplicate_groups(feed: DataFrame) -> DataFrame:
    """Groups of two or more articles linked by a shared cleaned title, fingerprint or URL.

    Groups are numbered 1, 2, ... by their lowest member ``seq``.
    """
    rows = with_fingerprint(cleaned(distinct_rows(feed).filter(
        F.col("ticker").isNotNull() & F.col("title").isNotNull())))
    numbered = number_rows(rows.select(*SEQ, "title", "fingerprint", "url"), SEQ, start=0, name="node")
    keys = numbered.select("node", *SEQ, F.explode(F.array(
        F.concat(F.lit("t:"), F.col("title")), F.concat(F.lit("f:"), F.col("fingerprint")),
        F.concat(F.lit("u:"), F.col("url")))).alias("key"))
    comps = connected_components(keys.select("node", "key"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).filter(
        F.col("group_size") >= 2)
    ids = number_rows(sizes, ["component"], start=1, name="group_id")
    members = numbered.select("node", *SEQ).join(comps, "node").join(ids, "component")
    return members.select(*SEQ, "group_id", "group_size")


def near_duplicate_articles(feed: DataFrame, threshold: float = NEAR_DUPLICATE_SIMILARITY) -> DataFrame:
    """Each article whose cleaned text nearly (not exactly) matches an earlier article's text.

    Two texts match when at least ``threshold`` of the phrases that either has are in both
    (Jaccard similarity); a text shorter than a phrase matches none.  Texts that occur
    repeatedly are compared once.  Every article is paired with the first article
    (lowest ``seq``) of the earliest text that its own nearly matches: the article's seq,
    that of the matched one (``near_*``) and the similarity.
    """
    rows = cut_lineage(cleaned(distinct_rows(feed)).filter("text <> ''").select(
        *SEQ, "text", F.sha2(F.col("text"), 256).alias("text_id")))
    # Texts are numbered in the order of their first articles, so that a phrase is kept with one number.
    texts = number_rows(first_rows(rows.select(*SEQ, "text_id"), ["text_id"], SEQ, []), SEQ, name="number")
    numbers = cut_lineage(texts.select("number", "text_id", *SEQ))
    items = cut_lineage(rows.join(numbers, [*SEQ, "text_id"]).select("number", phrases(F.col("text"), PHRASE_WORDS).alias("items")))
    # A set that has this share of both together has at least that share of either.
    pairs = held_sets(items.toDF("part", "part_items"), items.toDF("whole", "whole_items"), threshold, least_holders=2)
    similarity = F.col("shared") / (F.col("part_size") + F.col("whole_size") - F.col("shared"))
    best = (pairs.filter("whole < part").withColumn("similarity", similarity).filter(F.col("similarity") >= threshold)
            .groupBy("part").agg(F.min(F.struct("whole", "similarity")).alias("best"))
            .select(F.col("part").alias("number"), "best.*"))
    near = numbers.select(F.col("number").alias("whole"), *[F.col(c).alias(f"near_{c}") for c in SEQ])
    matched = best.join(numbers.select("number", "text_id"), "number").join(near, "whole")
    return rows.select(*SEQ, "text_id").join(matched, "text_id").select(*SEQ, *[f"near_{c}" for c in SEQ], "similarity")


def copied_stories(stories: DataFrame, republished: DataFrame, share: float = COPIED_SHARE) -> DataFrame:
    """(``SEQ``, copy_id, site): which rows of other sites copy which cleaned stories.

    A row copies every story whose text has at least ``share`` of its distinct phrases.
    """
    copies = republished.select(F.struct("copy_id", "site").alias("part"), phrases(
        collapse_white_space(F.col("text")), COPY_PHRASE_WORDS).alias("part_items"))
    texts = stories.select(F.struct(*SEQ).alias("whole"), phrases(F.col("text"), COPY_PHRASE_WORDS).alias("whole_items"))
    return held_sets(cut_lineage(copies), cut_lineage(texts), share).select("whole.*", "part.*")


def reach_weighted_sentiment(feed: DataFrame, republished: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Per ticker: its stories, how many were copied and how often, and their mean score, plain and by reach.

    A story's reach is one plus the number of other sites that carry a copy of it.
    """
    stories = cut_lineage(scored(clean_articles(feed).filter("ticker IS NOT NULL"), scorer))
    copied = cut_lineage(copied_stories(stories, republished).join(stories.select(*SEQ, "ticker"), SEQ))
    sites = copied.groupBy(*SEQ).agg(F.count_distinct("site").alias("sites"))
    copies = copied.groupBy("ticker").agg(F.count_distinct("copy_id").alias("copies"))
    reach = F.coalesce("sites", F.lit(0)) + 1
    return (stories.join(sites, SEQ, "left").groupBy("ticker").agg(
        F.count("*").alias("stories"), F.count("sites").alias("copied_stories"),
        F.avg("sentiment_score").alias("mean_score"),
        (F.sum(F.col("sentiment_score") * reach) / F.sum(reach)).alias("reach_score"))
        .join(copies, "ticker", "left")
        .select("ticker", "stories", "copied_stories", F.coalesce("copies", F.lit(0)).alias("copies"), "mean_score",
                "reach_score"))


def article_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return article_duplicate_groups(read_table(spark, folder, "article_feed"))


def near_duplicate_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_articles(read_table(spark, folder, "article_feed"))


def reach_weighted_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reach_weighted_sentiment(read_table(spark, folder, "article_feed"),
                                    read_table(spark, folder, "republished_articles"))
