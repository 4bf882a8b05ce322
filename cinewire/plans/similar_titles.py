"""Likely similar titles, found without comparing every pair of titles.

1. A title is described by its raters and whether each rated it above the
   title's mean.  ``ROUNDS`` minimum hashes of that set are one aggregate over
   the ratings; two titles agree in a hash with a probability equal to the
   share of raters and opinions they have in common.
2. In every round, titles with the same minimum hash stand together, ordered
   by the hashes that follow, and each title meets its nearest neighbours in
   that order.  The number of candidates grows with the titles, not with
   their pairs, however many titles one user has rated.
3. The candidates that met most often are scored: up to ``SAMPLE_RATERS``
   raters of the title with fewer raters, chosen by hash, are looked up among
   the raters of the other, and the two ratings are correlated.  For titles
   with no more raters than that the correlation is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinewire.operators.relational import rank_within
from cinewire.operators.similarity import pearson, user_title_cells
from cinewire.plans.ratings import SIMILAR_K
from cinewire.sources.tables import read_table
from cinewire.workspace import cut_lineage

# Minimum hashes of each title.
ROUNDS = 32
# Further hashes that order the titles with the same minimum hash.
ORDER_HASHES = 3
# Titles met on each side in that order.
NEIGHBOURS = 8
# Candidates scored for each title.
CANDIDATES = 32
# Raters whose two ratings are compared.
SAMPLE_RATERS = 256
# Pseudo raters without likeness, so that a few shared raters do not make a high score.
SCORE_SHRINK = 5.0


def title_hashes(cells: DataFrame) -> DataFrame:
    """(entry = struct of raters and title, hashes) for every title of a user-by-title table."""
    means = cells.groupBy("title").agg(F.avg("rating").alias("_mean"), F.count(F.lit(1)).alias("raters"))
    judged = cells.join(means, "title").select("title", "raters", "user_id", (F.col("rating") > F.col("_mean")).alias("_liked"))
    hashed = judged.groupBy("title", "raters").agg(*[
        F.min(F.xxhash64(F.lit(i), "user_id", "_liked")).alias(f"_h{i}") for i in range(ROUNDS)])
    return hashed.select(F.struct("raters", "title").alias("entry"),
                         F.array(*[f"_h{i}" for i in range(ROUNDS)]).alias("hashes"))


def candidate_pairs(hashes: DataFrame) -> DataFrame:
    """(small, large) entries of titles that are likely alike, each pair once, fewer raters first."""
    keys = F.array(*[F.struct(*[F.col("hashes")[(i + j) % ROUNDS].alias(f"h{j}") for j in range(ORDER_HASHES + 1)])
                     for i in range(ROUNDS)])
    placed = hashes.select("entry", F.posexplode(keys).alias("round", "key"))
    order = Window.partitionBy("round", "key.h0").orderBy(*[f"key.h{j}" for j in range(1, ORDER_HASHES + 1)], "entry")
    near = placed.select("entry", F.array(*[F.lead("entry", d).over(order) for d in range(1, NEIGHBOURS + 1)]).alias("next"))
    met = (near.select("entry", F.explode("next").alias("other")).filter("other is not null")
           .groupBy(F.least("entry", "other").alias("small"), F.greatest("entry", "other").alias("large"))
           .agg(F.count(F.lit(1)).alias("times")))
    sides = met.select("small", "large", "times", F.explode(F.array("small", "large")).alias("of"))
    best = rank_within(sides, ["of"], [F.desc("times"), F.asc("small"), F.asc("large")], CANDIDATES)
    return best.select("small", "large").distinct()


def approx_similar_movies(ratings: DataFrame, movies: DataFrame, k: int = SIMILAR_K) -> DataFrame:
    """For every title, up to ``k`` likely similar titles: (title, rank, similar_title, estimated_score).

    The score is the correlation of the ratings of shared raters, shrunk
    towards 0 where they are few.  Titles of any number of raters take part; a
    title is left out only if it has no defined correlation with a candidate,
    as when all its ratings are equal.
    """
    cells = cut_lineage(user_title_cells(ratings, movies).select("title", "user_id", "rating"))
    pairs = candidate_pairs(title_hashes(cells)).select(
        F.col("small.title").alias("title_a"), F.col("large.title").alias("title_b"))
    sample = rank_within(cells, ["title"], [F.xxhash64("user_id"), F.col("user_id")], SAMPLE_RATERS).select(
        F.col("title").alias("title_a"), "user_id", F.col("rating").alias("x"))
    others = cells.select(F.col("title").alias("title_b"), "user_id", F.col("rating").alias("y"))
    scored = pearson(pairs.join(sample, "title_a").join(others, ["title_b", "user_id"]), ["title_a", "title_b"])
    shrunk = F.round(F.col("score") * F.col("co_occurrence") / (F.col("co_occurrence") + SCORE_SHRINK), 6)
    both = scored.filter("score is not null").select(shrunk.alias("estimated_score"), F.explode(F.array(
        F.struct(F.col("title_a").alias("title"), F.col("title_b").alias("similar_title")),
        F.struct(F.col("title_b").alias("title"), F.col("title_a").alias("similar_title")))).alias("_side"))
    ranked = rank_within(both.select("_side.title", "_side.similar_title", "estimated_score"), ["title"],
                         [F.desc("estimated_score"), F.asc("similar_title")], k)
    return ranked.select("title", "rank", "similar_title", "estimated_score")


def approx_similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_similar_movies(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))
