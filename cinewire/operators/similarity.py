"""Title-to-title rating correlation without building the user-by-title matrix.

The matrix stays sparse and long: one row per (user, title) with the user's
mean rating of that title.  Correlations with one title come from a join on
``user_id`` and an aggregate per title with population covariance and standard
deviations, which Spark computes with partial aggregation.  Correlations of all
pairs of titles are computed in blocks of titles, without a row for each user and pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.operators.relational import number_rows
from cinewire.workspace import cut_lineage

# Decimal places the correlation score is rounded to before it is ranked.
SCORE_DECIMALS = 6
# Ratings for each block of titles that are correlated together, and the least number of blocks.
BLOCK_RATINGS = 500_000
LEAST_BLOCKS = 8
# Pairs of ratings that are held in memory at a time.
PIECE_PAIRS = 1_000_000


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null ratings with the title of their movie; ratings of unknown movies drop out."""
    return (ratings.filter(F.col("rating").isNotNull())
            .select("user_id", "movie_id", "rating")
            .join(movies.select("movie_id", "title"), "movie_id"))


def user_title_cells(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The sparse user-by-title matrix: (user_id, title, rating = mean of the user's rows, n)."""
    return (rated_titles(ratings, movies)
            .groupBy("user_id", "title")
            .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n")))


def pearson(pairs: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Per ``keys``: co_occurrence (pair count) and the rounded Pearson score.

    The score is population covariance over the product of population
    standard deviations; it is null for fewer than two pairs or zero variance
    on either side (an explicit guard, so ANSI mode never divides by zero).
    """
    stats = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("co_occurrence"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        # Merged deviations of equal values may come out just above zero, so the values themselves decide.
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varied"),
    )
    defined = F.col("_varied") & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    score = F.when(defined, F.round(F.col("_cov") / (F.col("_sx") * F.col("_sy")), SCORE_DECIMALS))
    return stats.select(*keys, score.alias("score"), "co_occurrence")


def target_pairs(cells: DataFrame, target: str) -> DataFrame:
    """(user_id, title, x = target rating, y = title rating) for users who rated both."""
    t = cells.filter(F.col("title") == F.lit(target)).select("user_id", F.col("rating").alias("x"))
    o = cells.filter(F.col("title") != F.lit(target)).select(
        "user_id", "title", F.col("rating").alias("y"))
    return o.join(t, "user_id")


def common_titles(ratings: DataFrame, movies: DataFrame, min_ratings: int) -> DataFrame:
    """(title, place, ratings) of titles with at least ``min_ratings`` ratings; the most rated title has place 0."""
    counts = (ratings.filter("rating IS NOT NULL AND user_id IS NOT NULL").groupBy("movie_id").agg(F.count("*").alias("n"))
              .join(movies.select("movie_id", "title"), "movie_id").filter("title IS NOT NULL")
              .groupBy("title").agg((-F.sum("n")).alias("_fewer")))
    return number_rows(counts.filter(F.col("_fewer") <= -min_ratings), ["_fewer", "title"], name="place").select(
        "title", F.col("place").cast("int").alias("place"), (-F.col("_fewer")).alias("ratings"))


def placed_ratings(ratings: DataFrame, movies: DataFrame, titles: DataFrame, place: str = "place") -> DataFrame:
    """(user_id, place, rating) of every rating of the numbered ``titles``."""
    numbered = movies.select("movie_id", "title").join(titles.select("title", place), "title").select("movie_id", place)
    return (ratings.filter("rating IS NOT NULL AND user_id IS NOT NULL").select("user_id", "movie_id", "rating")
            .join(numbered, "movie_id").select("user_id", place, "rating"))


def user_places(ratings: DataFrame, movies: DataFrame, titles: DataFrame, place: str = "place") -> DataFrame:
    """(user_id, place, rating = mean of the user's rows) for the numbered ``titles``, each user's rows in one partition."""
    return (placed_ratings(ratings, movies, titles, place).repartition("user_id")
            .groupBy("user_id", place).agg(F.avg("rating").alias("rating")))


def _block_correlations(rows: pa.Table, blocks: int, min_co: int) -> pa.Table:
    """Correlations of the titles of one block with all titles of lower place; see ``title_correlations``."""
    block = rows["block"][0].as_py()
    lists = rows["places"].combine_chunks()
    places, ratings = lists.flatten().to_numpy(), rows["ratings"].combine_chunks().flatten().to_numpy()
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    own = np.flatnonzero(places % blocks == block)
    own = own[np.argsort(places[own], kind="stable")]
    begins = starts[np.searchsorted(starts, own, side="right") - 1]
    titles, firsts = np.unique(places[own], return_index=True)
    found = []
    for title, at, begin in zip(titles, np.split(own, firsts[1:]), np.split(begins, firsts[1:])):
        # A rater's titles of lower place stand before this one. They are taken in pieces, so that memory is bounded.
        ends = np.cumsum(at - begin)
        pieces = np.split(np.arange(len(at)), np.searchsorted(ends, np.arange(PIECE_PAIRS, ends[-1], PIECE_PAIRS)))

        def pairs():
            for piece in pieces:
                lengths = at[piece] - begin[piece]
                other = np.arange(lengths.sum()) + np.repeat(begin[piece] - np.cumsum(lengths) + lengths, lengths)
                yield places[other], np.repeat(ratings[at[piece]], lengths), ratings[other]

        shared, base_x, base_y = np.zeros(title, "int64"), np.zeros(title), np.zeros(title)
        for other, x, y in pairs():
            shared += np.bincount(other, minlength=title)
            base_x[other], base_y[other] = x, y
        near = np.flatnonzero(shared >= max(min_co, 1))
        if not len(near):
            continue
        slot = np.full(title, -1)
        slot[near] = np.arange(len(near))
        sums = np.zeros((5, len(near)))
        for other, x, y in pairs():
            kept = slot[other] >= 0
            other = other[kept]
            # Distances from one of the pair's own ratings: all zero, and so without variance, if the ratings are equal.
            x, y = x[kept] - base_x[other], y[kept] - base_y[other]
            sums += [np.bincount(slot[other], v, len(near)) for v in (x, y, x * x, y * y, x * y)]
        n = shared[near]
        x, y, xx, yy, xy = sums / n
        spread = np.sqrt(np.maximum(xx - x * x, 0)) * np.sqrt(np.maximum(yy - y * y, 0))
        varied = spread > 0
        found.append((np.full(varied.sum(), title), near[varied], (xy - x * y)[varied] / spread[varied], n[varied]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float64(), pa.int64()))],
                    ["place_a", "place_b", "score", "co_occurrence"])


def title_correlations(ratings: DataFrame, movies: DataFrame, min_co: int) -> DataFrame:
    """(title_a, title_b, score, co_occurrence) of every pair of titles with ``min_co`` shared raters and a score.

    The pairs of titles that users rated are many times the ratings, so they are never
    rows.  Titles are dealt into blocks, and a block gets the ratings of everyone who
    rated one of its titles, once for each user.  There each title is correlated with
    all titles that have more ratings, so the most rated titles cost least.
    """
    titles = cut_lineage(common_titles(ratings, movies, min_co))
    blocks = max(LEAST_BLOCKS, (titles.agg(F.sum("ratings")).first()[0] or 0) // BLOCK_RATINGS)
    lists = user_places(ratings, movies, titles).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "rating"))).alias("rated"))
    dealt = F.transform("rated.place", lambda place: place % blocks)
    # A block's last title is the last one whose pairs it needs from this user.
    last = F.size("rated") + 1 - F.array_position(F.reverse("dealt"), F.col("block")).cast("int")
    rows = (lists.withColumn("dealt", dealt).select("rated", "dealt", F.explode(F.array_distinct("dealt")).alias("block"))
            .withColumn("last", last).filter("last > 1")
            .select("block", F.slice("rated.place", F.lit(1), F.col("last")).alias("places"),
                    F.slice("rated.rating", F.lit(1), F.col("last")).alias("ratings")))
    found = rows.groupBy("block").applyInArrow(
        lambda table: _block_correlations(table, blocks, min_co),
        "place_a int, place_b int, score double, co_occurrence long")
    a, b = (titles.select(F.col("place").alias(f"place_{side}"), F.col("title").alias(f"_{side}")) for side in "ab")
    return found.join(a, "place_a").join(b, "place_b").select(
        F.least("_a", "_b").alias("title_a"), F.greatest("_a", "_b").alias("title_b"),
        F.round("score", SCORE_DECIMALS).alias("score"), "co_occurrence")
