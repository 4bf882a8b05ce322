"""Recommending titles, measuring the recommendations, and title tables that take raters into account.

A rating is predicted from the user's own ratings of similar titles, so no model is
kept.  A title has only a few similar ones, so candidates stay a small multiple of the
ratings, and a user's candidates and rated titles meet in one aggregate.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinewire.operators.rater_blocks import block_count, keep_blocks, meet_titles, raters_blocks, user_runs
from cinewire.operators.relational import number_rows, rank_within
from cinewire.operators.similarity import (
    SCORE_DECIMALS, common_titles, placed_ratings, rated_titles, user_places, user_title_cells)
from cinewire.plans.ratings import MIN_CO_RATERS, SIMILAR_K, similar_movies_all, title_rating_stats
from cinewire.sources.tables import read_table
from cinewire.workspace import cut_lineage, join_path, new_run_dir

# Titles recommended to each user.
RECOMMENDED_K = 10
# Ratings before this time are learned from when recommendations are tested.
BACKTEST_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
# Ratings whose predictions are made in one partition.
PARTITION_RATINGS = 250_000
# Columns of the wide table of ratings.
MATRIX_TITLES = 5
# Weight of the pull towards zero on each user's and title's offset.
OFFSET_PENALTY = 5.0
# Title offsets are refined until the rest of the way is estimated to be shorter than this.
OFFSET_TOLERANCE = 1e-4


def similar_lists(ratings: DataFrame, movies: DataFrame, min_co: int = MIN_CO_RATERS,
                  neighbours: int = SIMILAR_K) -> tuple[DataFrame, DataFrame]:
    """Each title's similar ones as (number, near), and (title, number), whose numbers follow the titles' order.

    A title counts as similar when it is among the ``neighbours`` most similar ones
    of a title, with a score above 0.
    """
    similar = cut_lineage(similar_movies_all(ratings, movies, min_co, neighbours).filter("score > 0").select(
        "title", "similar_title", "score"))
    titles = cut_lineage(number_rows(similar.select(F.explode(F.array("title", "similar_title")).alias("title")).distinct(),
                                     ["title"], name="number").withColumn("number", F.col("number").cast("int")))
    to = titles.toDF("similar_title", "to")
    near = similar.join(titles, "title").join(to, "similar_title").groupBy("number").agg(
        F.collect_list(F.struct(F.col("to").alias("number"), "score")).alias("near"))
    return near, titles


def predicted_ratings(ratings: DataFrame, movies: DataFrame, near: DataFrame, titles: DataFrame,
                      cases: DataFrame | None = None) -> DataFrame:
    """Predictions for titles that a user has not rated but a similar one.

    ``evidence`` sums the scores of the similar titles that the user rated, and the
    prediction is the mean of the user's ratings weighted by them.  Returns (user_id,
    number, predicted_rating, evidence, is_case).  With ``cases``, rows of (user_id,
    number), only their users get predictions, and ``is_case`` marks those of the cases.
    """
    # A rated title has a row without a score, a case one without a rating as well.
    itself = F.array(F.struct("number", F.lit(None).cast("double").alias("score")))
    rated = user_places(ratings, movies, titles, "number")
    if cases is not None:
        rated = rated.join(cases.select("user_id").distinct(), "user_id", "left_semi")
    met = rated.join(near, "number", "left").select(
        "user_id", "rating", F.when(F.col("near").isNull(), itself).otherwise(F.concat(itself, "near")).alias("near"))
    if cases is not None:
        met = met.union(cases.select("user_id", F.lit(None).cast("double"), itself))
    # A user's rows are brought together before they are multiplied, in partitions that have room for that.
    parts = max(ratings.sparkSession.sparkContext.defaultParallelism, ratings.count() // PARTITION_RATINGS)
    met = met.repartition(parts, "user_id").select("user_id", "rating", F.inline("near"))
    return (met.groupBy("user_id", "number")
            .agg(F.sum(F.col("score") * F.col("rating")).alias("weighted"), F.sum("score").alias("score"),
                 F.bool_or(F.col("score").isNull() & F.col("rating").isNotNull()).alias("rated"),
                 F.bool_or(F.col("rating").isNull()).alias("is_case")).filter("NOT rated AND score IS NOT NULL")
            .select("user_id", "number", F.round(F.col("weighted") / F.col("score"), SCORE_DECIMALS).alias("predicted_rating"),
                    F.round("score", SCORE_DECIMALS).alias("evidence"), "is_case"))


def best_first() -> list[Column]:
    """The order of a user's predictions; equal ones follow the titles' order."""
    return [F.desc("predicted_rating"), F.desc("evidence"), F.asc("number")]


def recommend_titles(ratings: DataFrame, movies: DataFrame, k: int = RECOMMENDED_K) -> DataFrame:
    """The ``k`` best titles for every user among those that resemble titles the user rated."""
    near, titles = similar_lists(ratings, movies)
    return rank_within(predicted_ratings(ratings, movies, near, titles), ["user_id"], best_first(), k).join(titles, "number").select(
        "user_id", "rank", "title", "predicted_rating", "evidence")


def backtest_recommendations(ratings: DataFrame, movies: DataFrame, cutoff: datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Each title that a user first rated from ``cutoff`` on, with what was predicted from earlier ratings alone.

    ``rank`` is the title's place among the user's recommendations, null if it has
    none; ``title_mean``, the mean of the title's earlier ratings, is the guess to beat.
    """
    is_known = F.col("unix_timestamp") < int(cutoff.timestamp())
    known = ratings.filter(is_known)
    cells = user_title_cells(known, movies)
    later = user_title_cells(ratings.filter(~is_known), movies).select("user_id", "title", "rating")
    near, titles = similar_lists(known, movies)
    cases = cut_lineage(later.join(cells, ["user_id", "title"], "left_anti").join(titles, "title", "left"))
    predicted = predicted_ratings(known, movies, near, titles, cases.filter("number IS NOT NULL").select("user_id", "number"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(*best_first()))
    # All of a user's predictions are ranked where they are made; only those of the cases leave.
    ranked = predicted.withColumn("place", place).filter("is_case").select(
        "user_id", "number", "predicted_rating", F.when(F.col("place") <= RECOMMENDED_K, F.col("place")).alias("rank"))
    means = title_rating_stats(known, movies).select("title", F.col("mean_rating").alias("title_mean"))
    return (cases.join(ranked, ["user_id", "number"], "left").join(means, "title", "left")
            .select("user_id", "title", "rating", "predicted_rating", "rank", "title_mean"))


def backtest_summary(cases: DataFrame) -> DataFrame:
    """One row: root mean squared errors of prediction and title mean, where both exist, and the share recommended."""
    compared = F.col("predicted_rating").isNotNull() & F.col("title_mean").isNotNull()

    def error(guess: str):
        return F.sqrt(F.avg(F.when(compared, F.pow(F.col("rating") - F.col(guess), F.lit(2)))))

    return cases.agg(F.count("*").alias("cases"), F.count_if(compared).alias("compared"),
                     error("predicted_rating").alias("prediction_error"), error("title_mean").alias("title_mean_error"),
                     F.avg(F.col("rank").isNotNull().cast("int")).alias("recommended_share"))


def most_rated_titles(ratings: DataFrame, movies: DataFrame, n: int = MATRIX_TITLES) -> list[str]:
    """The ``n`` titles with the most ratings."""
    top = title_rating_stats(ratings, movies).orderBy(F.desc("rating_count"), F.asc("title")).limit(n)
    return [row["title"] for row in top.collect()]


def title_rating_matrix(ratings: DataFrame, movies: DataFrame, titles: list[str]) -> DataFrame:
    """One row per user who rated any of ``titles``, with columns rating_1 to rating_5 in their order.

    A user's rating of a title is the mean of the user's ratings of all movies with
    that title, null without any.  Columns beyond the list are null.
    """
    if len(titles) > MATRIX_TITLES:
        raise ValueError(f"at most {MATRIX_TITLES} titles fit, not {len(titles)}")
    rated = rated_titles(ratings, movies.filter(F.col("title").isin(titles)))
    columns = [F.avg(F.when(F.col("title") == title, F.col("rating"))) for title in titles]
    columns += [F.lit(None).cast("double")] * (MATRIX_TITLES - len(titles))
    return rated.groupBy("user_id").agg(*[c.alias(f"rating_{i}") for i, c in enumerate(columns, 1)])


def _left_for_titles(rated: pa.Table, titles: pa.Table, mean: float, penalty: float) -> pa.Table:
    """What a block's ratings of each title leave above the mean and their users' offsets, given the titles' offsets."""
    places, above = rated["place"].to_numpy(), rated["rating"].to_numpy() - mean
    offsets = np.zeros(places.max() + 1)
    offsets[titles["place"].to_numpy()] = titles["offset"].to_numpy()
    starts, lengths = user_runs(rated)
    users = np.add.reduceat(above - offsets[places], starts) / (lengths + penalty)
    found = titles["place"].to_numpy()
    return pa.table({"place": found, "left": np.bincount(places, above - np.repeat(users, lengths))[found]})


def adjusted_title_ratings(ratings: DataFrame, movies: DataFrame, penalty: float = OFFSET_PENALTY) -> DataFrame:
    """Every title's rating with its raters' habits taken out, and the number of its ratings.

    Each user and each title has an offset from the mean of all ratings.  Together
    they leave the least squared error plus ``penalty`` times the offsets' squares.
    With the offsets of one kind held fixed, each of the other kind is a mean of what
    is left, so both kinds are set in turn until they settle.  The ratings stay in
    blocks of users meanwhile, and only the titles' offsets and sums are shuffled.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.sum("rating").alias("sum"), F.count("rating").alias("n"))
    total = per_movie.join(movies.select("movie_id"), "movie_id").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).first()
    mean = float(total["sum"] / total["n"]) if total["n"] else 0.0
    names = cut_lineage(common_titles(ratings, movies, 1))
    blocks = block_count(total["n"] or 0)
    kept = keep_blocks(placed_ratings(ratings, movies, names), blocks)
    titles = cut_lineage(names.select("place", "ratings").join(raters_blocks(kept), "place").withColumn("offset", F.lit(0.0)))
    steps: list[float] = []
    # Steps shrink by a steady factor, so the last two tell how far the rest of them lead.
    while len(steps) < 2 or steps[-1] and steps[-1] ** 2 >= OFFSET_TOLERANCE * (steps[-2] - steps[-1]):
        left = meet_titles(kept, titles.select("place", "offset", F.explode("blocks").alias("block")), blocks,
                           lambda rated, known: _left_for_titles(rated, known, mean, penalty), "place int, left double")
        new = cut_lineage(left.groupBy("place").agg(F.sum("left").alias("left")).join(titles, "place").select(
            "place", "ratings", "blocks", "offset", (F.col("left") / (F.col("ratings") + penalty)).alias("new")))
        steps.append(new.agg(F.max(F.abs(F.col("new") - F.col("offset")))).first()[0] or 0.0)
        titles = new.select("place", "ratings", "blocks", F.col("new").alias("offset"))
    kept.unpersist()
    return titles.join(names.select("place", "title"), "place").select(
        "title", (F.col("offset") + F.lit(mean)).alias("adjusted_rating"), F.col("ratings").alias("rating_count"))


# ---------------------------------------------------------------- jobs over a folder

def recommend_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_titles(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))


def backtest_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cases; their summary is written beside them in the run's folder."""
    run = new_run_dir(spark, "recommendation-backtest")
    cases = backtest_recommendations(read_table(spark, folder, "panel_ratings"), read_table(spark, folder, "movies"))
    cases.write.parquet(join_path(run, "cases"))
    cases = spark.read.parquet(join_path(run, "cases"))
    backtest_summary(cases).write.parquet(join_path(run, "summary"))
    return cases


def title_rating_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies = read_table(spark, folder, "ratings"), read_table(spark, folder, "movies")
    return title_rating_matrix(ratings, movies, most_rated_titles(ratings, movies))


def adjusted_title_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted_title_ratings(read_table(spark, folder, "ratings"), read_table(spark, folder, "movies"))
