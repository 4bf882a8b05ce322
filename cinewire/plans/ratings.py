"""Ratings analytics: demographics, top-rated titles, top genres and similar titles.

Ratings are always reported by *title*: movies that share a title merge.
Where a report only needs per-title sums, the ratings are first reduced per
``movie_id`` (a partial aggregate that collapses even the most-rated movie
map-side) and only the reduced rows are joined to the movies table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinewire.functions.genres import REPORTED_GENRES
from cinewire.functions.numeric import round_half_even, safe_ratio
from cinewire.operators.relational import AGE_GROUP_LABELS, age_group, rank_within
from cinewire.operators.similarity import (
    pearson, rated_titles, target_pairs, title_correlations, user_title_cells)
from cinewire.sources.tables import read_table
from cinewire.workspace import cut_lineage

# Title the similarity reports are run for unless another is given.
DEFAULT_TARGET = "Quiet Harbor, The (1996)"
# Minimum number of ratings for a title to enter the top-rated lists.
MIN_RATINGS = 35
# Length of the top-rated lists.
TOP_RATED_K = 20
# Minimum number of shared raters for two titles to count as similar.
MIN_CO_RATERS = 50
# Length of the similar-titles lists.
SIMILAR_K = 10


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# ---------------------------------------------------------------- users

def mean_age_by_occupation(users: DataFrame) -> DataFrame:
    """Mean age per exact occupation value, rounded half to even to 2 places."""
    return (users.filter(F.col("occupation").isNotNull())
            .groupBy("occupation")
            .agg(round_half_even(F.avg("age"), 2).alias("mean_age")))


def age_groups(users: DataFrame) -> DataFrame:
    """Each user with the age group label of the demographic reports."""
    return users.select("user_id", "age", age_group(F.col("age")).alias("age_group"))


def grouped_users(users: DataFrame) -> DataFrame:
    """Users that belong to a demographic group: known occupation and an age group."""
    return (users.select("user_id", "occupation", age_group(F.col("age")).alias("age_group"))
            .filter(F.col("occupation").isNotNull() & F.col("age_group").isNotNull()))


# ---------------------------------------------------------------- titles

def _movie_sums(ratings: DataFrame, keys: list[str]) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_cnt"), F.count(F.lit(1)).alias("_rows"))


def _finish_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    summed = df.groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("rating_count"))
    return summed.select(*keys, safe_ratio(F.col("_sum"), F.col("rating_count")).alias("mean_rating"),
                         "rating_count")


def title_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean of non-null ratings and their count for every title with a joined rating row."""
    per_movie = _movie_sums(ratings, ["movie_id"])
    joined = per_movie.join(movies.select("movie_id", "title"), "movie_id")
    return _finish_stats(joined, ["title"]).select("title", "mean_rating", "rating_count")


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS,
                     k: int = TOP_RATED_K) -> DataFrame:
    """The k titles with the highest unrounded mean among titles with at least min_count ratings."""
    return (title_rating_stats(ratings, movies)
            .filter(F.col("rating_count") >= min_count)
            .orderBy(F.desc("mean_rating"), F.asc("title"))
            .limit(k))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and set genre flag (the 18 reported genres; 'unknown' is left out)."""
    unpivoted = movies.select(
        "movie_id", "title",
        F.explode(F.array(*[F.struct(F.lit(label).alias("genre"), F.col(flag).alias("flag"))
                            for flag, label in REPORTED_GENRES])).alias("_g"))
    return (unpivoted.filter(F.col("_g.flag") == 1)
            .select("movie_id", "title", F.col("_g.genre").alias("genre")))


def top_rated_by_genre(ratings: DataFrame, movies: DataFrame, min_count: int = MIN_RATINGS,
                       k: int = TOP_RATED_K) -> DataFrame:
    """Per genre, the k highest-rated titles among titles with min_count ratings in that genre."""
    per_movie = _movie_sums(ratings, ["movie_id"])
    joined = per_movie.join(movie_genres(movies), "movie_id")
    stats = _finish_stats(joined, ["genre", "title"]).filter(F.col("rating_count") >= min_count)
    ranked = rank_within(stats, ["genre"], [F.desc("mean_rating"), F.asc("title")], k)
    return ranked.select("genre", "rank", "title", "mean_rating", "rating_count")


def top_rated_by_group(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                       min_count: int = MIN_RATINGS, k: int = TOP_RATED_K) -> DataFrame:
    """Per occupation and age group, the k highest-rated titles that group rated min_count times."""
    rated = ratings.join(grouped_users(users), "user_id")
    per_movie = _movie_sums(rated, ["occupation", "age_group", "movie_id"])
    joined = per_movie.join(movies.select("movie_id", "title"), "movie_id")
    stats = _finish_stats(joined, ["occupation", "age_group", "title"]).filter(
        F.col("rating_count") >= min_count)
    ranked = rank_within(stats, ["occupation", "age_group"],
                         [F.desc("mean_rating"), F.asc("title")], k)
    return ranked.select("occupation", "age_group", "rank", "title", "mean_rating", "rating_count")


# ---------------------------------------------------------------- genres by group

def genre_counts_by_group(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating-genre rows per occupation, age group and genre (null ratings count too).

    Ratings are counted per (movie, group) before the genre unpivot, so the
    unpivot multiplies the reduced rows, not the ratings.
    """
    per_movie = (ratings.select("user_id", "movie_id")
                 .join(grouped_users(users), "user_id")
                 .groupBy("movie_id", "occupation", "age_group")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_movie.join(movie_genres(movies).select("movie_id", "genre"), "movie_id")
            .groupBy("occupation", "age_group", "genre")
            .agg(F.sum("_n").alias("count")))


def _top_genre(counts: DataFrame) -> DataFrame:
    ranked = rank_within(counts, ["occupation", "age_group"], [F.desc("count"), F.asc("genre")], 1)
    return ranked.select("occupation", "age_group", "genre", "count")


def top_genre_by_group(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The most often rated genre per occupation and age group, ties by genre ascending."""
    return _top_genre(genre_counts_by_group(users, ratings, movies))


def top_genre_by_group_with_empty(users: DataFrame, ratings: DataFrame,
                                  movies: DataFrame) -> DataFrame:
    """Top genre per group, plus a zero row for each counted occupation's empty age groups.

    The zero rows carry the alphabetically first genre among all counted rows.
    """
    counts = cut_lineage(genre_counts_by_group(users, ratings, movies))
    top = _top_genre(counts)
    labels = F.array(*[F.lit(g) for g in AGE_GROUP_LABELS])
    grid = counts.select("occupation").distinct().select("occupation", F.explode(labels).alias("age_group"))
    empty = grid.join(top.select("occupation", "age_group"), ["occupation", "age_group"], "left_anti")
    first_genre = counts.agg(F.min("genre")).first()[0]
    zeros = empty.select("occupation", "age_group", F.lit(first_genre).cast("string").alias("genre"),
                         F.lit(0).cast("long").alias("count"))
    return top.unionByName(zeros)


# ---------------------------------------------------------------- similarity

def user_title_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One averaged rating (and the number of rows averaged) per user and title."""
    return user_title_cells(ratings, movies)


def co_raters_with_target(ratings: DataFrame, movies: DataFrame,
                          target: str = DEFAULT_TARGET) -> DataFrame:
    """Users who rated both the target and each other title."""
    rated = rated_titles(ratings, movies).select("user_id", "title")
    raters = rated.filter(F.col("title") == F.lit(target)).select("user_id").distinct()
    others = rated.filter(F.col("title") != F.lit(target)).distinct()
    return (others.join(raters, "user_id", "left_semi")
            .groupBy("title").agg(F.count(F.lit(1)).alias("co_occurrence")))


def target_correlations(ratings: DataFrame, movies: DataFrame,
                        target: str = DEFAULT_TARGET) -> DataFrame:
    """Rounded Pearson correlation of every other title with the target, where defined."""
    pairs = target_pairs(user_title_cells(ratings, movies), target)
    return pearson(pairs, ["title"]).filter(F.col("score").isNotNull())


def similar_movies(ratings: DataFrame, movies: DataFrame, target: str = DEFAULT_TARGET,
                   min_co: int = MIN_CO_RATERS, k: int = SIMILAR_K) -> DataFrame:
    """The k titles most correlated with the target among those sharing min_co raters."""
    return (target_correlations(ratings, movies, target)
            .filter(F.col("co_occurrence") >= min_co)
            .orderBy(F.desc("score"), F.asc("title"))
            .limit(k))


def similar_movies_with_strength(ratings: DataFrame, movies: DataFrame,
                                 target: str = DEFAULT_TARGET, min_co: int = MIN_CO_RATERS,
                                 k: int = SIMILAR_K) -> DataFrame:
    """The similar-titles list with each title's total number of non-null ratings added."""
    top = similar_movies(ratings, movies, target, min_co, k)
    strength = title_rating_stats(ratings, movies).select(
        "title", F.col("rating_count").alias("strength"))
    return (top.join(strength, "title", "left")
            .select("title", "score", "co_occurrence", "strength"))


def movie_pair_similarity(ratings: DataFrame, movies: DataFrame,
                          min_co: int = MIN_CO_RATERS) -> DataFrame:
    """Rounded Pearson score of every unordered title pair sharing at least min_co raters."""
    return title_correlations(ratings, movies, min_co)


def similar_movies_all(ratings: DataFrame, movies: DataFrame, min_co: int = MIN_CO_RATERS,
                       k: int = SIMILAR_K) -> DataFrame:
    """For every title, its k most similar titles (rank 1..k) among pairs with min_co raters."""
    pairs = movie_pair_similarity(ratings, movies, min_co)
    both = pairs.select("score", "co_occurrence", F.inline(F.array(
        F.struct(F.col("title_a").alias("title"), F.col("title_b").alias("similar_title")),
        F.struct(F.col("title_b").alias("title"), F.col("title_a").alias("similar_title")))))
    ranked = rank_within(both, ["title"], [F.desc("score"), F.asc("similar_title")], k)
    return ranked.select("title", "rank", "similar_title", "score", "co_occurrence")


# ---------------------------------------------------------------- data checks

def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows whose movie or user does not exist, with which one is missing."""
    known_movies = movies.select("movie_id", F.lit(True).alias("_movie"))
    known_users = users.select("user_id", F.lit(True).alias("_user"))
    tagged = (ratings.join(known_movies, "movie_id", "left")
              .join(known_users, "user_id", "left"))
    missing = (F.when(F.col("_movie").isNull() & F.col("_user").isNull(), F.lit("both"))
               .when(F.col("_movie").isNull(), F.lit("movie"))
               .when(F.col("_user").isNull(), F.lit("user")))
    return (tagged.select("user_id", "movie_id", "rating", "unix_timestamp", missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


def shared_movie_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more movie ids, with the ids in ascending order."""
    return (movies.groupBy("title")
            .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
                 F.count(F.lit(1)).alias("n_ids"))
            .filter(F.col("n_ids") >= 2))


# ---------------------------------------------------------------- approximate

# Size of the sketches that distinct raters are estimated by: 2^13 registers, a standard error of about 1%.
RATERS_SKETCH_SIZE = 13
# Accuracy of the approximate median: rank error at most 1 / accuracy of the count.
MEDIAN_ACCURACY = 10000


def approx_raters_per_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimated number of distinct raters per title (HyperLogLog, about 1% standard error).

    A sketch grows with the raters it has seen, so the many titles with few raters take little memory.
    """
    return (rated_titles(ratings, movies).groupBy("title")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", RATERS_SKETCH_SIZE)).alias("raters")))


def approx_median_rating_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Approximate median rating per title and the exact number of ratings."""
    return (rated_titles(ratings, movies).groupBy("title")
            .agg(F.percentile_approx("rating", 0.5, MEDIAN_ACCURACY).alias("median_rating"),
                 F.count(F.lit(1)).alias("rating_count")))


# ---------------------------------------------------------------- jobs over a folder

def mean_age_by_occupation_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_age_by_occupation(read_table(spark, folder, "users"))


def age_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_groups(read_table(spark, folder, "users"))


def title_rating_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_rating_stats(*_tables(spark, folder, "ratings", "movies"))


def top_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_movies(*_tables(spark, folder, "ratings", "movies"))


def movie_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_genres(read_table(spark, folder, "movies"))


def top_rated_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_genre(*_tables(spark, folder, "ratings", "movies"))


def top_rated_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_by_group(*_tables(spark, folder, "users", "ratings", "movies"))


def genre_counts_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts_by_group(*_tables(spark, folder, "users", "ratings", "movies"))


def top_genre_by_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_genre_by_group(*_tables(spark, folder, "users", "ratings", "movies"))


def top_genre_by_group_with_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_genre_by_group_with_empty(*_tables(spark, folder, "users", "ratings", "movies"))


def user_title_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_title_ratings(*_tables(spark, folder, "ratings", "movies"))


def co_raters_with_target_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_raters_with_target(*_tables(spark, folder, "ratings", "movies"))


def target_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_correlations(*_tables(spark, folder, "ratings", "movies"))


def similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies(*_tables(spark, folder, "ratings", "movies"))


def similar_movies_with_strength_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies_with_strength(*_tables(spark, folder, "ratings", "movies"))


def movie_pair_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_pair_similarity(*_tables(spark, folder, "ratings", "movies"))


def similar_movies_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies_all(*_tables(spark, folder, "ratings", "movies"))


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_ratings(*_tables(spark, folder, "ratings", "movies", "users"))


def shared_movie_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_movie_titles(read_table(spark, folder, "movies"))


def approx_raters_per_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_raters_per_title(*_tables(spark, folder, "ratings", "movies"))


def approx_median_rating_by_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_rating_by_title(*_tables(spark, folder, "ratings", "movies"))


# ---------------------------------------------------------------- the scheduled run

REPORT_NAMES = ["mean_age_by_occupation", "top_rated_movies", "top_genre_by_group", "similar_movies"]


def ratings_reports(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                    target: str = DEFAULT_TARGET) -> DataFrame:
    """The four scheduled reports in one result: (report, position, row as JSON).

    The reports are planned together over one read of each table; positions
    follow each report's own order (occupation; rank; count descending;
    score descending).
    """
    parts = [
        ("mean_age_by_occupation", mean_age_by_occupation(users), [F.asc("occupation")]),
        ("top_rated_movies", top_rated_movies(ratings, movies), [F.desc("mean_rating"), F.asc("title")]),
        ("top_genre_by_group", top_genre_by_group(users, ratings, movies),
         [F.desc("count"), F.asc("occupation"), F.asc("age_group")]),
        ("similar_movies", similar_movies(ratings, movies, target), [F.desc("score"), F.asc("title")]),
    ]
    out = None
    for name, df, order in parts:
        w = Window.partitionBy(F.lit(name)).orderBy(*order)
        rows = df.select(F.lit(name).alias("report"), F.row_number().over(w).alias("position"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def ratings_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_reports(*_tables(spark, folder, "users", "ratings", "movies"))
