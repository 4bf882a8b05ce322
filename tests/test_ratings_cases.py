"""Hand-worked ratings cases: rounding, thresholds, bins, zero fill and correlation edges."""

import pytest

from cinewire.functions.genres import GENRE_FLAGS
from cinewire.plans import ratings as R


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(
        [(1, 19, "M", "student", "00501"), (2, 20, "F", "student", "1"), (3, 25, "M", "student", "2"),
         (4, 26, "F", "writer", "3"), (5, 45, "M", "writer", "T8H1N"), (6, 46, "F", "writer", "4")],
        "user_id long, age int, sex string, occupation string, zip_code string")
    flags = {"Action": "genre_action", "Comedy": "genre_comedy", "Drama": "genre_drama",
             "unknown": "genre_unknown"}

    def movie(mid, title, *genres):
        row = [mid, title, None, None, None]
        row += [1 if any(flags[g] == f for g in genres) else 0 for f in GENRE_FLAGS]
        return tuple(row)

    schema = ("movie_id long, title string, release_date string, video_release_date string, "
              "imdb_url string, " + ", ".join(f"{f} int" for f in GENRE_FLAGS))
    movies = spark.createDataFrame(
        [movie(10, "Alpha", "Action", "Comedy"), movie(20, "Beta", "Drama"), movie(21, "Beta", "Drama"),
         movie(30, "Gamma", "Comedy"), movie(40, "Flat", "unknown"), movie(50, "Solo", "Drama")], schema)
    ratings = spark.createDataFrame(
        [(u, m, r, 0) for u, m, r in [
            (1, 10, 5), (2, 10, 4), (3, 10, 3), (4, 10, 2),
            (1, 20, 5), (2, 20, 5), (2, 21, 3), (3, 20, 3),
            (1, 30, 1), (2, 30, 2), (3, 30, 3), (4, 30, 4),
            (1, 40, 3), (2, 40, 3), (3, 40, 3),
            (6, 50, 5), (5, 99, 1)]],
        "user_id long, movie_id long, rating int, unix_timestamp long")
    return users, ratings, movies


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mean_age_rounds_half_even(tables):
    users, _, _ = tables
    assert rows(R.mean_age_by_occupation(users), "occupation", "mean_age") == [
        ("student", 21.33), ("writer", 39.0)]


def test_top_rated_threshold_is_inclusive_and_titles_merge(tables):
    _, ratings, movies = tables
    out = R.top_rated_movies(ratings, movies, min_count=4).collect()
    assert [(r.title, r.mean_rating, r.rating_count) for r in out] == [
        ("Beta", 4.0, 4), ("Alpha", 3.5, 4), ("Gamma", 2.5, 4)]


def test_top_genre_bins_and_exclusions(tables):
    users, ratings, movies = tables
    assert rows(R.top_genre_by_group(users, ratings, movies), "occupation", "age_group", "genre", "count") == [
        ("student", "20-25", "Comedy", 4), ("writer", "26-35", "Comedy", 2), ("writer", "46+", "Drama", 1)]


def test_top_genre_zero_fill(tables):
    users, ratings, movies = tables
    out = rows(R.top_genre_by_group_with_empty(users, ratings, movies),
               "occupation", "age_group", "genre", "count")
    zeros = [r for r in out if r[3] == 0]
    assert len(out) == 8
    assert zeros == [("student", "26-35", "Action", 0), ("student", "36-45", "Action", 0),
                     ("student", "46+", "Action", 0), ("writer", "20-25", "Action", 0),
                     ("writer", "36-45", "Action", 0)]


def test_similar_movies_edges(tables):
    _, ratings, movies = tables
    out = R.similar_movies(ratings, movies, "Alpha", min_co=3).collect()
    assert [(r.title, r.score, r.co_occurrence) for r in out] == [("Beta", 1.0, 3), ("Gamma", -1.0, 4)]
    assert R.similar_movies(ratings, movies, "Nope", min_co=1).count() == 0


def test_pairs_agree_with_target_view(tables):
    _, ratings, movies = tables
    pairs = {(r.title_a, r.title_b): (r.score, r.co_occurrence)
             for r in R.movie_pair_similarity(ratings, movies, min_co=1).collect()}
    for r in R.target_correlations(ratings, movies, "Alpha").collect():
        a, b = sorted(["Alpha", r.title])
        assert pairs[(a, b)] == (r.score, r.co_occurrence)
    assert all(-1.0 <= s <= 1.0 for s, _ in pairs.values())


def test_age_groups_right_closed(spark):
    users = spark.createDataFrame([(1, 19), (2, 20), (3, 25), (4, 26), (5, 45), (6, 46), (7, 99), (8, None)],
                                  "user_id long, age int")
    assert rows(R.age_groups(users), "user_id", "age_group") == [
        (1, None), (2, "20-25"), (3, "20-25"), (4, "26-35"), (5, "36-45"), (6, "46+"), (7, "46+"), (8, None)]
