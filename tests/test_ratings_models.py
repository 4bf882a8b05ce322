"""Approximate similar titles find planted twins; the factor model beats the global mean."""

import random

import pytest

from cinewire.functions.genres import GENRE_FLAGS
from cinewire.plans import ratings as R
from cinewire.plans.similar_titles import approx_similar_movies


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(3)
    movies = [(i, f"T{i:03d}") for i in range(60)]
    ratings = []
    taste = {u: rnd.choice([1, 5]) for u in range(300)}
    for u in range(300):
        for m in range(60):
            if m in (0, 1):
                r = taste[u]
            elif m == 2:
                r = 6 - taste[u]
            else:
                r = rnd.randint(1, 5)
            ratings.append((u, m, r, 0))
    ratings.append((1, 999, 3, 0))
    ratings.append((2, 5, None, 0))
    schema = ("movie_id long, title string, release_date string, video_release_date string, imdb_url string, "
              + ", ".join(f"{f} int" for f in GENRE_FLAGS))
    mdf = spark.createDataFrame([(i, t, None, None, None) + (0,) * 19 for i, t in movies], schema)
    rdf = spark.createDataFrame(ratings, "user_id long, movie_id long, rating int, unix_timestamp long")
    return rdf, mdf


def test_planted_twins_are_found(planted):
    ratings, movies = planted
    out = approx_similar_movies(ratings, movies).filter("rank = 1").collect()
    best = {r.title: (r.similar_title, r.estimated_score) for r in out}
    assert best["T000"][0] == "T001" and best["T001"][0] == "T000"
    assert best["T000"][1] > 0.9
    assert all(-1.0 <= s <= 1.0 for _, s in best.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_most_titles_alike_are_found(spark, data_root, scale):
    """Against the exact scores of all pairs of titles that 20 or more viewers share."""
    ratings, movies = (spark.read.parquet(f"{data_root}/{scale}/{t}.parquet") for t in ("panel_ratings", "movies"))
    exact = {}
    for r in R.movie_pair_similarity(ratings, movies).filter("score >= 0.5 and co_occurrence >= 20").collect():
        exact.setdefault(r.title_a, []).append((-r.score, r.title_b))
        exact.setdefault(r.title_b, []).append((-r.score, r.title_a))
    found = {(r.title, r.similar_title) for r in approx_similar_movies(ratings, movies).collect()}
    wanted = {(title, other) for title, others in exact.items() for _, other in sorted(others)[:10]}
    assert wanted and len(wanted & found) >= 0.9 * len(wanted)


def test_ratings_reports_hold_the_four_reports(spark, sf01):
    users, ratings, movies = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("users", "ratings", "movies"))
    out = R.ratings_reports(users, ratings, movies).toPandas()
    counts = out.groupby("report").size().to_dict()
    assert counts["mean_age_by_occupation"] == R.mean_age_by_occupation(users).count()
    assert counts["top_rated_movies"] == R.top_rated_movies(ratings, movies).count()
    assert counts["top_genre_by_group"] == R.top_genre_by_group(users, ratings, movies).count()
    assert counts.get("similar_movies", 0) == R.similar_movies(ratings, movies).count()
