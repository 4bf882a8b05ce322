"""Approximate aggregates stay within their stated error against exact brute-force values."""

import duckdb
import pytest

from cinewire.plans import ratings as R


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_raters_and_median_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT m.title, r.user_id, r.rating FROM '{folder}/ratings.parquet' r
        JOIN '{folder}/movies.parquet' m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL""").fetchall()
    raters, values = {}, {}
    for title, user, rating in rows:
        raters.setdefault(title, set()).add(user)
        values.setdefault(title, []).append(rating)
    ratings = spark.read.parquet(f"{folder}/ratings.parquet")
    movies = spark.read.parquet(f"{folder}/movies.parquet")
    est = {r.title: r.raters for r in R.approx_raters_per_title(ratings, movies).collect()}
    assert set(est) == set(raters)
    errors = [abs(est[t] - len(u)) / len(u) for t, u in raters.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    med = {r.title: (r.median_rating, r.rating_count)
           for r in R.approx_median_rating_by_title(ratings, movies).collect()}
    assert set(med) == set(values)
    for title, vals in values.items():
        v, n = med[title]
        assert n == len(vals) and v in vals
        assert sum(x < v for x in vals) <= 0.51 * n
        assert sum(x <= v for x in vals) >= 0.49 * n


def test_few_raters_are_counted_exactly(spark):
    ratings = spark.range(30 * 400).selectExpr("id AS user_id", "id % 30 AS movie_id", "3 AS rating")
    movies = spark.range(30).selectExpr("id AS movie_id", "'T' || id AS title")
    assert {r.raters for r in R.approx_raters_per_title(ratings, movies).collect()} == {400}
