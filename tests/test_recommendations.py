"""Recommendations against SQL, and offsets against the exact solution of their equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinewire.plans import recommendations as R
from cinewire.plans import recommendations_sql as S
from tests.compare import assert_same_rows, duck_connection

RATINGS = "user_id long, movie_id long, rating int, unix_timestamp long"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (R.recommend_titles_job, S.RECOMMEND_TITLES_SQL), (R.title_rating_matrix_job, S.TITLE_RATING_MATRIX_SQL),
    (R.backtest_recommendations_job, S.BACKTEST_RECOMMENDATIONS_SQL)], ids=["recommend", "matrix", "backtest"])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    expected = duck_connection(folder).execute(sql).fetchdf()
    assert len(expected)
    assert_same_rows(job(spark, folder).toPandas(), expected)


def test_predictions_beat_the_title_mean(spark, sf01):
    panel, movies = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("panel_ratings", "movies"))
    summary = R.backtest_summary(R.backtest_recommendations(panel, movies)).first()
    assert summary.compared > 100 and summary.prediction_error < summary.title_mean_error
    assert 0 < summary.recommended_share < 1


def test_repeated_ratings_change_nothing(spark, sf01):
    panel, movies = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("panel_ratings", "movies"))
    once = R.recommend_titles(panel, movies).toPandas()
    assert len(once)
    assert_same_rows(R.recommend_titles(panel.union(panel), movies).toPandas(), once)


def test_short_and_unknown_title_lists(spark):
    ratings = spark.createDataFrame([(1, 1, 4, 0), (1, 2, 1, 0), (2, 2, 3, 0), (3, 3, 2, 0), (4, 1, None, 0)], RATINGS)
    movies = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "movie_id long, title string")
    rows = R.title_rating_matrix(ratings, movies, ["?", "A"]).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, None, 2.5, None, None, None), (2, None, 3.0, None, None, None)]
    assert R.title_rating_matrix(ratings, movies, []).count() == 0
    with pytest.raises(ValueError):
        R.title_rating_matrix(ratings, movies, list("ABCDEF"))


def exact_offsets(pdf, penalty):
    """Titles' offsets by solving all equations at once."""
    users, titles = sorted(set(pdf.user_id)), sorted(set(pdf.title))
    size = len(users) + len(titles)
    a, b = np.eye(size) * penalty, np.zeros(size)
    mean = pdf.rating.mean()
    for row in pdf.itertuples():
        both = [users.index(row.user_id), len(users) + titles.index(row.title)]
        a[np.ix_(both, both)] += 1
        b[both] += row.rating - mean
    return {t: mean + x for t, x in zip(titles, np.linalg.solve(a, b)[len(users):])}


def test_adjusted_ratings_solve_their_equations(spark, data_root):
    ratings, movies = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("ratings", "movies"))
    got = {r.title: r.adjusted_rating for r in R.adjusted_title_ratings(ratings, movies).collect()}
    rated = ratings.join(movies, "movie_id").filter("rating is not null").select("user_id", "title", "rating").toPandas()
    want = exact_offsets(rated, R.OFFSET_PENALTY)
    assert got.keys() == want.keys() and max(abs(got[t] - want[t]) for t in want) < 5e-4
    counts = {r.title: r.rating_count for r in R.adjusted_title_ratings(ratings, movies).collect()}
    assert counts == rated.groupby("title").size().to_dict()


def test_equal_ratings_are_not_adjusted(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "movie_id long, title string")
    ratings = spark.createDataFrame([(u, m, 3, 0) for u in range(4) for m in (1, 2)], RATINGS)
    assert {r.adjusted_rating for r in R.adjusted_title_ratings(ratings, movies).collect()} == {3.0}
    assert R.adjusted_title_ratings(ratings.filter(F.lit(False)), movies).collect() == []


def test_users_stay_in_place_while_offsets_settle(spark, monkeypatch, capsys):
    movies = spark.createDataFrame([(m, f"T{m}") for m in range(9)], "movie_id long, title string")
    ratings = spark.createDataFrame([(u, m, 1 + (u * m + u) % 5, 0) for u in range(40) for m in range(9) if (u + m) % 3], RATINGS)
    plans, cut = [], R.cut_lineage

    def explained(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return cut(df)

    monkeypatch.setattr(R, "cut_lineage", explained)
    assert R.adjusted_title_ratings(ratings, movies).count() == 9
    assert len(plans) > 3 and not any("Exchange hashpartitioning(user_id" in p for p in plans)
