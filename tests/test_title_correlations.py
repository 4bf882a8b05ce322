"""Correlations of all pairs of titles against plain numpy, and the size of what is shuffled for them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinewire.plans import ratings as R
from cinewire.plans import recommendations


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    # User 0 rates everything, and title 0 is rated by everyone.
    rows = [(u, m, rng.randint(1, 5), 0) for u in range(60) for m in range(25) if not u or not m or rng.random() < 0.4]
    rows += [(u, 90, 4, 0) for u in range(60)] + [(u, 3, 1, 1) for u in range(0, 60, 7)]
    movies = spark.createDataFrame([(m, f"T{m % 23:02}") for m in range(25)] + [(90, "Same")], "movie_id long, title string")
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, unix_timestamp long"), movies


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_pairs_match_numpy(tables):
    ratings, movies = tables
    cells = R.user_title_cells(ratings, movies).toPandas().pivot(index="user_id", columns="title", values="rating")
    want = {}
    for i, a in enumerate(cells):
        for b in list(cells)[i + 1:]:
            both = cells[[a, b]].dropna().to_numpy()
            if len(both) >= 10 and (both != both[0]).any(axis=0).all():
                want[a, b] = (len(both), np.corrcoef(both.T)[0, 1])
    got = {(r.title_a, r.title_b): (r.co_occurrence, r.score) for r in R.movie_pair_similarity(ratings, movies, 10).collect()}
    assert len(want) > 50 and got.keys() == want.keys()
    assert all(got[p][0] == want[p][0] and abs(got[p][1] - want[p][1]) < 1e-6 for p in want)


@pytest.mark.parametrize("job", [R.movie_pair_similarity, R.similar_movies_all])
def test_raters_are_not_joined_with_themselves(tables, capsys, job):
    assert not re.search(r"Join \[user_id", plan(job(*tables), capsys))


def test_predictions_are_not_shuffled_for_each_similar_title(tables, capsys):
    shuffled = r"Exchange hashpartitioning\(user_id#\d+L?, (title|number)#.*\n.*Aggregate.*partial_sum"
    assert not re.search(shuffled, plan(recommendations.recommend_titles(*tables), capsys))


def test_backtest_keeps_no_copy_of_all_predictions(tables, capsys):
    ratings, movies = tables
    cases = recommendations.backtest_recommendations(ratings, movies)
    assert not re.search(r"ExistingRDD\[.*predicted_rating", plan(cases, capsys))


def test_only_predictions_of_cases_leave_their_users(tables, capsys):
    ratings, movies = tables
    later = ratings.withColumn("unix_timestamp", F.when(F.col("movie_id") % 5 == 0, 2_000_000_000).otherwise(0))
    shuffled = r"Exchange hashpartitioning\(user_id#\d+L?, number#.*\n.*Project.*\n.*Window \[row_number"
    assert not re.search(shuffled, plan(recommendations.backtest_recommendations(later, movies), capsys))
