"""The ratings reports agree with their SQL statement run in DuckDB."""

import pytest

from cinewire.plans import ratings as R
from cinewire.plans import ratings_sql as S
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (R.mean_age_by_occupation_job, S.MEAN_AGE_BY_OCCUPATION_SQL),
    (R.age_groups_job, S.AGE_GROUPS_SQL),
    (R.title_rating_stats_job, S.TITLE_RATING_STATS_SQL),
    (R.top_rated_movies_job, S.TOP_RATED_MOVIES_SQL),
    (R.movie_genres_job, S.MOVIE_GENRES_SQL),
    (R.top_rated_by_genre_job, S.TOP_RATED_BY_GENRE_SQL),
    (R.top_rated_by_group_job, S.TOP_RATED_BY_GROUP_SQL),
    (R.genre_counts_by_group_job, S.GENRE_COUNTS_BY_GROUP_SQL),
    (R.top_genre_by_group_job, S.TOP_GENRE_BY_GROUP_SQL),
    (R.top_genre_by_group_with_empty_job, S.TOP_GENRE_BY_GROUP_WITH_EMPTY_SQL),
    (R.user_title_ratings_job, S.USER_TITLE_RATINGS_SQL),
    (R.co_raters_with_target_job, S.CO_RATERS_WITH_TARGET_SQL),
    (R.target_correlations_job, S.TARGET_CORRELATIONS_SQL),
    (R.similar_movies_job, S.SIMILAR_MOVIES_SQL),
    (R.similar_movies_with_strength_job, S.SIMILAR_MOVIES_WITH_STRENGTH_SQL),
    (R.movie_pair_similarity_job, S.MOVIE_PAIR_SIMILARITY_SQL),
    (R.similar_movies_all_job, S.SIMILAR_MOVIES_ALL_SQL),
    (R.orphan_ratings_job, S.ORPHAN_RATINGS_SQL),
    (R.shared_movie_titles_job, S.SHARED_MOVIE_TITLES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    actual = job(spark, folder).toPandas()
    expected = duck_connection(folder).execute(sql).fetchdf()
    assert_same_rows(actual, expected)
