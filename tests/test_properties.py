"""Properties: repartitioning changes nothing, round trips hold, and the reports stay on the JVM."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinewire.plans import feed as FD
from cinewire.plans import ratings as R
from cinewire.sources.delimited import read_movies_file, read_ratings_file, read_users_file
from cinewire.sources.exports import split_fields


def quote(field: str, sep: str) -> str:
    if sep in field or '"' in field or field.startswith('"'):
        return '"' + field.replace('"', '""') + '"'
    return field


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet='ab|\t" é', max_size=6), min_size=1, max_size=6), st.sampled_from(["|", "\t"]))
def test_split_fields_round_trip(fields, sep):
    line = sep.join(quote(f, sep) for f in fields)
    assert split_fields(line, sep) == fields


def test_feed_jobs_survive_repartitioning(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/article_feed.parquet")
    key = lambda r: (r.ticker_pos, r.source_pos, r.link_pos)
    a = sorted(FD.clean_articles(feed).collect(), key=key)
    b = sorted(FD.clean_articles(feed.repartition(13, "text")).collect(), key=key)
    assert a == b


def test_ratings_jobs_survive_repartitioning(spark, sf01):
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet")
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    a = sorted(R.similar_movies_all(ratings, movies, min_co=20).collect())
    b = sorted(R.similar_movies_all(ratings.repartition(11), movies.repartition(3), min_co=20).collect())
    assert a == b


@pytest.mark.parametrize("job", [R.mean_age_by_occupation_job, R.top_rated_movies_job, R.top_genre_by_group_job,
                                 R.similar_movies_job, FD.clean_articles_job, FD.score_articles_job])
def test_reports_have_no_python_step(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "Pivot" not in plan


def test_delimited_files_read_back(spark, sf01, scratch):
    users = spark.read.parquet(f"{sf01}/users.parquet")
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    ratings = spark.read.parquet(f"{sf01}/ratings.parquet")
    opts = {"header": "false", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "nullValue": "",
            "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    for df, name, sep, reader in [(users, "u.user", "|", read_users_file), (movies, "u.item", "|", read_movies_file),
                                  (ratings, "u.data", "\t", read_ratings_file)]:
        path = os.path.join(scratch, name)
        df.write.options(sep=sep, **opts).csv(path)
        back = reader(spark, path)
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert sorted(back.collect(), key=key) == sorted(df.collect(), key=key)
