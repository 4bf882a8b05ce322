"""The command-line runner writes a job's result as Parquet."""

import os

from cinewire.__main__ import main
from cinewire.plans import ratings as R


def test_runner_writes_the_job_result(spark, sf01, scratch):
    out = os.path.join(scratch, "top")
    main(["plans.ratings.top_rated_movies", sf01, out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in R.top_rated_movies_job(spark, sf01).collect())
    assert got == want and len(got) == 20
