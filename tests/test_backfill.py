"""The backfill stores what a plain loop over the runs would have stored."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cinewire.plans.backfill import first_run_day


def run_times(first, last):
    """All runs from the first at or after ``first`` to the first at or after ``last``."""
    time, times = datetime.datetime.combine(first.date(), datetime.time(19)), []
    while not times or times[-1] < last:
        if time >= first and time.weekday() < 5:
            times.append(time)
        time += datetime.timedelta(days=1)
    return times


@pytest.mark.parametrize("time,day", [
    ("2025-06-06 19:00:00", 6), ("2025-06-06 19:00:00.000001", 9), ("2025-06-07 03:00:00", 9), ("2025-06-08 23:59:59", 9),
    ("2025-06-09 00:00:00", 9), ("2025-06-09 19:00:01", 10)])
def test_first_run(spark, time, day):
    assert spark.range(1).select(first_run_day(F.lit(time).cast("timestamp"))).first()[0] == datetime.date(2025, 6, day)
