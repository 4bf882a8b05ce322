"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cinewire",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and Arrow enabled.

    ``shuffle_partitions`` should be sized so that one shuffle partition fits
    comfortably in executor memory at the data size being processed; AQE then
    coalesces small partitions and splits skewed join partitions at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Cap each Arrow batch sent to Python workers (zip archives, HTML pages) at 256 MiB.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(256 * 1024 * 1024),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
