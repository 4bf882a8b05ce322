"""Per-title rating statistics and the top-rated list, kept current as rating rows arrive.

Ratings join the static movies table on arrival and are summed per title in
the streaming state store (checkpointed), so a restart resumes without
counting a row twice.  Late rows count like any other: there is no window.
After every micro-batch the complete per-title table (one row per title) is
written over the previous one, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.functions.numeric import safe_ratio
from cinewire.plans.ratings import MIN_RATINGS, TOP_RATED_K
from cinewire.sources.tables import RATINGS_SCHEMA, read_table
from cinewire.streaming.runner import start, table_stream
from cinewire.workspace import join_path, new_run_dir


STATS_SCHEMA = "title string, mean_rating double, rating_count long"


def _title_sums(ratings_stream: DataFrame, movies: DataFrame) -> DataFrame:
    joined = ratings_stream.select("movie_id", "rating").join(movies.select("movie_id", "title"), "movie_id")
    return joined.groupBy("title").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("rating_count"))


def _stats(batch: DataFrame) -> DataFrame:
    return batch.select("title", safe_ratio(F.col("_sum"), F.col("rating_count")).alias("mean_rating"),
                        "rating_count")


def stream_title_stats(spark: SparkSession, ratings_stream: DataFrame, movies: DataFrame, out_dir: str,
                       trigger: dict | None = None, wait: bool = True):
    """Keep ``out_dir``/title_stats equal to the per-title mean and count of all rows so far."""
    table = join_path(out_dir, "title_stats")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _stats(batch).write.mode("overwrite").parquet(table)

    writer = _title_sums(ratings_stream, movies).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, out_dir, trigger, wait)


def stream_top_rated(spark: SparkSession, ratings_stream: DataFrame, movies: DataFrame, out_dir: str,
                     min_count: int = MIN_RATINGS, k: int = TOP_RATED_K, trigger: dict | None = None,
                     wait: bool = True):
    """Publish the current top-k list to ``out_dir``/top_rated after every micro-batch."""
    table = join_path(out_dir, "top_rated")

    def publish(batch: DataFrame, batch_id: int) -> None:
        top = (_stats(batch).filter(F.col("rating_count") >= min_count)
               .orderBy(F.desc("mean_rating"), F.asc("title")).limit(k))
        top.write.mode("overwrite").parquet(table)

    writer = _title_sums(ratings_stream, movies).writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, out_dir, trigger, wait)


def stream_title_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's ratings file through the per-title statistics and return the final table."""
    out = new_run_dir(spark, "title-stats-stream")
    stream = table_stream(spark, folder, "ratings", RATINGS_SCHEMA)
    stream_title_stats(spark, stream, read_table(spark, folder, "movies"), out)
    return spark.read.schema(STATS_SCHEMA).parquet(join_path(out, "title_stats"))


def stream_top_rated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's ratings file through the top-rated list and return the final list."""
    out = new_run_dir(spark, "top-rated-stream")
    stream = table_stream(spark, folder, "ratings", RATINGS_SCHEMA)
    stream_top_rated(spark, stream, read_table(spark, folder, "movies"), out)
    return spark.read.schema(STATS_SCHEMA).parquet(join_path(out, "top_rated"))
