"""Table locations and schemas.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder;
a job receives the folder and reads only the tables (and, through Catalyst's
column pruning, only the columns) it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinewire.workspace import join_path

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("unix_timestamp", T.LongType()),
])

ARTICLE_FEED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ticker_pos", T.LongType()),
    T.StructField("source_pos", T.LongType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

WEB_PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DATASET_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SENTIMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("article_text", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("processed_date", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when nothing is there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
