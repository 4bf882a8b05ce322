"""Read extracted export members (u.user, u.item, u.data) as delimited text files.

For exports that were unzipped onto a shared file system, Spark's CSV reader
does the scan: Latin-1 text (``ISO-8859-1``), no header, '|' or tab
separated, double-quoted fields with doubled quotes inside, empty fields as
null, and an explicit schema so that zip codes stay text.  Malformed lines
become nulls here (``PERMISSIVE``); the archive loaders quarantine them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinewire.functions.genres import GENRE_FLAGS
from cinewire.sources.tables import RATINGS_SCHEMA, USERS_SCHEMA

MOVIES_SCHEMA = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
     T.StructField("release_date", T.StringType()), T.StructField("video_release_date", T.StringType()),
     T.StructField("imdb_url", T.StringType())]
    + [T.StructField(g, T.IntegerType()) for g in GENRE_FLAGS])


def _read(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false").option("encoding", "ISO-8859-1")
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_users_file(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated user lines: user_id, age, sex, occupation, zip_code."""
    return _read(spark, path, USERS_SCHEMA, "|")


def read_movies_file(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated movie lines: id, title, dates, url and 19 genre flags."""
    return _read(spark, path, MOVIES_SCHEMA, "|")


def read_ratings_file(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating lines: user_id, movie_id, rating, unix_timestamp."""
    return _read(spark, path, RATINGS_SCHEMA, "\t")
