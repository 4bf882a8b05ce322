"""Jobs over landed rating-export archives: listing, scanning, quarantine and loading.

The load expands every archive once into a staged table of split lines (the
only Python step), then derives the users, movies, ratings and quarantine
tables and the per-member counts from the staged lines with Spark
expressions.  Every output table is partitioned by archive path and written
with dynamic partition overwrite, so loading the same archives again
replaces their rows instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinewire.sources.exports import (
    LINES_SCHEMA, export_lines, export_members, member_counts, rejected_lines, typed_records)
from cinewire.sources.tables import path_exists, read_table
from cinewire.workspace import cut_lineage, join_path, new_run_dir

OUTPUT_TABLES = {"u.user": "users", "u.item": "movies", "u.data": "ratings"}
COUNTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


def scan_export_users(dataset_files: DataFrame) -> DataFrame:
    """Valid u.user lines of every archive as typed user rows with path and line number."""
    return typed_records(export_lines(dataset_files), "u.user")


def scan_export_movies(dataset_files: DataFrame) -> DataFrame:
    """Valid u.item lines of every archive as typed movie rows with 19 genre flags."""
    return typed_records(export_lines(dataset_files), "u.item")


def scan_export_ratings(dataset_files: DataFrame) -> DataFrame:
    """Valid u.data lines of every archive as typed rating rows."""
    return typed_records(export_lines(dataset_files), "u.data")


def export_line_rejects(dataset_files: DataFrame) -> DataFrame:
    """Lines of the three members that are not valid records."""
    return rejected_lines(export_lines(dataset_files))


def write_by_archive(spark: SparkSession, rows: DataFrame, loaded: DataFrame, path: str) -> None:
    """Write rows partitioned by archive path in place of all earlier rows of the ``loaded`` archives.

    Only partitions with new rows are overwritten.  So where an earlier load left rows
    of an archive that has none now, one row with ``line_no`` 0 and no values takes their place.
    """
    if path_exists(spark, path):
        paths = spark.read.schema("path string").option("basePath", path).parquet(path).distinct()
        emptied = paths.join(loaded, "path", "left_semi").join(rows.select("path").distinct(), "path", "left_anti")
        emptied = cut_lineage(emptied.withColumn("line_no", F.lit(0).cast(rows.schema["line_no"].dataType)))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("path").parquet(path))


def load_staged_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Write the tables derived from staged ``lines`` under ``out_dir``."""
    loaded = lines.select("path").distinct()
    for kind, name in OUTPUT_TABLES.items():
        write_by_archive(spark, typed_records(lines, kind), loaded, join_path(out_dir, name))
    write_by_archive(spark, rejected_lines(lines), loaded, join_path(out_dir, "rejects"))
    (member_counts(lines).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("path").parquet(join_path(out_dir, "member_counts")))


def read_loaded(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The loaded rows of ``users``, ``movies``, ``ratings`` or ``rejects``."""
    return spark.read.parquet(join_path(out_dir, name)).filter("line_no > 0")


def stage_lines(spark: SparkSession, dataset_files: DataFrame, stage: str | None = None) -> DataFrame:
    """Expand every archive once (requiring all three members) into a staged lines table."""
    stage = stage or new_run_dir(spark, "export-lines")
    export_lines(dataset_files, require_all=True).write.mode("overwrite").parquet(stage)
    return spark.read.schema(LINES_SCHEMA).parquet(stage)


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-archive, per-member line counts written by a load."""
    path = join_path(out_dir, "member_counts")
    if not path_exists(spark, path):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).option("basePath", path).parquet(path).select(
        *COUNTS_SCHEMA.fieldNames())


def load_rating_exports(spark: SparkSession, dataset_files: DataFrame, out_dir: str) -> DataFrame:
    """Load all archives into users, movies, ratings and rejects under ``out_dir``; return the counts.

    The tables carry ``path`` and ``line_no`` of every row.  An unreadable
    archive or one missing a member fails the job before anything is written.
    """
    lines = stage_lines(spark, dataset_files)
    load_staged_lines(spark, lines, out_dir)
    return read_counts(spark, out_dir)


# ---------------------------------------------------------------- jobs over a folder

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dataset_files")


def export_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_members(_files(spark, folder))


def scan_export_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_export_users(_files(spark, folder))


def scan_export_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_export_movies(_files(spark, folder))


def scan_export_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_export_ratings(_files(spark, folder))


def export_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_line_rejects(_files(spark, folder))


def load_rating_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's archives into a fresh output folder and return the counts."""
    return load_rating_exports(spark, _files(spark, folder), new_run_dir(spark, "rating-exports"))
