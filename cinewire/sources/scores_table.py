"""The scores table: insert-if-absent on a unique title, with increasing ids.

The table is a Parquet dataset.  A load appends only rows whose title is not
stored yet and keeps the lowest-``seq`` row of each new title; ids continue
from the largest stored id in ``seq`` order.  New rows are first written to
a staging folder and only then appended, so the appended rows can be read
back after the table has changed.  One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.operators.relational import first_rows, number_rows
from cinewire.sources.replacement import current_path, restore_interrupted
from cinewire.sources.tables import SENTIMENT_SCHEMA, path_exists, read_or_empty
from cinewire.workspace import cut_lineage, join_path, new_run_dir

SEQ = ["ticker_pos", "source_pos", "link_pos"]
SCORE_COLUMNS = [f.name for f in SENTIMENT_SCHEMA.fields]


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows; a table that does not exist yet reads as empty."""
    return read_or_empty(spark, current_path(spark, table), SENTIMENT_SCHEMA)


def load_time_column(load_time: datetime | str | Column | None) -> Column:
    """The processed_date of a load: the given time, or now to the second."""
    if load_time is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(load_time, Column):
        return load_time.cast("timestamp")
    return F.lit(load_time).cast("timestamp")


def new_titles(candidates: DataFrame, stored: DataFrame, order: Sequence[str] = SEQ) -> DataFrame:
    """Candidates whose title is not stored, keeping the first row of each title by ``order``."""
    first = first_rows(candidates, ["title"], order, candidates.columns)
    return first.join(stored.select("title"), "title", "left_anti")


def rows_to_append(candidates: DataFrame, stored: DataFrame, load_time, order: Sequence[str] = SEQ,
                   ) -> DataFrame:
    """The rows a load would append, numbered from the largest stored id plus one.

    ``candidates`` carry ticker, title, text, url, sentiment_score and the
    ``order`` columns; rows with a null ticker or title must already be gone.
    """
    fresh = new_titles(cut_lineage(candidates), stored, order)
    max_id = stored.agg(F.max("id")).first()[0]
    start = (max_id or 0) + 1
    numbered = number_rows(fresh, order, start=start, name="id")
    return numbered.select(
        "id", "ticker", "title", F.col("text").alias("article_text"),
        F.col("url").alias("source_url"), F.col("sentiment_score").cast("double").alias("sentiment_score"),
        load_time_column(load_time).alias("processed_date"))


def append_rows(spark: SparkSession, rows: DataFrame, table: str, stage: str | None = None) -> DataFrame:
    """Stage ``rows``, append them to ``table`` and return the staged rows.

    Nothing is written to the table when there are no rows, so an empty load
    leaves even a missing table missing.  Write errors propagate.
    """
    stage = stage or new_run_dir(spark, "scores-stage")
    rows.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(SENTIMENT_SCHEMA).parquet(stage)
    if not staged.isEmpty():
        restore_interrupted(spark, table)
        staged.write.mode("append").parquet(table)
    return spark.read.schema(SENTIMENT_SCHEMA).parquet(stage)


def insert_if_absent(spark: SparkSession, candidates: DataFrame, table: str, load_time=None,
                     order: Sequence[str] = SEQ, stage: str | None = None) -> DataFrame:
    """Append the candidates whose title is new to ``table``; return the appended rows."""
    stored = read_scores(spark, table)
    rows = rows_to_append(candidates, stored, load_time, order)
    return append_rows(spark, rows, table, stage)


def snapshot_table(spark: SparkSession, source: str, dest_root: str) -> str:
    """Copy a stored scores table into ``dest_root`` so a load can append to the copy."""
    dest = join_path(dest_root, "sentiment_scores")
    if path_exists(spark, source):
        spark.read.schema(SENTIMENT_SCHEMA).parquet(source).write.parquet(dest)
    return dest
