"""Load rating-export archives as they land, each exactly once.

Every micro-batch of newly landed archives is expanded and loaded with the
same rules as the batch load.  The output tables are partitioned by archive
path and written with dynamic partition overwrite, so a batch replayed after
a failure replaces its own archives' rows; the checkpoint makes a restart
skip archives already committed.  In production the stream is a
``binaryFile`` source over the landing folder, which yields the same
(path, modification_time, length, content) rows as the dataset_files table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinewire.plans.exports import load_staged_lines, read_counts, stage_lines
from cinewire.sources.tables import DATASET_FILES_SCHEMA
from cinewire.streaming.runner import start, table_stream
from cinewire.workspace import join_path, new_run_dir


def binary_file_stream(spark: SparkSession, landing: str, file_glob: str = "*.zip") -> DataFrame:
    """Zip archives landing under ``landing`` (recursively) as a stream of file rows."""
    return (spark.readStream.format("binaryFile").option("pathGlobFilter", file_glob)
            .option("recursiveFileLookup", "true").load(landing))


def stream_rating_exports(spark: SparkSession, files_stream: DataFrame, out_dir: str,
                          trigger: dict | None = None, wait: bool = True):
    """Expand, validate and load every arriving archive into the tables under ``out_dir``/tables."""
    tables = join_path(out_dir, "tables")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        lines = stage_lines(spark, batch, join_path(out_dir, "stage", str(batch_id)))
        load_staged_lines(spark, lines, tables)

    return start(files_stream.writeStream.foreachBatch(process), out_dir, trigger, wait)


def stream_rating_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "rating-exports-stream")
    stream = table_stream(spark, folder, "dataset_files", DATASET_FILES_SCHEMA)
    stream_rating_exports(spark, stream, out)
    return read_counts(spark, join_path(out, "tables"))
