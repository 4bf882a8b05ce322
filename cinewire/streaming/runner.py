"""Start streaming queries and read file streams.

Every stream job takes a streaming DataFrame and a folder for its
checkpoint and outputs.  By default a job processes everything available
and stops (``availableNow``), which is how a scheduled run or a test drives
it; pass another trigger (for example ``{"processingTime": "1 minute"}``)
and ``wait=False`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinewire.workspace import join_path

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream; the table may be one file or a folder of part files."""
    # Braces make the path a pattern that matches it alone; streams take a single file only by a pattern.
    return file_stream(spark, join_path(folder, f"{{{name}.parquet}}"), schema)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(writer: DataStreamWriter, out_dir: str, trigger: dict | None = None,
          wait: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``out_dir``; wait for it unless told not to."""
    query = (writer.option("checkpointLocation", join_path(out_dir, "checkpoint"))
             .trigger(**(trigger or AVAILABLE_NOW)).start())
    if wait:
        query.awaitTermination()
    return query
