"""Replacing a whole Parquet table so that a failed run leaves the old one as it was.

The new rows are written beside the table first.  Then the old folder is renamed to a
version of its own and the new one takes its name.  Old versions stay, named
``<table>.before-<n>``, until their owner removes them.  If a run dies between the two
renames, the table's name is free and its latest version is whole: readers use that
(``current_path``), and the next writer gives it its name back (``restore_interrupted``).

Renames must be atomic, as they are on HDFS and local disks.  One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folders:
    """Renaming and listing on the file system that holds a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.system = self.make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.system.exists(self.make(path))

    def rename(self, path: str, to: str) -> None:
        if self.exists(to) or not self.system.rename(self.make(path), self.make(to)):
            raise OSError(f"could not rename {path} to {to}")

    def versions(self, table: str) -> list[int]:
        """The numbers of a table's old versions, in order."""
        parent = self.make(table).getParent()
        names = [f.getPath().getName() for f in self.system.listStatus(parent)] if self.system.exists(parent) else []
        start = f"{self.make(table).getName()}.before-"
        return sorted(int(name.removeprefix(start)) for name in names if name.startswith(start))


def current_path(spark: SparkSession, table: str) -> str:
    """Where the table's rows are: under its own name, or in its latest version if a replacement was cut short."""
    folders = Folders(spark, table)
    versions = [] if folders.exists(table) else folders.versions(table)
    return f"{table.rstrip('/')}.before-{versions[-1]}" if versions else table


def restore_interrupted(spark: SparkSession, table: str) -> None:
    """Give the table its name back if its replacement was cut short."""
    if (path := current_path(spark, table)) != table:
        Folders(spark, table).rename(path, table)


def replace_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Put ``rows``, which may be derived from the table itself, in place of all rows of ``table``."""
    table = table.rstrip("/")
    restore_interrupted(spark, table)
    folders = Folders(spark, table)
    new = f"{table}.new-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(new)
    if folders.exists(table):
        old = f"{table}.before-{max(folders.versions(table), default=0) + 1}"
        folders.rename(table, old)
        try:
            folders.rename(new, table)
        except Exception:
            folders.rename(old, table)
            raise
    else:
        folders.rename(new, table)
    spark.catalog.refreshByPath(table)
