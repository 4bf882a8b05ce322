"""Joining a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.workspace import cut_lineage

BROADCAST_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` and mark it for broadcasting if it has at most ``max_rows`` rows.

    A larger table is returned unmarked, and Spark joins it by shuffling.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else df
