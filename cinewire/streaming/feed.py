"""Feed streams: running yield counts, streaming dedup and the incremental scores load.

Arrival order is (arrived_at, ticker_pos, source_pos, link_pos): files land
in arrival order, and rows inside one micro-batch are ordered by it.

The dedup and load streams keep the fingerprints they have seen in keyed state, which
the checkpoint holds.  So a batch costs what its own rows cost, however many came
before, and a batch that is replayed after a failure finds the state of its first run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cinewire.plans.feed import (
    ARTICLE_COLUMNS, Scorer, cleaned, for_every_ticker, load_candidates, mention_counts, with_fingerprint)
from cinewire.sources.scores_table import SEQ, append_rows, read_scores, rows_to_append
from cinewire.sources.tables import ARTICLE_FEED_SCHEMA, read_or_empty
from cinewire.streaming.runner import start, table_stream
from cinewire.workspace import cut_lineage, join_path, new_run_dir

ARRIVAL = ["arrived_at", *SEQ]


def stream_article_yield(spark: SparkSession, feed_stream: DataFrame, out_dir: str,
                         trigger: dict | None = None, wait: bool = True):
    """Keep ``out_dir``/article_yield equal to the distinct rows per ticker_pos and source_pos so far.

    Exact repeats are dropped by the streaming state store on ``seq``, also
    across batches and restarts.
    """
    table = join_path(out_dir, "article_yield")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    counts = (feed_stream.dropDuplicates(SEQ).groupBy("ticker_pos", "source_pos")
              .agg(F.count(F.lit(1)).alias("articles")))
    return start(counts.writeStream.outputMode("complete").foreachBatch(publish), out_dir, trigger, wait)


YIELD_SCHEMA = "ticker_pos long, source_pos long, articles long"


def stream_ticker_mentions(feed_stream: DataFrame, tickers: DataFrame, out_dir: str,
                           trigger: dict | None = None, wait: bool = True):
    """Keep ``out_dir``/ticker_mentions equal to ``ticker_mentions`` over all rows so far.

    Mentions seen before (of the same ``seq``, also in earlier batches) and the
    counts per ticker live in the streaming state; the counts are published
    after every batch.
    """
    table = join_path(out_dir, "ticker_mentions")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # All counts are read before the join, which need not read them all.
        for_every_ticker(tickers, cut_lineage(batch)).write.mode("overwrite").parquet(table)

    counts = mention_counts(feed_stream, tickers)
    return start(counts.writeStream.outputMode("complete").foreachBatch(publish), out_dir, trigger, wait)


def first_seen(feed_stream: DataFrame) -> DataFrame:
    """The cleaned rows of a feed stream whose fingerprint their ticker had in no earlier row.

    Null tickers count as one.  Of the rows in one batch, the first in arrival order stays.
    """
    rows = with_fingerprint(cleaned(feed_stream.select(*ARTICLE_COLUMNS, "arrived_at")))
    kept = rows.drop("fingerprint").schema

    def first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        state.update((True,))
        best = None
        for batch in batches:
            row = batch.sort_values(ARRIVAL).head(1)
            if best is None or tuple(row[ARRIVAL].iloc[0]) < tuple(best[ARRIVAL].iloc[0]):
                best = row
        yield best[kept.names]

    return rows.groupBy("ticker", "fingerprint").applyInPandasWithState(
        first, kept, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def stream_clean_dedup(feed_stream: DataFrame, out_dir: str, trigger: dict | None = None, wait: bool = True):
    """Write to ``out_dir``/kept each arriving row whose (ticker, fingerprint) was not seen earlier."""
    writer = first_seen(feed_stream).writeStream.format("parquet").option("path", join_path(out_dir, "kept"))
    return start(writer, out_dir, trigger, wait)


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows kept by ``stream_clean_dedup`` so far."""
    return read_or_empty(spark, join_path(out_dir, "kept"), ARTICLE_FEED_SCHEMA).select(*ARTICLE_COLUMNS)


def ingest_feed_stream(spark: SparkSession, feed_stream: DataFrame, table: str, out_dir: str,
                       scorer: Scorer | None = None, trigger: dict | None = None, wait: bool = True):
    """Append each arriving article whose title is new to the scores ``table``.

    Per batch: drop rows whose (ticker, fingerprint) appeared earlier in the
    stream, drop null tickers and titles, keep the first row per title in
    arrival order, drop titles already stored, and append the rest with ids
    continuing from the stored maximum in arrival order.  The load time is the
    latest arrival time among the batch's new rows.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(batch)
        if new.isEmpty():
            return
        load_time = new.agg(F.max("arrived_at")).first()[0]
        rows = rows_to_append(load_candidates(new, scorer), read_scores(spark, table), load_time, ARRIVAL)
        append_rows(spark, rows, table)

    return start(first_seen(feed_stream).writeStream.foreachBatch(process), out_dir, trigger, wait)


# ---------------------------------------------------------------- jobs over a folder

def feed_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "article_feed", ARTICLE_FEED_SCHEMA)


def stream_article_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "article-yield-stream")
    stream_article_yield(spark, feed_file_stream(spark, folder), out)
    return spark.read.schema(YIELD_SCHEMA).parquet(join_path(out, "article_yield"))


def stream_clean_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "clean-dedup-stream")
    stream_clean_dedup(feed_file_stream(spark, folder), out)
    return read_kept(spark, out)


MENTIONS_SCHEMA = "ticker string, ticker_pos long, mentions long, filed_elsewhere long"


def stream_ticker_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "ticker-mentions-stream")
    tickers = spark.read.parquet(join_path(folder, "tickers.parquet"))
    stream_ticker_mentions(feed_file_stream(spark, folder), tickers, out)
    return spark.read.schema(MENTIONS_SCHEMA).parquet(join_path(out, "ticker_mentions"))
