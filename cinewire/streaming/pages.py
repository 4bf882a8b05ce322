"""Article extraction as fetches arrive, one current extraction per article URL.

Each micro-batch keeps the latest usable fetch of every URL in the batch and extracts
it with its source's container class.  The articles table has one row per URL.  It is
dealt into buckets by URL, and a batch merges its rows into the buckets they belong to
and rewrites only those.  An error fetch changes nothing, and a batch that is replayed
merges the same rows into the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinewire.plans.crawl import article_columns, source_of_urls
from cinewire.sources.pages import resolve_pages
from cinewire.sources.tables import WEB_PAGES_SCHEMA, path_exists, read_table
from cinewire.streaming.runner import start, table_stream
from cinewire.workspace import cut_lineage, join_path, new_run_dir

# Parts of the articles table that are rewritten on their own.
BUCKETS = 64
ARTICLE_COLUMNS = ["url", "fetched_at", "source_pos", "has_container", "title", "text"]
TABLE_SCHEMA = ("url string, fetched_at timestamp, source_pos long, has_container boolean, title string, "
                "text string, bucket int")


def upsert_articles(spark: SparkSession, new: DataFrame, table: str) -> None:
    """Put the rows of ``new``, one per URL, into the articles table where they are later than what it has."""
    new = cut_lineage(new.select(*ARTICLE_COLUMNS, F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int").alias("bucket")))
    if path_exists(spark, table):
        stored = spark.read.schema(TABLE_SCHEMA).parquet(table).join(
            F.broadcast(new.select("bucket").distinct()), "bucket", "left_semi")
        both = stored.unionByName(new).groupBy("bucket", "url").agg(
            F.max_by(F.struct(*ARTICLE_COLUMNS[1:]), "fetched_at").alias("latest"))
        # The merged rows are read from the table, so they are written elsewhere before they replace their buckets.
        new = cut_lineage(both.select("url", "latest.*", "bucket"))
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))


def stream_extract_pages(spark: SparkSession, pages_stream: DataFrame, sources: DataFrame, out_dir: str,
                         trigger: dict | None = None, wait: bool = True):
    """Keep ``out_dir``/articles at the extraction of the latest usable fetch of every known-source URL."""
    def process(batch: DataFrame, batch_id: int) -> None:
        latest = resolve_pages(batch).select("url", "fetched_at", "html").join(source_of_urls(batch, sources), "url")
        upsert_articles(spark, article_columns(latest), join_path(out_dir, "articles"))

    return start(pages_stream.writeStream.foreachBatch(process), out_dir, trigger, wait)


def current_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current extraction of every URL whose latest usable page has its source's container."""
    table = join_path(out_dir, "articles")
    if not path_exists(spark, table):
        return spark.createDataFrame([], "url string, source_pos long, title string, text string")
    return (spark.read.schema(TABLE_SCHEMA).parquet(table).filter("has_container")
            .select("url", "source_pos", "title", "text"))


def stream_extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "extract-pages-stream")
    stream = table_stream(spark, folder, "web_pages", WEB_PAGES_SCHEMA)
    stream_extract_pages(spark, stream, read_table(spark, folder, "news_sources"), out)
    return current_articles(spark, out)
