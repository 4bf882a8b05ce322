"""How many tokens documents have, and what any context limit would keep of them.

Documents are aggregated to an exact histogram of their encoded length.  Sums
over the lengths from each one up then answer, for every limit at once, how
many documents fit, how many tokens they hold, how many remain when longer
documents are cut, and at which quantile the limit lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.encoding import encoder
from cinewire.llm.text_batches import utf8_texts
from cinewire.workspace import cut_lineage

# Lengths are summed in ranges of this many, so that no task needs all lengths.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, n_docs): how many rows of ``docs`` encode to each length.

    ``tokenizer`` is the path of a tokenizers file, readable on every worker.
    Null and empty texts have length 0; repeated rows count each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            sizes = [len(encode(t)) for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return (docs.select("text").mapInArrow(run, "n_tokens long")
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length as a context limit, what it keeps of the documents.

    Returns (max_tokens, n_docs of exactly that length, docs_within,
    docs_longer, tokens_within: tokens of the documents that fit,
    tokens_truncated: tokens left when longer documents are cut at the limit,
    share_within: the quantile of the limit).  Between two lengths all but
    ``tokens_truncated`` stay as at the lower one, and it grows by
    ``docs_longer`` for each token.  An empty histogram gives no rows.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    bins = cut_lineage(histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE)))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (bins.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
              .select("range", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above")))
    totals = bins.agg(F.sum("n_docs").alias("all_docs"), F.sum(tokens).alias("all_tokens")).first()
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    all_docs, all_tokens = F.lit(totals["all_docs"]), F.lit(totals["all_tokens"])
    return (bins.join(ranges, "range")
            .select("n_tokens", "n_docs", docs_longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"))
            .select(F.col("n_tokens").alias("max_tokens"), "n_docs",
                    (all_docs - F.col("docs_longer")).alias("docs_within"), "docs_longer",
                    (all_tokens - F.col("tokens_longer")).alias("tokens_within"),
                    (all_tokens - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer"))
                    .alias("tokens_truncated"),
                    ((all_docs - F.col("docs_longer")) / all_docs).alias("share_within")))
