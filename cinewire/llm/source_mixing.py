"""Mixing documents of several sources to target amounts of words.

Each source gets a weighted share of the words to take, limited to
``max_repeats`` times its own size; what a limited source cannot use is
shared out again by weight.  A source's repetition rate is its target over
its size: each document is taken floor(rate) times, plus one more copy with
probability equal to the fraction, drawn from a hash of the document so that
reruns agree.

Document lengths are very uneven, so plain draws can miss the target of a
small source.  The threshold of the draw is therefore set where the words of
the documents under it come nearest to the target, read off a histogram of
the hash values of each source; it stays near the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.names import unused
from cinewire.llm.small_tables import broadcast_if_small
from cinewire.operators.relational import number_rows
from cinewire.workspace import cut_lineage

# Weights of the sources in order of name, repeating; the null source comes last.
WEIGHTS = (5, 2, 1)
TAKE = 1.5
MAX_REPEATS = 2.0
BINS = 4096
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, take: float = TAKE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size) -> the same with ``target``, the words to take of each source.

    The targets add up to ``take`` times all sizes, or to ``max_repeats``
    times them if that is less.  Sources must be distinct.
    """
    placed = number_rows(
        sizes.select("source", "source_size", F.col("source").isNull().alias("_null"),
                     F.coalesce("source", F.lit("")).alias("_name")), ["_null", "_name"], name="_place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod("_place", F.lit(len(weights))) + 1).cast("int"))
    shares = cut_lineage(placed.select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("limit")))
    total = take * (shares.agg(F.sum("source_size")).first()[0] or 0)
    full, n_full = F.lit(False), 0
    while True:
        # Words for each unit of weight among the sources below their limit; it only rises.
        left, units = shares.agg(total - F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)),
                                 F.sum(F.when(~full, F.col("weight")))).first()
        level = left / units if units else 0.0
        over = full | (F.col("weight") * level > F.col("limit"))
        n_over = shares.filter(over).count()
        if not units or n_over == n_full:
            break
        full, n_full = over, n_over
    return shares.select("source", "source_size",
                         F.when(full, F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, take: float = TAKE,
                max_repeats: float = MAX_REPEATS, seed: int = 0, name: str = "_mix") -> DataFrame:
    """Add a struct ``name`` of ``size``, ``source_size``, ``target`` and ``copies`` to each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, any of them null; a null
    text has size 0 and null is a source of its own.  All columns and
    repeated rows are kept, but for an older ``name``, which is replaced; exact
    repeats of a row share their draw.
    """
    docs = docs.drop(name)
    its_source, its_rule = unused(docs, "rule_source"), unused(docs, "rule")
    rule = F.col(its_rule)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")))), F.lit(BINS)).cast("int")
    size = word_count(F.col("text"))
    bins = cut_lineage(docs.select("source", draw.alias("bin"), size.alias("size"))
                       .groupBy("source", "bin").agg(F.sum("size").alias("size")))
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, take, max_repeats)
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target",
                           F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction"))
    # Words under each threshold 0..BINS of a source; the nearest to the wanted words decides.
    under = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    thresholds = (bins.select("source", (F.col("bin") + 1).alias("threshold"), F.sum("size").over(under).alias("words"))
                  .join(rates, F.col("source").eqNullSafe(F.col("_source"))))
    missed = F.abs(F.col("words") - F.col("fraction") * F.col("source_size"))
    rules = (thresholds.groupBy("_source", "source_size", "target", "whole")
             .agg(F.min(F.struct(missed.alias("missed"), "threshold")).alias("best"),
                  F.first(F.col("fraction") * F.col("source_size")).alias("none"))
             .select("_source", "source_size", "target", "whole",
                     F.when(F.col("none") <= F.col("best.missed"), F.lit(0))
                     .otherwise(F.col("best.threshold")).alias("threshold")))
    rules = broadcast_if_small(
        rules.select(F.col("_source").alias(its_source),
                     F.struct("source_size", "target", "whole", "threshold").alias(its_rule)))
    copies = rule["whole"] + (draw < rule["threshold"]).cast("long")
    return (docs.join(rules, F.col("source").eqNullSafe(F.col(its_source)), "left")
            .select(*docs.columns, F.struct(
                size.alias("size"), rule["source_size"].alias("source_size"), rule["target"].alias("target"),
                copies.alias("copies")).alias(name)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, take: float = TAKE,
                max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is taken, with its own columns."""
    mix, copy = unused(docs, "mix"), unused(docs, "copy")
    marked = with_copies(docs, weights, take, max_repeats, seed, mix)
    return (marked.filter(F.col(mix)["copies"] > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(mix)["copies"])))
            .select(*docs.columns))
