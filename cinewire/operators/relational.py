"""Relational building blocks: age bins, keep-first, per-group top-k, dense numbering.

The operators are written so that a single hot key (one movie, one ticker,
one title holding a large share of the rows) never lands whole in one task:
selection of "the first row per group" is a partial aggregate that Spark
combines map-side, and the row it selects is fetched back with a join whose
key includes the row's unique order columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.workspace import cut_lineage

# Right-closed age bins of the demographic reports: (lower bound excluded, upper bound, label).
AGE_BINS = [(19, 25, "20-25"), (25, 35, "26-35"), (35, 45, "36-45")]
# Label of the open last bin, ages above 45.
OLDEST_AGE_GROUP = "46+"
AGE_GROUP_LABELS = [label for _, _, label in AGE_BINS] + [OLDEST_AGE_GROUP]


def age_group(age: Column) -> Column:
    """Right-closed age bins; null for a null age or one of 19 or less."""
    expr = F.when(age <= AGE_BINS[0][0], F.lit(None).cast("string"))
    for _, upper, label in AGE_BINS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.when(age > AGE_BINS[-1][1], F.lit(OLDEST_AGE_GROUP))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               descending: bool = False) -> DataFrame:
    """Keep, for each ``keys`` group, the row that is first by ``order``.

    ``order`` must identify a row uniquely within its group and hold no
    nulls.  Null keys form a group of their own.  The winner of each group is
    found by a min (or max) aggregate over a struct of the order columns,
    which Spark pre-aggregates map-side, so a hot group costs one row per map
    task in the shuffle; the winning rows are then fetched with a semi join
    on the group key plus the order columns, a nearly unique key.
    """
    keys, order = list(keys), list(order)
    pick = F.max if descending else F.min
    winners = (df.groupBy(*keys)
               .agg(pick(F.struct(*order)).alias("_first"))
               .select(*keys, *[F.col("_first")[c].alias(c) for c in order]))
    return df.join(winners, _null_safe_on(df, winners, keys + order), "left_semi")


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
               descending: bool = False) -> DataFrame:
    """Keep, for each ``keys`` group, the ``carry`` columns of the row first by ``order``.

    One aggregate does it: the min (or max) of a struct whose leading fields
    are the order columns, so the winner of a group is decided by ``order``
    and the carried columns ride along.  Spark combines it map-side, so a
    hot group ships one row per map task; exact copies of a row collapse on
    their own, and null keys form their own group.  ``order`` must be unique
    within a group up to copies and hold no nulls.
    """
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in keys and c not in order]
    pick = F.max if descending else F.min
    won = df.groupBy(*keys).agg(pick(F.struct(*order, *carry)).alias("_first"))
    return won.select(*keys, *[F.col("_first")[c].alias(c) for c in order + carry])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each ``keys`` group by ``order`` (ties must be broken by ``order``).

    Spark plans this as a group-limited window, so each group is cut to ``k``
    rows before the full window is computed.  Use it on inputs whose groups
    are bounded (aggregated rows, a capped list of candidates).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int = 0,
                name: str = "id", partitions: int | None = None) -> DataFrame:
    """Add consecutive numbers ``start, start+1, ...`` following ``order`` over the whole frame.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on ``order``, sorted inside each partition and
    checkpointed; each row's number is its position in its partition plus
    the number of rows in all earlier partitions.  Only the per-partition
    counts (one row per partition) are broadcast.  ``order`` must be unique
    and non-null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    placed = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_offset"))
