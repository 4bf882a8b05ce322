"""Cutting documents into shards along a Hilbert curve through several of their properties.

Files sorted by one column can only be skipped by conditions on that column.  Here
each chosen column is quantised into bins of about equally many rows, the bins of a
row are its coordinates, and rows are sorted by where a Hilbert curve passes through
them.  The curve never jumps, so a run of rows along it covers a small box of values in
every column, and the file statistics of Parquet rule most shards out for a condition
on any of them.

Runs are cut where the size of the rows before comes nearest to equal shares.
Everything is a built-in Spark expression.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.operators.relational import number_rows

SHARDS = 16
BITS = 5
# At least this many blocks of rows for each part are weighed to find the cuts in a large table.
BLOCKS_PER_PART = 512


def hilbert_steps(dimensions: int) -> list[tuple[int, int]]:
    """(digit, next state) for each state of the curve and cell met in it, in the order state, cell.

    The curve goes through the ``2 ** dimensions`` cells of a cube in the order of
    their Gray code, and in the same way through the cells of each cell.  Its state
    is the corner where it enters a cube and the axis along which it crosses it.
    """
    cells = 1 << dimensions
    digits = {digit ^ digit >> 1: digit for digit in range(cells)}

    def turned(corner: int, by: int) -> int:
        by %= dimensions
        return (corner << by | corner >> dimensions - by) & cells - 1

    steps = []
    for corner in range(cells):
        for axis in range(dimensions):
            for cell in range(cells):
                digit = digits[turned(cell ^ corner, -axis - 1)]
                even = max(digit - 1, 0) // 2 * 2
                odd = max(digit - 1, 0) | 1 if digit else 0
                ones = (odd ^ odd + 1).bit_length() - 1
                steps.append((digit, (corner ^ turned(even ^ even >> 1, axis + 1)) * dimensions
                              + (axis + ones + 1) % dimensions))
    return steps


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Where the curve passes through a point, whose coordinates are whole numbers of ``bits`` bits."""
    cells = 1 << len(coordinates)
    digits, states = (F.array(*map(F.lit, column)) for column in zip(*hilbert_steps(len(coordinates))))
    path = F.array(*[
        sum((F.shiftright(c, level).bitwiseAND(1) * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        for level in reversed(range(bits))])
    return F.aggregate(
        path, F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state")),
        lambda at, cell: F.struct(
            (at["index"] * cells + F.get(digits, at["state"] * cells + cell)).alias("index"),
            F.get(states, at["state"] * cells + cell).alias("state")),
        lambda at: at["index"])


def even_cuts(placed: DataFrame, size: str, parts: int) -> list[int]:
    """The places where ``parts`` runs of rows start that share the sum of ``size`` about equally.

    ``placed`` has its rows numbered from 0 as ``place``.  Each cut but the first stands
    where the rows before it come nearest to its share.  Large tables are cut between
    blocks of rows only, so that the sums that are collected stay few.
    """
    width = placed.count() // (parts * BLOCKS_PER_PART) + 1
    blocks = (placed.groupBy(F.floor(F.col("place") / width).alias("block")).agg(F.sum(size).alias("size"))
              .orderBy("block").collect())
    before = list(accumulate((b["size"] for b in blocks), initial=0))
    cuts = [0]
    for part in range(1, parts):
        share = before[-1] * part / parts
        at = bisect_left(before, share)
        cuts.append((at - (at > 0 and share - before[at - 1] <= before[at] - share)) * width)
    return cuts


def bins(docs: DataFrame, column: str, bits: int = BITS) -> Column:
    """The number of a row's bin among ``2 ** bits`` by ``column``, with about equally many rows each.

    Equal values share a bin, and nulls are in the first one.
    """
    values = docs.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows")).filter("value is not null")
    placed = number_rows(values, ["value"], name="place")
    starts = placed.filter(F.col("place").isin(even_cuts(placed, "rows", 1 << bits)[1:])).collect()
    if not starts:
        return F.lit(0)
    edges = F.array(*[F.lit(row["value"]) for row in starts])
    return F.coalesce(F.size(F.filter(edges, lambda edge: edge <= F.col(column))), F.lit(0))


def with_shards(docs: DataFrame, dimensions: list[str], size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, a row's number in its shard from 0, to every row of ``docs``.

    ``dimensions`` are columns of any type that can be sorted, ``size`` is a column of
    whole numbers that is never null.  The sizes of two shards differ by no more than
    about the two largest rows; with fewer rows than shards, some stay empty.  Columns called
    ``shard`` and ``slot`` are replaced, all others and repeated rows are kept.  Reruns
    over the same rows agree.  Rows come in the order of the curve, so that writing the
    result with ``partitionBy("shard")`` needs no further shuffle.
    """
    index = hilbert_index([bins(docs, column) for column in dimensions])
    rows = docs.select(F.struct(*docs.columns).alias("row"), index.alias("index"), F.xxhash64(*docs.columns).alias("tie"),
                       F.col(size).alias("size"))
    placed = number_rows(rows, ["index", "tie"], name="place")
    starts = F.array(*[F.lit(cut).cast("long") for cut in even_cuts(placed, "size", shards)])
    shard = F.size(F.filter(starts, lambda start: start <= F.col("place"))) - 1
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
                         shard.alias("shard"), (F.col("place") - F.get(starts, shard)).alias("slot"))
