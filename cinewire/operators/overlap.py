"""Finding the sets that hold most of another set, without comparing all pairs.

A set that holds at least a share s of another one's n items must hold one of any
n - ceil(s * n) + 1 of them.  So each set is looked up by that many of its rarest items
only, and common items, such as phrases that all texts of a site end with, bring no
candidates.  The candidates' overlaps are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def phrases(text: Column, words: int) -> Column:
    """Numbers of the distinct runs of ``words`` words in a text with single spaces; none if it is shorter."""
    def runs(split: Column) -> Column:
        numbered = F.transform(split, lambda word, i: F.xxhash64(word, *[F.get(split, i + k) for k in range(1, words)]))
        return F.when(F.size(split) >= words, F.array_distinct(F.slice(numbered, F.lit(1), F.size(split) - (words - 1))))

    # The text is split once: an expression inside a lambda would be worked out again for every word.
    return F.when(text != "", F.get(F.transform(F.array(F.split(text, " ")), runs), F.lit(0)))


def held_sets(parts: DataFrame, wholes: DataFrame, share: float, least_holders: int = 1) -> DataFrame:
    """Pairs of a part and a whole that holds at least ``share`` of its items.

    ``parts`` has (part, part_items) and ``wholes`` (whole, whole_items): keys, and arrays
    of distinct longs.  Returns (part, whole, shared, part_size, whole_size).  Empty and
    null sets are in no pair.  Where the parts are the wholes themselves, ``least_holders``
    of 2 leaves out items that only one set has; sets are then not surely paired with themselves.
    Both frames are read several times, so they should be materialised.
    """
    def beside(df: DataFrame) -> DataFrame:
        # Spark takes arrays for short and would send these rows to every task through the driver.
        return df.hint("merge")

    held = wholes.select("whole", F.explode("whole_items").alias("item"))
    frequency = held.groupBy("item").agg(F.count("*").alias("holders")).filter(F.col("holders") >= least_holders)
    items = parts.select("part", F.size("part_items").alias("n"), F.explode("part_items").alias("item"))
    # Items without holders are the rarest; they bring no candidates, so only their number counts.
    of_part = Window.partitionBy("part")
    place = F.col("n") - F.count("*").over(of_part) + F.row_number().over(of_part.orderBy("holders", "item"))
    needed = F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1
    keys = (items.join(beside(frequency), "item").withColumn("place", place)
            .filter(F.col("place") <= needed).select("part", "item"))
    pairs = keys.join(beside(held), "item").select("part", "whole").distinct()
    counted = pairs.join(beside(parts), "part").join(beside(wholes), "whole").select(
        "part", "whole", F.size(F.array_intersect("part_items", "whole_items")).alias("shared"),
        F.size("part_items").alias("part_size"), F.size("whole_items").alias("whole_size"))
    return counted.filter(F.col("shared") >= F.col("part_size") * share - 1e-9)
