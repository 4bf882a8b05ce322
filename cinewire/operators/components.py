"""Connected components of rows linked through shared keys.

Rows and keys form a bipartite graph: every row is joined to each of its
keys, so a key shared by many rows is one star, never all of its pairs.
Labels start as the row ids and spread by alternating "min over the rows of
a key" and "min over the keys of a row", each a grouped min that Spark
pre-aggregates map-side, plus a pointer-jumping step (a row takes its
label's label) that shortens long chains.  Labels are checkpointed each
round, and the loop stops when no label changes; the component label is
the smallest row id in the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.workspace import cut_lineage


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node long, key) memberships -> (node, component): the smallest node id of its component."""
    edges = cut_lineage(memberships.select(node, key).dropDuplicates([node, key]))
    labels = cut_lineage(edges.select(node).distinct().withColumn("label", F.col(node)))
    while True:
        key_labels = (edges.join(labels, node).groupBy(key).agg(F.min("label").alias("label")))
        spread = (edges.join(key_labels, key).groupBy(node).agg(F.min("label").alias("label")))
        parent = spread.select(F.col(node).alias("_p"), F.col("label").alias("_pl"))
        jumped = (spread.join(parent, spread["label"] == parent["_p"], "left")
                  .select(node, F.least("label", F.coalesce("_pl", "label")).alias("label")))
        new_labels = cut_lineage(jumped)
        changed = (new_labels.join(labels.withColumnRenamed("label", "_old"), node)
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
