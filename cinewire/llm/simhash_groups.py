"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits: a bit is set when more than half of the document's
word shingles have it set in their hash.  Two fingerprints link when they
differ in at most ``max_distance`` bits, and documents joined by any chain of
links form a group.

Finding the links: the 64 bits are cut into blocks, and two fingerprints that
differ in at most ``max_distance`` bits agree in all but ``max_distance``
blocks.  Every distinct fingerprint therefore goes to one shard for each
choice of blocks left out, keyed by the bits of the others, and every link
meets in a shard.  Each shard is searched with a BK-tree: a node's children
are keyed by their Hamming distance to it, and a search follows only the
edges within the radius.  With eight blocks and two bits a shard has 16 free
bits, so no tree exceeds 65,536 nodes whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.text_batches import utf8_texts
from cinewire.llm.names import unused
from cinewire.operators.components import connected_components
from cinewire.workspace import cut_lineage, new_run_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text shorter than one shingle is a single shingle of all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[width - 1:].tolist())],
                      dtype="<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Add each row's fingerprint of ``text`` as a long (the unsigned value's two's complement).

    An existing column called ``name`` is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in utf8_texts(batch.column("text"))]
            yield batch.append_column(name, pa.array(np.array(prints, np.uint64).view(np.int64)))

    docs = docs.drop(name)
    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0).cast("long")).schema)


class BkTree:
    """Fingerprints arranged so that a child hangs under its Hamming distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the earlier values within ``radius`` of it."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, stack = [], [self.root]
        while stack:
            other, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                near.append(other)
            stack += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        if distance:
            node[1][distance] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one shard as all its links within ``radius`` do.

    A link between two values that earlier ones connect already is left out,
    so a shard of n values gives fewer than n links.
    """
    tree, parent, links = BkTree(), {v: v for v in values}, []

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for value in values:
        for other in tree.add(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[a] = b
                links.append((value, other))
    return links


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Connect the distinct longs of column ``fingerprint`` that differ in at most ``max_distance`` bits.

    Returns (node, other) rows whose chains join exactly the fingerprints
    that chains of such links join.
    """
    masks = []
    for left_out in combinations(range(BLOCKS), max_distance):
        mask = (1 << 64) - 1
        for block in left_out:
            mask &= ~(((1 << BLOCK_BITS) - 1) << (block * BLOCK_BITS))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("shard")
    dealt = (prints.select("fingerprint", shards).select("shard.choice", "shard.bits", "fingerprint")
             .repartition("choice", "bits").sortWithinPartitions("choice", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        held = np.empty((3, 0), np.int64)
        last = False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                held = np.hstack([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
            cuts = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0)) + 1
            bounds = np.concatenate([[0], cuts, [held.shape[1]] if last else []]).astype(np.int64)
            for i in np.flatnonzero(np.diff(bounds) > 1):
                links += shard_links(held[2, bounds[i]:bounds[i + 1]].view(np.uint64).tolist(), max_distance)
            held = held[:, bounds[-1]:]
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])
                links = []

    return dealt.mapInArrow(run, "node long, other long")


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, group) for distinct fingerprints; groups are joined by chains of links.

    ``group`` is the smallest fingerprint of the group, as a signed long.
    """
    links = cut_lineage(fingerprint_links(prints, max_distance))
    stars = links.select("node", F.col("other").alias("key")).union(links.select("other", "other"))
    linked = connected_components(stars).select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    return (prints.select("fingerprint").join(linked, "fingerprint", "left")
            .select("fingerprint", F.coalesce("group", "fingerprint").alias("group")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the row's group, itself
    included; null only where no row of the group has an id.  A null or empty
    text has fingerprint 0 and links like any other; repeated rows come back
    repeated.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    marked = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = cut_lineage(fingerprint_groups(prints, max_distance).join(prints, "fingerprint"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = grouped.select("fingerprint", "group").join(first, "group").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each group of near duplicates, the one first by ``doc_id``, with all its columns.

    A null ``doc_id`` comes before all others, and of rows with equal ids the first in
    the table stays.  Null and empty texts are copies of one another, and so are repeated
    rows.  Columns may have any names; none is changed.

    Texts are read once: the rows are written with their fingerprints, the rows to keep
    are chosen from ids and fingerprints alone, and only those are fetched whole.
    """
    spark = docs.sparkSession
    mark, group, place = unused(docs, "fingerprint"), unused(docs, "group"), unused(docs, "place")
    path = new_run_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle_words, mark).withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = cut_lineage(marked.select(F.col(mark).alias("fingerprint")).distinct())
    groups = fingerprint_groups(prints, max_distance).toDF(mark, group)
    first = (marked.select(mark, F.struct("doc_id", place).alias("row")).join(groups, mark)
             .groupBy(group).agg(F.min("row").alias("row")).select(F.col("row")[place].alias(place)))
    return marked.join(first, place, "left_semi").select(*docs.columns)


def hex_fingerprint(value) -> F.Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
