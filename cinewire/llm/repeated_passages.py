"""Removing word passages that occur more than once in a corpus.

A passage is a window of ``window_words`` consecutive words.  Almost all
windows occur once, so a count-min sketch sorts them out before anything is
grouped:

1. Every window is counted through its anchor, the smallest-hashed run of
   ``ANCHOR_WORDS`` words inside it.  Equal windows have equal anchors, so the
   count of an anchor is never below the count of a window, and neighbouring
   windows share anchors, which leaves about an eighth of the words to count.
   Each partition makes a count-min sketch of its anchors, kept as its
   non-zero cells; Spark merges the sketches by adding up equal cells.
2. Only windows whose estimate is two or more are grouped exactly, by a
   96-bit hash of their words.  The sketch can only overestimate, so no
   repeated window is lost.  Windows that a task meets twice are settled there, and
   only one of them goes on to tell the others, so a passage that fills a
   large part of the corpus makes no large group.

The cells counted twice or more are broadcast as one bit each, so their size
is fixed by ``width``.  A corpus that overfills the sketch sends more windows
to the exact step, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.text_batches import slices, utf8_texts
from cinewire.workspace import cut_lineage

WINDOW_WORDS = 35
ANCHOR_WORDS = 20
# Cells of one row of the sketch; each row becomes a bit map of width / 8 bytes.
SKETCH_WIDTH = 1 << 27
SKETCH_ROWS = 2
# Cells whose bits one task packs together.
BLOCK_CELLS = 1 << 20
# Words hashed at a time, so that a very long text needs no more memory.
PIECE_WORDS = 1 << 17
# Text looked at together, and windows written at a time.
SLICE_BYTES = 4 << 20
WRITE_WINDOWS = 1 << 16

_RANDOM = np.random.default_rng(20)
# For each of two hashes: a random number for every byte value, and an odd base.
_BYTE_VALUES = _RANDOM.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = [int(b) | 1 for b in _RANDOM.integers(1 << 62, 1 << 63, 2, dtype=np.uint64)]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2^64, from the first on."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = _POWERS[base] = np.cumprod(np.full(max(n, 1 << 16), base, np.uint64), dtype=np.uint64)
    return have


class WordRuns:
    """Hashes of runs of consecutive words in one list of words."""

    def __init__(self, words: list[bytes]):
        joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.ends = np.flatnonzero(joined == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.joined = joined

    def hashes(self, width: int, which: int) -> np.ndarray:
        """A 64-bit polynomial hash of every run of ``width`` words, from each word on."""
        sums = np.zeros(len(self.joined) + 1, np.uint64)
        base = _BASES[which]
        np.cumsum(_BYTE_VALUES[which][self.joined] * _powers(base, len(self.joined))[:len(self.joined)],
                  out=sums[1:])
        first, last = self.starts[:len(self.starts) - width + 1], self.ends[width - 1:]
        shift = _powers(pow(base, -1, 1 << 64), len(self.joined))
        value = (sums[last] - sums[first]) * shift[first]
        return value ^ (value >> np.uint64(32))


def pieces(text: bytes, window_words: int) -> Iterator[tuple[int, WordRuns]]:
    """(index of the first word, runs) for parts of a text that together hold every window once."""
    words = text.split()
    for at in range(0, len(words) - window_words + 1, PIECE_WORDS):
        yield at, WordRuns(words[at:at + PIECE_WORDS + window_words - 1])


def anchors(runs: WordRuns, window_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``anchor_words`` words, index of each window's anchor among them)."""
    grams = runs.hashes(anchor_words, 0)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window_words - anchor_words + 1)
    return grams, inside.argmin(axis=1) + np.arange(len(inside))


def cells(grams: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each hash in every row of the sketch, numbered through all rows."""
    mixed = [grams, grams * np.uint64(0x9E3779B97F4A7C15)]
    return [(m >> np.uint64(20)) % np.uint64(width) + np.uint64(row * width) for row, m in enumerate(mixed)]


def repeated_cells(texts: DataFrame, window_words: int, anchor_words: int, width: int) -> np.ndarray:
    """The merged sketch as a bit map of the cells counted at least twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = []
            for text in utf8_texts(batch.column("text")):
                for at, runs in pieces(text, window_words):
                    grams, chosen = anchors(runs, window_words, anchor_words)
                    found.append(grams[np.unique(chosen)])
            if found:
                cell, count = np.unique(np.concatenate(cells(np.concatenate(found), width)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int64)), pa.array(np.minimum(count, 2).astype(np.int32))],
                    ["cell", "count"])

    merged = texts.mapInArrow(run, "cell long, count int").groupBy("cell").agg(F.sum("count").alias("count"))
    return bit_map(merged.filter("count >= 2").select("cell"), SKETCH_ROWS * width)


def bit_map(cells: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, set at the distinct numbers in column ``cell``; the tasks pack them in blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held in zip(batch.column("block").to_pylist(), batch.column("cells")):
                bits = np.zeros(BLOCK_CELLS, np.uint8)
                bits[held.values.to_numpy()] = 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([np.packbits(bits).tobytes()])], ["block", "bits"])

    blocks = (cells.groupBy(F.floor(F.col("cell") / BLOCK_CELLS).alias("block"))
              .agg(F.collect_list(F.pmod("cell", F.lit(BLOCK_CELLS)).cast("int")).alias("cells"))
              .mapInArrow(pack, "block long, bits binary"))
    bits = np.zeros(size // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row["block"] * BLOCK_CELLS // 8
        part = np.frombuffer(row["bits"], np.uint8)[:len(bits) - at]
        bits[at:at + len(part)] = part
    return bits


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the numbers ``places`` are set in a bit map."""
    return (bits[places >> np.uint64(3)] >> (7 - (places & np.uint64(7)))) & 1 == 1


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; equal texts have the same windows, so what is found for one holds for all."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key")


def hot_windows(text: bytes, bits: np.ndarray, window_words: int, anchor_words: int,
                width: int) -> Iterator[tuple[int, WordRuns, np.ndarray]]:
    """(index of the first word, runs, window starts among them) of windows that the sketch takes as repeated."""
    for at, runs in pieces(text, window_words):
        grams, chosen = anchors(runs, window_words, anchor_words)
        hot = np.ones(len(grams), bool)
        for cell in cells(grams, width):
            hot &= is_set(bits, cell)
        starts = np.flatnonzero(hot[chosen])
        if len(starts):
            yield at, runs, starts


def window_keys(runs: WordRuns, starts: np.ndarray, window_words: int) -> np.ndarray:
    """The words of each window as three 32-bit numbers."""
    first, second = (runs.hashes(window_words, which)[starts] for which in range(2))
    return np.column_stack([first.view(np.uint32).reshape(-1, 2), (second >> np.uint64(32)).astype(np.uint32)])


def settle_inside(keys: np.ndarray, own: np.ndarray, copies: np.ndarray) -> None:
    """Of windows with equal keys, let one keep it and give the rest their ``own``; count each of them twice."""
    order = np.lexsort(keys.T)
    same = np.concatenate([[False], (keys[order[1:]] == keys[order[:-1]]).all(axis=1)])
    again = order[same]
    # The first of each group of equal keys keeps its key and speaks for the others.
    speaks = order[np.flatnonzero(~same & np.append(same[1:], False))]
    keys[again] = own[again]
    copies[again] = copies[speaks] = 2


def repeated_windows(docs: DataFrame, bits: Broadcast, window_words: int, anchor_words: int,
                     width: int) -> DataFrame:
    """(text_key, starts): for each text of ``docs``, the word indexes where a repeated window starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            # Copies of a text in one slice give their windows once, with their number.
            texts = batch.column("text_key").dictionary_encode()
            copies = np.bincount(texts.indices.to_numpy(), minlength=len(texts.dictionary))
            first = np.unique(texts.indices.to_numpy(), return_index=True)[1]
            out = []
            for text, content in enumerate(utf8_texts(batch.column("text").take(pa.array(first)))):
                for at, runs, starts in hot_windows(content, bits.value, window_words, anchor_words, width):
                    out.append((window_keys(runs, starts, window_words), np.full(len(starts), text, np.int32),
                                (starts + at).astype(np.int32)))
            if not out:
                continue
            keys, text, start = (np.concatenate(c) for c in zip(*out))
            times = copies[text].astype(np.int32)
            names = np.frombuffer(b"".join(texts.dictionary.to_pylist()), np.uint32).reshape(-1, 4)
            settle_inside(keys, np.column_stack([names[text, :2], start.view(np.uint32)]), times)
            for i in range(0, len(keys), WRITE_WINDOWS):
                part = slice(i, i + WRITE_WINDOWS)
                key = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(12), len(keys[part]), [None, pa.py_buffer(keys[part].tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [key, texts.dictionary.take(pa.array(text[part])), pa.array(start[part]), pa.array(times[part])],
                    ["key", "text_key", "start", "copies"])

    windows = docs.select("text", "text_key").mapInArrow(run, "key binary, text_key binary, start int, copies int")
    return (windows.withColumn("n", F.sum("copies").over(Window.partitionBy("key"))).filter("n >= 2")
            .groupBy("text_key").agg(F.collect_set("start").alias("starts")))


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS,
                             width: int = SKETCH_WIDTH) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    Every word covered by a window whose words also start anywhere else, in
    the same text or another, is removed, the first occurrence included;
    ``kept`` holds the other words joined by one space.  Windows are judged on
    the input.  Words are runs of anything but ASCII white space; a null or
    empty text has none.  Repeated rows count as occurrences of their own.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    cells_seen = repeated_cells(docs.select("text"), window_words, anchor_words, width)
    bits = docs.sparkSession.sparkContext.broadcast(cells_seen)
    keyed = docs.withColumn("text_key", text_key(F.col("text")))

    found = cut_lineage(repeated_windows(keyed, bits, window_words, anchor_words, width))
    place = F.pmod(F.xxhash64("text_key"), F.lit(width))
    touched = docs.sparkSession.sparkContext.broadcast(bit_map(found.select(place.alias("cell")).distinct(), width))

    def is_touched(batch: pa.RecordBatch) -> np.ndarray:
        """Rows whose text is among those with repeated windows; a few others may be taken for them."""
        return is_set(touched.value, batch.column("place").to_numpy().astype(np.uint64))

    def only_touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_touched(batch)))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return remove(batch.filter(pa.array(~is_touched(batch))) for batch in batches)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            counts, removed, kept = [], [], []
            found = batch.column("starts") if "starts" in batch.schema.names else pa.nulls(len(batch))
            for text, starts in zip(utf8_texts(batch.column("text")), found):
                words = text.split()
                n_words = len(words)
                if starts.is_valid:
                    cover = np.zeros(n_words + 1, np.int64)
                    start = starts.values.to_numpy()
                    cover[start] += 1
                    cover[start + window_words] -= 1
                    gone = np.cumsum(cover[:-1]) > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                counts.append(n_words)
                removed.append(n_words - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    # Only texts with repeated windows need the join; the others are not shuffled.
    placed = keyed.withColumn("place", place)
    joined = placed.mapInArrow(only_touched, placed.schema).join(found, "text_key", "left").select("doc_id", "text", "starts")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return joined.mapInArrow(remove, schema).union(placed.mapInArrow(untouched, schema))
