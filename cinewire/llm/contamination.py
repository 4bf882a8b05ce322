"""Benchmark passages inside training documents, found with an Aho-Corasick automaton.

Texts are reduced to words: runs of digits, letters and any character beyond
ASCII, with A-Z lower-cased.  Every benchmark item gives its windows of
``window_words`` consecutive words (an item with fewer words is one window).
A document word inside any occurrence of a window is hit, and runs of hit
words are mapped back to character offsets of the original text.

One automaton over word numbers reads each document once.  It does not hold
whole windows, which would cost ten nodes for each benchmark word, but short
blocks cut from the items at even steps, so that every window contains exactly
one.  Where a block occurs in a document, the windows around it are looked up
in a sorted table of the benchmark's windows and compared word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinewire.llm.names import unused
from cinewire.llm.text_batches import utf8_texts
from cinewire.workspace import cut_lineage

WINDOW_WORDS = 10
# UTF-8 bytes of benchmark text that one automaton holds; a Python worker needs about 15 times as much memory.
BLOCK_BYTES = 1 << 26
# Odd factor of the windows' rolling hash.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes of words stay (A-Z in lower case), all others become spaces.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
])


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of one UTF-8 text."""
    return text.translate(_TO_WORDS).split()


def window_hashes(numbers: np.ndarray, window_words: int) -> np.ndarray:
    """One 64-bit hash for each run of ``window_words`` values, by its first place."""
    hashes = np.zeros(max(0, len(numbers) - window_words + 1), np.uint64)
    for i in range(window_words):
        hashes *= HASH_FACTOR
        hashes += numbers[i:i + len(hashes)]
    return hashes


class BenchmarkWindows:
    """The windows of (item id, text) pairs, ready to be searched for in documents."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window_words: int) -> None:
        self.width = window_words
        self.block = window_words - window_words // 2
        self.numbers: dict[bytes, int] = {}
        self.names: list[str] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        short: dict[tuple[int, ...], set[str]] = {}
        long: list[np.ndarray] = []
        for name, text in items:
            numbers = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            if len(numbers) >= window_words:
                self.names.append(name)
                long.append(np.array(numbers, np.uint32))
            elif numbers:
                short.setdefault(numbers, set()).add(name)
        for numbers, names in short.items():
            self.automaton.add_word(numbers, (len(numbers), tuple(names)))
        part_of_window = (self.block, ())
        for words in long:
            for i in range(0, len(words) - self.block + 1, window_words - self.block + 1):
                block = tuple(words[i:i + self.block].tolist())
                if not self.automaton.exists(block):
                    self.automaton.add_word(block, part_of_window)
        if len(self.automaton):
            self.automaton.make_automaton()
        # Windows of all long items in order of their hashes: where each starts, and whose it is.
        self.words = np.concatenate([np.empty(0, np.uint32), *long])
        lengths = np.array([len(words) for words in long], np.int64)
        owners = np.repeat(np.arange(len(long), dtype=np.int32), lengths)
        hashes = window_hashes(self.words, window_words)
        inside = np.flatnonzero(owners[:len(hashes)] == owners[window_words - 1:]) if len(hashes) else np.empty(0, np.int64)
        order = inside[np.argsort(hashes[inside], kind="stable")]
        self.hashes, self.starts, self.owners = hashes[order], order, owners[order]

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """(number of words, merged runs of hit words as (first, end), ids of the items found) of one text."""
        words = words_of(text)
        runs: list[tuple[int, int]] = []
        found: set[str] = set()
        if not words or not len(self.automaton):
            return len(words), runs, found
        numbers = tuple(map(self.numbers.get, words, repeat(0)))
        blocks = []
        for last, (length, names) in self.automaton.iter(numbers):
            if names:
                runs.append((last + 1 - length, last + 1))
                found.update(names)
            if length == self.block:
                blocks.append(last + 1)
        if blocks:
            self._find_whole(np.array(numbers, np.uint32), np.array(blocks), runs, found)
        merged: list[tuple[int, int]] = []
        for first, end in sorted(runs):
            if merged and first <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((first, end))
        return len(words), merged, found

    def _find_whole(self, numbers: np.ndarray, blocks: np.ndarray, runs: list[tuple[int, int]], found: set[str]) -> None:
        """Add the windows that occur around the blocks, which are given by their ends."""
        hashes = window_hashes(numbers, self.width)
        firsts = np.unique(np.subtract.outer(blocks, np.arange(self.block, self.width + 1)))
        firsts = firsts[(firsts >= 0) & (firsts < len(hashes))]
        low = np.searchsorted(self.hashes, hashes[firsts], "left")
        high = np.searchsorted(self.hashes, hashes[firsts], "right")
        known: dict[bytes, bool] = {}
        for first, start, end in zip(firsts[low < high].tolist(), low[low < high], high[low < high]):
            window = numbers[first:first + self.width]
            key = window.tobytes()
            if key not in known:
                places = self.starts[start:end, None] + np.arange(self.width)
                same = (self.words[places] == window).all(axis=1)
                known[key] = bool(same.any())
                found.update(self.names[i] for i in np.unique(self.owners[start:end][same]))
            if known[key]:
                runs.append((first, first + self.width))


@lru_cache(maxsize=1)
def benchmark_windows(items: tuple[tuple[str, bytes], ...], window_words: int) -> BenchmarkWindows:
    """The windows of ``items``, built once in each Python worker."""
    return BenchmarkWindows(items, window_words)


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The benchmark's items in blocks of about ``block_bytes`` of text, read one block at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for block in range(blocks):
        rows = dealt.filter(F.col("block") == block).collect()
        yield tuple(sorted((r["item"] or "", r["text"].encode()) for r in rows))


def with_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES, name: str = "contamination") -> DataFrame:
    """Add to each row a struct of ``n_words``, ``n_hit``, ``items`` (ids found) and ``spans`` (hit runs).

    ``benchmark`` has columns ``item_id`` and ``text``; items with equal ids
    count once.  One automaton serves a benchmark of up to ``block_bytes``
    of text, far above the size of published test sets.  A larger one is
    split into parts with an automaton each, and the documents are read once
    for each part, so memory stays bounded and nothing is left out.  Null
    texts have no words.  A column called ``name`` is replaced; all other
    columns and repeated rows are kept.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.drop(name)
    marked = docs.withColumn(name, F.lit(None).cast(FOUND_TYPE))
    schema = marked.schema
    at = len(schema) - 1

    def scanner(shared) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = benchmark_windows(shared.value, window_words)
            for batch in batches:
                texts, rows = utf8_texts(batch.column("text")), []
                for text, before in zip(texts, batch.column(at).to_pylist()):
                    n_words, runs, found = windows.find(text)
                    rows.append(_merged(text, n_words, runs, found, before))
                columns = [*batch.columns[:at], pa.array(rows, batch.schema.field(at).type)]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        return run

    for i, block in enumerate(item_blocks(benchmark, block_bytes)):
        if i:
            marked = cut_lineage(marked)
        marked = marked.mapInArrow(scanner(sc.broadcast(block)), schema)
    return marked


def _merged(text: bytes, n_words: int, runs: list[tuple[int, int]], found: set[str], before: dict | None) -> dict:
    """The struct of one row, joined with what earlier blocks found."""
    if not runs and before:
        return before
    spans, hit = [], sum(end - first for first, end in runs)
    if runs:
        places = [m.span() for m in WORD.finditer(text.decode())]
        spans = [(places[first][0], places[end - 1][1]) for first, end in runs]
        if before and before["spans"]:
            taken = set()
            starts = [s for s, _ in places]
            for start, end in spans + [(s["start"], s["end"]) for s in before["spans"]]:
                taken.update(range(bisect_left(starts, start), bisect_left(starts, end)))
            hit, spans = len(taken), []
            for word in sorted(taken):
                if spans and word - 1 in taken:
                    spans[-1] = (spans[-1][0], places[word][1])
                else:
                    spans.append(places[word])
            found = found | set(before["items"])
    return {"n_words": n_words, "n_hit": hit, "items": sorted(found),
            "spans": [{"start": s, "end": e} for s, e in spans]}


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, with all their columns.

    Null and empty texts hold none.  Repeated rows stay or go together, and columns may
    have any names.
    """
    found = unused(docs, "contamination")
    return with_contamination(docs, benchmark, window_words, name=found).filter(F.col(found)["n_hit"] == 0).drop(found)
