"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with a smallest period: words that far apart are
the same, and no neighbouring word carries it on.  Only runs of at least
``MIN_WORDS`` words and ``MIN_REPEATS`` periods count.

The runs of a text are found from its suffixes, each the words from one position
on.  The links between neighbours in the sorted suffixes, each with the number of
words that both share, are taken by falling number, and unite classes of positions
as in Kruskal's algorithm.  Positions that become neighbours within their class
share exactly the link's number of words.  If they stand closer together than
that, the words between them repeat, and the pair seeds a run.

Few texts repeat themselves, so a fast look at windows of words comes first.
Texts are independent of one another and stay in their partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.text_batches import slices, utf8_texts

MIN_WORDS = 24
MIN_REPEATS = 3
# Positions one period apart in a run share at least this many words.
SHARED_WORDS = MIN_WORDS - MIN_WORDS // MIN_REPEATS
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


RUNS_ARROW = pa.list_(pa.struct([(field, pa.int64()) for field in Run._fields]))


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words as equal numbers, counted from 0."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def may_repeat(numbers: np.ndarray, window: int = SHARED_WORDS) -> bool:
    """Whether some ``window`` consecutive words seem to occur twice; never false when they do."""
    keys, width = numbers.astype(np.uint64), 1
    while width < window:
        step = min(width, window - width)
        keys = (keys[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (keys[step:] + (keys[:-step] >> np.uint64(29)))
        width += step
    keys.sort()
    return bool((keys[1:] == keys[:-1]).any())


def sorted_suffixes(numbers: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the length that is compared."""
    n, length, rank = len(numbers), 1, numbers
    while True:
        following = np.zeros(n, np.int64)
        following[:n - length] = rank[length:] + 1
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        length *= 2
        if steps[-1] == n - 1 or length >= n:
            return order


def suffix_links(numbers: np.ndarray, least: int = SHARED_WORDS) -> list[tuple[int, int, int]]:
    """(shared words, position, position) of neighbouring suffixes that share ``least`` words, most first."""
    order = sorted_suffixes(numbers)
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    words, links, shared, n = numbers.tolist(), [], 0, len(order)
    # The next position shares at most one word less with its own neighbour.
    for at, other in enumerate(before.tolist()):
        if other < 0:
            shared = 0
            continue
        end = n - max(at, other)
        while shared < end and words[at + shared] == words[other + shared]:
            shared += 1
        if shared >= least:
            links.append((shared, at, other))
        shared = max(shared - 1, 0)
    links.sort(reverse=True)
    return links


def find_runs(numbers: np.ndarray) -> list[Run]:
    """All runs of a text, given as numbers of its words, by start and period."""
    if len(numbers) < MIN_WORDS or not may_repeat(numbers):
        return []
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    runs = []

    def root(position: int) -> int:
        while (above := parent.setdefault(position, position)) != position:
            parent[position] = position = parent[above]
        return position

    def seed(first: int, second: int, shared: int) -> None:
        period = second - first
        length = period + shared
        leftmost = first == 0 or numbers[first - 1] != numbers[second - 1]
        if leftmost and length >= max(MIN_WORDS, MIN_REPEATS * period):
            runs.append(Run(first, length, period))

    for shared, one, other in suffix_links(numbers):
        one, other = root(one), root(other)
        large, small = classes.pop(one, [one]), classes.pop(other, [other])
        if len(large) < len(small):
            one, other, large, small = other, one, small, large
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            if at and (i == 0 or small[i - 1] < large[at - 1]):
                seed(large[at - 1], position, shared)
            if at < len(large) and (i + 1 == len(small) or large[at] < small[i + 1]):
                seed(position, large[at], shared)
        for position in small:
            insort(large, position)
        parent[other], classes[one] = one, large
    return sorted(runs, key=lambda run: (run.start, run.period))


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words outside all runs and those of each run's first period, unless another run drops them."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, name: str = "runs") -> DataFrame:
    """Cut every run in the ``text`` of ``docs`` down to its first period and list the runs as ``name``.

    Words are runs of anything but ASCII white space, numbered from 0; a run is
    its first word's number, its length and its period in words.  The new text
    is the kept words joined by single spaces.  A null text stays null and has no
    runs, like an empty one.  A column called ``name`` is replaced; all others and
    repeated rows stay.
    """
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.lit(None).cast(RUNS_TYPE)).schema
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, found = [], []
            for text in utf8_texts(batch.column("text")):
                words = text.split()
                runs = find_runs(word_numbers(words))
                texts.append(b" ".join(without_repeats(words, runs) if runs else words))
                found.append([r._asdict() for r in runs])
            text = pa.array(texts, pa.binary(), mask=np.asarray(batch.column("text").is_null()))
            columns = [*batch.columns, pa.array(found, RUNS_ARROW)]
            columns[at] = text.cast(batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)
