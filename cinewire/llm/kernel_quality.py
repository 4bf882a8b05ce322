"""A quality score for documents, learned from labelled ones.

Each document is reduced to statistics of its characters, words and lines.
Random Fourier features of the statistics make a linear model act like one
with a Gaussian kernel.  Ridge regression is fitted from its normal equations,
which every partition adds up on its own; the sums are small and of fixed
size.  A monotone curve fitted on labelled documents kept out of the ridge fit
(isotonic regression) then turns the model's output into the share of good
documents at that output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinewire.llm.text_batches import utf8_texts
from cinewire.workspace import cut_lineage

FEATURES = 512
RIDGE = 1e-3
# Width of the kernel in standard deviations of the statistics, per statistic.
KERNEL_WIDTH = 1.0
SEED = 11
# Labelled rows are summed in this many tasks, each giving one matrix to the driver.
FIT_TASKS = 32
# One labelled row in this many calibrates the scores instead of fitting them.
CALIBRATION_SHARE = 4

_BYTES = np.zeros((256, 8))
for _column, _chars in enumerate((bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\n\v\f\r", b".,;:?'\"()-",
                                  b"!", b"#*$%&<>=+/\\@_~^{}[]", b"|")):
    _BYTES[list(_chars), _column] = 1


def statistics(text: bytes) -> list[float]:
    """Numbers that describe the make-up of one UTF-8 text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * 17
    n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTES / len(text)
    pairs = len(set(zip(words, words[1:])))
    return [*np.sqrt(shares).tolist(), np.log1p(n), np.log1p(len(text) / n), np.log1p(n / len(lines)),
            sum(map(eq, words, words[1:])) / n, len(set(words)) / n, pairs / max(1, n - 1),
            1 - len(set(lines)) / len(lines), sum(len(w) < 4 for w in words) / n,
            sum(w[-1] < 48 and w[-1] not in b".," for w in words) / n]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row of ``docs``; a null text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t) for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, stats array<double>")


@dataclass
class KernelScorer:
    """The fitted parts: standardisation, random waves, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def output(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.output(stats), *self.curve), 0, 1)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def summed(rows: DataFrame, make: callable) -> np.ndarray | None:
    """The sum over all rows of what ``make`` gives for (stats, labels) arrays, each task adding up its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = make(_matrix(batch.column("stats")), batch.column("label").to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([total.tobytes()]), pa.array([list(total.shape)], pa.list_(pa.int64()))], ["total", "shape"])

    parts = (rows.select("stats", F.col("label").cast("double")).repartition(FIT_TASKS)
             .mapInArrow(run, "total binary, shape array<long>").collect())
    return sum(np.frombuffer(p["total"]).reshape(p["shape"]) for p in parts) if parts else None


def fit_scorer(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE,
               kernel_width: float = KERNEL_WIDTH, seed: int = SEED) -> KernelScorer | None:
    """Fit a scorer to rows of (doc_id, stats, label 0 or 1); None if there are no rows.

    Rows with a null label are left out.  With too few rows to calibrate, the
    ridge output itself is the score.
    """
    labelled = cut_lineage(labelled.filter("label is not null"))
    sums = summed(labelled, lambda x, y: np.stack([np.ones(x.shape[1]) * len(x), x.sum(0), (x * x).sum(0)]))
    if sums is None:
        return None
    mean = sums[1] / sums[0]
    scale = np.sqrt(np.maximum(sums[2] / sums[0] - mean ** 2, 0))
    scale[scale < 1e-6] = 1.0
    random = np.random.default_rng(seed)
    waves = random.normal(0, 1 / (kernel_width * np.sqrt(len(mean))), (len(mean), features))
    model = KernelScorer(mean, scale, waves, random.uniform(0, 2 * np.pi, features), np.zeros(features + 1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.hstack([z, y[:, None]])

    fold = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(CALIBRATION_SHARE))
    totals = summed(labelled.filter(fold != 0), equations)
    if totals is not None:
        left = totals[:, :-1] + ridge * max(sums[0][0], 1) / features * np.diag(np.append(np.ones(features), 0))
        model.weights = np.linalg.lstsq(left, totals[:, -1], rcond=None)[0]
        outputs = scored(labelled.filter(fold == 0), model, calibrated=False)
        outputs = cut_lineage(outputs.join(labelled.select("doc_id", F.col("label").cast("double")), "doc_id")
                              .select(F.col("score").alias("features"), "label"))
        if outputs.limit(10).count() == 10:
            curve = IsotonicRegression(featuresCol="features", labelCol="label").fit(outputs)
            model.curve = np.array(curve.boundaries), np.array(curve.predictions)
    return model


def scored(stats: DataFrame, model: KernelScorer | None, calibrated: bool = True) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, stats); 0.5 where there is no model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full(batch.num_rows, 0.5)
            if model is not None and batch.num_rows:
                values = (model.score if calibrated else model.output)(_matrix(batch.column("stats")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    doc_id = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", "stats").mapInArrow(run, f"doc_id {doc_id}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, learned from ``labels`` (doc_id, label).

    The score is the estimated share of label 1 among documents like this one.
    Only texts and labels are used.  Null and empty texts are scored like any
    other, repeated rows come back repeated, and without labels every score is
    0.5.
    """
    stats = cut_lineage(with_statistics(docs))
    return scored(stats, fit_scorer(stats.join(labels.select("doc_id", "label"), "doc_id")))
