"""Text quality: a Gaussian-kernel ridge over document statistics, calibrated to probabilities.

Each text becomes a short vector of statistics (lengths, shares of character classes,
repetition of words and lines). Random Fourier features turn inner products into a Gaussian
kernel, so ridge regression on them needs only the normal equations: every partition sums its
own part and Spark adds the parts up cell by cell. A rising step function fitted on a separate
fold maps ridge values to the share of good texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import fold, read_table, stored

# Random features, and the kernel's width in standard deviations of the statistics.
FREQUENCIES = 256
WIDTH = 4.0
PENALTY = 1.0
# Ridge values are calibrated in this many bins.
BINS = 400
# A text is kept from this probability of being good.
THRESHOLD = 0.3

PUNCTUATION = b".,;:!?'\"-()"
SYMBOLS = b"|#$%&*=<>{}[]/\\@~^_+`"


def _members(characters: bytes | range) -> np.ndarray:
    inside = np.zeros(256)
    inside[list(characters)] = 1
    return inside


# Byte classes whose shares of a text are statistics; the last one is non-ASCII letters' bytes.
CLASSES = np.stack([_members(range(65, 91)), _members(range(97, 123)), _members(range(48, 58)), _members(b" "),
                    _members(b"\n"), _members(PUNCTUATION), _members(SYMBOLS), _members(b"!"),
                    _members(range(128, 256))], axis=1)
N_STATISTICS = CLASSES.shape[1] + 8


def statistics(text: str | None) -> np.ndarray:
    """The vector of one text; a null text counts as empty, an empty one is all zeros."""
    out = np.zeros(N_STATISTICS)
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = counts / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    repeats = sum(map(operator.eq, words, words[1:]))
    used = shares[shares > 0]
    out[:CLASSES.shape[1]] = np.sqrt(shares @ CLASSES)
    out[CLASSES.shape[1]:] = (np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(data) / n),
                              len(set(words)) / n, np.sqrt(repeats / n), len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)),
                              -(used * np.log(used)).sum())
    return out


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``statistics``."""
    others = [c for c in docs.columns if c not in (text, "statistics")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(x.as_py()).tolist() for x in batch[text]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(values, pa.list_(pa.float64()))],
                                             [*others, "statistics"])

    return docs.select(*others, text).mapInArrow(run, docs.select(*others).schema.add("statistics", T.ArrayType(T.DoubleType())))


@dataclass
class QualityModel:
    """Everything scoring needs: a few vectors whose size doesn't depend on the data."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        draw = np.random.default_rng(0)
        frequencies = draw.standard_normal((N_STATISTICS, FREQUENCIES)) / WIDTH
        phases = draw.uniform(0, 2 * np.pi, FREQUENCIES)
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ frequencies + phases) * np.sqrt(2 / FREQUENCIES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def ridge(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that a text is good, between the calibrated steps in a straight line."""
        return np.interp(self.ridge(rows), self.steps, self.chances)


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.array(column.tolist() if isinstance(column, pd.Series) else column.to_pylist(),
                    np.float64).reshape(-1, N_STATISTICS)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times label, added up cell by cell in Spark."""
    size = FREQUENCIES + 1

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch["statistics"]))
            total += z.T @ np.column_stack([z, np.asarray(batch["label"], np.float64)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                         ["cell", "value"])

    cells = labelled.mapInArrow(part, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas()  # one row a cell of a matrix of fixed size
    total = np.zeros(size * (size + 1))
    total[found["cell"]] = found["value"]
    total = total.reshape(size, size + 1)
    return total[:, :size], total[:, size]


def rising_steps(positions: np.ndarray, good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising shares fitted to (good of count) per ascending position: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for g, c in zip(good, count, strict=True):
        blocks.append([g, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g1, c1, n1 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g1, blocks[-1][1] + c1, blocks[-1][2] + n1]
    assert sum(int(b[2]) for b in blocks) == len(positions)
    return np.repeat([b[0] / b[1] for b in blocks], [int(b[2]) for b in blocks])


def train(labelled: DataFrame, calibration: DataFrame) -> QualityModel:
    """Fit on rows of (statistics, label 0 or 1); calibrate on other such rows.

    Without any rows to learn from, every text scores 1: nothing is known against it.
    """
    flat = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = labelled.agg(F.count("*"), *[F.avg(c) for c in flat], *[F.stddev_pop(c) for c in flat]).first()
    if not moments[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FREQUENCIES + 1),
                            np.array([0.0]), np.array([1.0]))
    mean, spread = np.array(moments[1:], np.float64).reshape(2, -1)
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1), np.zeros(0), np.zeros(0), np.zeros(0))
    products, targets = _normal_equations(labelled, model)
    penalty = PENALTY * np.eye(len(targets))
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(products + penalty, targets)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.rint(model.ridge(_matrix(batch["statistics"])) * BINS / 2), -BINS, 2 * BINS)
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), batch["label"]], ["bin", "label"])

    bins = (calibration.mapInArrow(binned, "bin int, label double").groupBy("bin")
            .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas())
    positions = bins["bin"].to_numpy(np.float64) * 2 / BINS
    if len(bins):
        # A pseudo-count of one text at the ridge's own value keeps sparse ends off 0 and 1.
        chances = rising_steps(positions, bins["good"].to_numpy() + np.clip(positions, 0, 1), bins["n"].to_numpy() + 1)
        model.steps, model.chances = positions, chances
    else:
        model.steps, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def predict(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``statistics`` replaced by ``score`` and ``predicted``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    others = [c for c in rows.columns if c not in ("statistics", "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score(_matrix(batch["statistics"])))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), scores], [*others, "score"])

    scored = rows.select(*others, "statistics").mapInArrow(run, rows.select(*others).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """Statistics of every document (doc_id, fold, statistics) and a model of ``labels.quality``.

    Learns from the labels of four of the five folds of rows: one calibrates, three fit.
    """
    rows = stored(with_statistics(docs.select("doc_id", fold().cast("int").alias("fold"), "text")), "quality-statistics")
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = rows.join(known, "doc_id").select("fold", "statistics", "label")
    return rows, train(labelled.filter("fold > 1"), labelled.filter("fold = 1"))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from ``THRESHOLD``).

    A document without text is scored as an empty one.
    """
    rows, model = fit(docs, labels)
    return predict(rows.select("doc_id", (F.col("fold") == 0).alias("held_out"), "statistics"), model)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score is under ``THRESHOLD``."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(x.as_py()) for x in batch["text"]]).reshape(-1, N_STATISTICS)
            yield batch.filter(pa.array(model.value.score(rows) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in the folder."""
    return document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
