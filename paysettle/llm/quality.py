"""A quality classifier: regularised quadratic discriminant over document statistics.

Each class of labelled documents is a normal distribution over transformed statistics of
the text.  Its covariance is shrunk towards that of both classes together and towards a
diagonal, so it stays invertible when a class is small or a statistic constant.  The
score is the logistic function of the difference of the two log densities, computed from
Cholesky factors that are made once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysettle.llm.labels import held_out, training_labels
from paysettle.llm.words import WHITE_SPACE, byte_table, slices, split_words
from paysettle.sources.store import RunStore
from paysettle.sources.tables import read_table

FOLDS, HELD_OUT_FOLD = 3, 1
POOLED, DIAGONAL = 0.1, 0.05
_TABLE = byte_table(WHITE_SPACE, lower=False)
_ALL = byte_table(b"", lower=False)


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: 0 other letter or part of one, 1 A-Z, 2 digit, 3 stop or comma, 4 other sign, 5 line end, 6 blank."""
    kinds = np.full(256, 4, dtype=np.uint8)
    kinds[97:123] = kinds[128:] = 0
    kinds[65:91] = 1
    kinds[48:58] = 2
    kinds[[ord("."), ord(",")]] = 3
    kinds[list(WHITE_SPACE)] = 6
    kinds[10] = 5
    return kinds


_KINDS = _byte_kinds()
# Logarithms of the lengths, square roots of the shares.
STATISTICS = ("length", "capitals", "digits", "stops", "signs", "line ends", "blanks", "word length",
              "long words", "capitalised words", "words ending in signs", "repeated words")
LONG_WORD = 15


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text, taken over its bytes; null is empty."""
    words = split_words(texts, _TABLE)
    everything = split_words(texts, _ALL)
    n, lengths = len(texts), everything.lengths
    kinds = _KINDS[everything.data].astype(np.int64)
    kinds += np.repeat(np.arange(n) * 8, lengths)
    counts = np.bincount(kinds, minlength=8 * n).reshape(-1, 8)
    n_words = np.diff(words.first)
    text_of = np.repeat(np.arange(n), n_words)
    size = words.end - words.start
    head, tail = _KINDS[words.data[words.start]], _KINDS[words.data[words.end - 1]]
    hashes, first = words.hashes(), words.first.tolist()
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])])
    some_bytes, some_words = np.maximum(lengths, 1), np.maximum(n_words, 1)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, weights=values, minlength=n) / some_words

    return np.column_stack([
        np.log1p(lengths), np.sqrt(counts[:, 1:7] / some_bytes[:, None]), np.log1p(per_word(size)),
        np.sqrt(per_word(size > LONG_WORD)), np.sqrt(per_word(head == 1)), np.sqrt(per_word(tail == 4)),
        np.sqrt((n_words - distinct) / some_words)])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.record_batch([part.column("doc_id"), pa.array(list(statistics(part.column("text"))))],
                                  names=["doc_id", "x"])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log weights of class 0 and class 1, of scaled statistics."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, ...]
    whiteners: tuple[np.ndarray, ...]
    offsets: tuple[float, ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        if len(self.means) < 2:
            return np.full(len(x), self.offsets[0])
        z = (x - self.centre) / self.scale
        density = [offset - 0.5 * (((z - mean) @ whitener.T) ** 2).sum(axis=1)
                   for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -30, 30)))


def fit_moments(moments: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> QualityModel:
    """The model from each class's number of rows, sums and sums of products.

    If a class has no rows, every score is the smoothed share of class 1.
    """
    if len(moments) < 2:
        n = {label: moments[label][0] for label in moments}
        return QualityModel(np.zeros(1), np.ones(1), (), (), ((n.get(1, 0) + 1) / (sum(n.values()) + 2),))
    total = sum(n for n, _, _ in moments.values())
    centre = sum(sums for _, sums, _ in moments.values()) / total
    spread = sum(products for _, _, products in moments.values()) / total - np.outer(centre, centre)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
    pooled = spread / np.outer(scale, scale)
    means, whiteners, offsets = [], [], []
    for label in (0, 1):
        n, sums, products = moments[label]
        mean = sums / n
        own = (products / n - np.outer(mean, mean)) / np.outer(scale, scale)
        covariance = (1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * np.eye(len(mean))
        factor = np.linalg.cholesky(covariance)
        means.append((mean - centre) / scale)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return QualityModel(centre, scale, tuple(means), tuple(whiteners), tuple(offsets))


def learn_quality(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every labelled row not held out; ``measured`` has doc_id and statistics ``x``."""
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(size)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]
    rows = (measured.join(training_labels(labels, "quality", FOLDS, HELD_OUT_FOLD), "doc_id")
            .groupBy("label").agg(F.count("*").alias("n"), *sums).collect())
    moments = {}
    for row in rows:
        products = np.zeros((size, size))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"]
        moments[row.label] = row.n, np.array([row[f"s{i}"] for i in range(size)]), products
    return fit_moments(moments)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with ``score``, the probability that a document is of good quality."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(x.to_list())) if len(x) else [], dtype="float64")

    return measured.withColumn("score", score("x"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text of ``docs``, stored so that they are taken once."""
    return RunStore.fresh(docs.sparkSession, "quality").write(
        "statistics", docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, x array<double>"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier, learned from ``labels``, calls bad."""
    model = learn_quality(measure_documents(docs), labels)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        return pa.array(np.concatenate([model.score(statistics(part.column("text"))) >= 0.5
                                        for part in slices(batch, "text")] or [np.zeros(0, dtype=bool)]))

    return docs.filter(good(F.col("text").cast("string")))


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents of a folder of tables.

    Null and empty texts are scored by the statistics of an empty text; repeated rows each
    have a result.
    """
    measured = measure_documents(read_table(spark, root, "documents"))
    scored = score_quality(measured, learn_quality(measured, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
