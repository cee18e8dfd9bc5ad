"""Document quality by pairwise ranking (Bradley-Terry).

The model scores a document by a weighted sum of style features.  It is fitted on preference pairs, a good document
against a poor one, by the logistic loss of the feature difference, so only the order of scores matters.  The cut
between kept and rejected documents is then placed at a quantile of the training scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wqflow.llm.labelled import id_remainder, labelled_sample
from wqflow.llm.words import CHUNK_BYTES, find_words, small_batches, text_bytes, window_hashes
from wqflow.sources.tables import read_table

#: Score from which a document counts as good.
THRESHOLD = 0.7

#: Byte classes: every ASCII punctuation mark on its own, then digits, capitals, small letters, line feeds, other white
#: space and control bytes, bytes of other scripts.
CLASS = np.zeros(256, np.int64)
MARKS = [i for i in range(33, 127) if not chr(i).isalnum()]
CLASS[MARKS] = np.arange(len(MARKS))
for _k, _bytes in enumerate([range(48, 58), range(65, 91), range(97, 123), [10], [*range(10), *range(11, 33), 127],
                             range(128, 256)]):
    CLASS[list(_bytes)] = len(MARKS) + _k
N_CLASSES = len(MARKS) + 6


def style_features(texts: pa.Array) -> np.ndarray:
    """One row of style features per text: shares of byte classes, repetition, and lengths of words and texts."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    classes = np.zeros(n * N_CLASSES)
    for low in range(0, len(data), CHUNK_BYTES):
        part = data[low:low + CHUNK_BYTES]
        owner = np.repeat(np.arange(n) * N_CLASSES, np.diff(np.clip(offsets, low, low + len(part))))
        classes += np.bincount(owner + CLASS[part], minlength=n * N_CLASSES)
    classes = classes.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    words = find_words(texts, lower=True)
    counts, of = words.counts(), words.texts_of()
    some = np.maximum(counts, 1)

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        keys = np.unique((of.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
        return np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=n)

    start, pairs = window_hashes(words, 2)
    same = words.hashes[start] == words.hashes[np.minimum(start + 1, len(words.hashes) - 1)]
    marked = np.isin(words.data[words.end - 1], MARKS)
    repeated = np.column_stack([
        np.bincount(of[start][same], minlength=n) / some,
        np.bincount(of[marked], minlength=n) / some,
        1 - distinct(words.hashes, of) / some,
        1 - (distinct(pairs, of[start]) + 1) / np.maximum(some, 2)])
    lengths = np.column_stack([np.log1p(counts), sizes / some / 10, counts == 0])
    return np.column_stack([classes, np.sqrt(classes), repeated, np.sqrt(np.abs(repeated)), lengths])


class QualityModel(NamedTuple):
    """Feature means and scales, the fitted weights, and the score that separates good from poor documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability-like score: ``THRESHOLD`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = 60_000, penalty: float = 1e-3,
              seed: int = 7) -> QualityModel:
    """Fit the ranking on random pairs of a good and a poor document by Newton's method.

    The cut is the quantile of all training scores at the share of poor documents.  Without documents of both kinds
    there is nothing to rank: every document then gets the same score, good unless all known documents are poor.
    """
    mean, scale = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(1), np.ones(1))
    up, down = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(up) or not len(down):
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(features.shape[1]), 2.0 if len(down) else -2.0)
    x = np.clip((features - mean) / scale, -8, 8)
    random = np.random.default_rng(seed)
    difference = x[random.choice(up, pairs)] - x[random.choice(down, pairs)]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ lost / pairs - penalty * weights
        curve = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights += step * min(1, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    model = QualityModel(mean, scale, weights, 0.0)
    return model._replace(cut=float(np.quantile(x @ weights, (~good).mean())))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, limit: int = 20_000) -> QualityModel:
    """Fit the model on at most ``limit`` labelled documents that meet ``usable``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = style_features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int64()),
                 pa.array([row.tobytes() for row in values], pa.binary())], ["doc_id", "label", "features"])

    rows = labelled_sample(documents, labels, "quality", usable, limit).mapInArrow(
        run, "doc_id long, label long, features binary").toPandas().sort_values("doc_id", ignore_index=True)
    width = style_features(pa.array([""])).shape[1]
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, width).astype(float)
    return fit_pairs(features, rows["label"].to_numpy() == 1)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    A null text is scored as an empty one.  Rows are scored one by one, so repeated rows get equal scores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            score = model.score(style_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores at least ``THRESHOLD``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.score(style_features(batch.column("text"))) >= THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``; labels of a quarter of them are held out to measure the model."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    model = fit_quality(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
