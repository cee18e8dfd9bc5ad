"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps weights at zero until their evidence is strong, so
the fitted model is a short list of hashed features that is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wqflow.llm.labelled import id_remainder, labelled_sample
from wqflow.llm.words import BYTE_POWERS, NOT_ALPHANUMERIC, find_words, mix, slice_hashes, small_batches
from wqflow.sources.tables import read_table

#: Lengths, in bytes, to which longer words are also cut, so that inflected and compound forms share a stem.
STEMS = (5, 6, 7, 8)

#: Number of hashed features, which bounds the size of the model.
BITS = 20


def gram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and where each text's begin.

    Features are single words and their stems, pairs of neighbours and pairs with one word between, of lower-cased
    alphanumeric words.
    """
    words = find_words(texts, lower=True, between=NOT_ALPHANUMERIC)
    of, hashes = words.texts_of(), words.hashes

    def distinct(owner: np.ndarray, grams: np.ndarray) -> np.ndarray:
        return np.unique((owner << BITS) | (grams >> np.uint64(64 - BITS)).astype(np.int64))

    keys = [distinct(of, mix(hashes))]
    for size in STEMS:
        long = words.end - words.start > size
        keys.append(distinct(of[long], mix(slice_hashes(words.data, words.start[long], words.start[long] + size, BYTE_POWERS), 3)))
    for gap in (1, 2):
        together = of[gap:] == of[:-gap]
        keys.append(distinct(of[gap:][together], mix(hashes[:-gap][together] * np.uint64(3) + hashes[gap:][together], gap)))
    keys = np.unique(np.concatenate(keys))
    return (keys & (2**BITS - 1)).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << BITS)


def fit_ftrl(features: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0,
             l2: float = 0.1, passes: int = 5, seed: int = 11) -> tuple[np.ndarray, float]:
    """Weights of all hashed features and the bias, by FTRL-proximal over binary features.

    Without any examples all weights are zero and every text scores one half.
    """
    gradient, square, bias, bias_square = np.zeros(2**BITS), np.zeros(2**BITS), 0.0, 1.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradient[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(square[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(features)):
            at = features[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[i]
            gradient[at] += error - (np.sqrt(square[at] + error**2) - np.sqrt(square[at])) / alpha * w
            square[at] += error**2
            bias_square += error**2
            bias -= alpha * error / np.sqrt(bias_square)
    return weights(slice(None)), bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, limit: int = 10_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on at most ``limit`` labelled documents that meet ``usable``: the features in use, their weights, the bias."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            grams, first = gram_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int64()),
                 pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                ["doc_id", "label", "grams"])

    rows = labelled_sample(documents, labels, "toxic", usable, limit).mapInArrow(
        run, "doc_id long, label long, grams binary").toPandas().sort_values("doc_id", ignore_index=True)
    weights, bias = fit_ftrl([np.frombuffer(x, np.int32) for x in rows["grams"]], rows["label"].to_numpy())
    used = np.flatnonzero(weights)
    return used, weights[used], bias


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half on).

    A null text is scored as an empty one, by the bias alone.  Rows are scored one by one.
    """
    used, values, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(2**BITS)
        weights[used] = values
        for batch in small_batches(batches):
            grams, first = gram_features(batch.column("text"))
            total = np.concatenate([[0.0], np.cumsum(weights[grams])])
            score = 1 / (1 + np.exp(-np.clip(total[first[1:]] - total[first[:-1]] + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``; labels of a fifth of them are held out to measure the model."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
