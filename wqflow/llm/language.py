"""Language identification by error-correcting output codes.

Every language has a codeword of bits, and one binary classifier per bit tells from the letters of a text which languages
it may be: those with the bit set or the others.  Codewords differ in many bits, so a text is still read right where some
classifiers err.

* A classifier weighs each run of two to four letters by how much more frequent it is in the languages on one side.  The
  frequencies are summed up by Spark, and give the classifiers of all bits at once.
* A text gets the codeword with the smallest loss, in which a confident classifier counts for more than a doubtful one.
  Where the next codeword is nearly as good, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wqflow.llm.labelled import id_remainder
from wqflow.llm.words import CHUNK_BYTES, LOWER, small_batches, text_bytes
from wqflow.sources.tables import read_table

#: Lengths of the letter runs in bytes, and the number of buckets (as a power of two) that they are hashed to.
SIZES, BITS = (2, 3, 4), 17

#: Runs after which more text adds no certainty: a long text in two languages is not clearer than a short one.
CERTAIN = 3

#: What a text without letters is.
UNDETERMINED = "und"

#: Score under which the language of a text is ambiguous.
CLEAR = 0.9

#: Lower-case bytes, with everything in ASCII that isn't a letter read as a blank.
LETTERS = np.where([i >= 128 or chr(i).isalpha() for i in range(256)], LOWER, 32).astype(np.uint32)


class LanguageModel(NamedTuple):
    """Languages, their codewords as rows of -1 and 1, and the classifiers' weights, a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords of ``n`` languages: every way to part them in two, or for more than seven the best random code found."""
    if n <= 7:
        sides = np.arange(1, 1 << max(n - 1, 0))
        return np.where(sides >> np.arange(n)[:, None] & 1, 1, -1)
    random, width = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    found = [random.choice([-1, 1], (n, width)) for _ in range(50)]
    return min(found, key=lambda code: np.triu(np.abs(code @ code.T), 1).max())


def letter_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs in a batch of texts, and where each text's begin, in parts of bounded size.

    Every length comes in a part of its own, and so does each stretch of ``CHUNK_BYTES``.
    """
    data, offsets = text_bytes(texts)
    for low in range(0, len(data), CHUNK_BYTES):
        letters, bounds = LETTERS[data[low:low + CHUNK_BYTES + max(SIZES) - 1]], offsets - low
        for size in SIZES:
            total = max(0, min(len(letters) - size + 1, CHUNK_BYTES))
            runs = np.full(total, size, np.uint32)
            for i in range(size):
                runs = (runs ^ letters[i:total + i]) * np.uint32(0x9E3779B1)
            inside = np.ones(total, bool)
            for i in range(1, size):  # runs that would begin in one text and end in the next
                across = bounds[1:-1] - i
                inside[across[(across >= 0) & (across < total)]] = False
            kept = np.concatenate([[0], np.cumsum(inside)])
            yield (runs >> np.uint32(32 - BITS))[inside], kept[np.clip(bounds, 0, total)]


def run_counts(documents: DataFrame) -> DataFrame:
    """How often each run of letters stands in the texts of each language: ``lang``, ``run``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names = batch.column("lang").dictionary_encode()
            owner = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for runs, first in letter_runs(batch.column("text")):
                found, n = np.unique(np.repeat(owner << BITS, np.diff(first)) | runs, return_counts=True)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(found >> BITS)), pa.array(found & (1 << BITS) - 1), pa.array(n)],
                                                 ["lang", "run", "n"])

    return documents.select("text", "lang").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def fit_languages(documents: DataFrame, usable: Column, limit: int = 5_000) -> LanguageModel:
    """Fit on the texts with a ``lang`` that meet ``usable``, about ``limit`` of each language, drawn by their id."""
    known = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {row["lang"]: min(1.0, limit / row["count"]) for row in known.groupBy("lang").count().collect()}
    languages = sorted(shares)
    counts = np.zeros((len(languages), 1 << BITS))
    if languages:
        share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
        drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
        rows = run_counts(drawn).toPandas()
        counts[rows["lang"].map(languages.index).to_numpy(int), rows["run"].to_numpy(int)] = rows["n"]
    codes = codewords(len(languages))
    frequency = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    sides = [np.log((frequency.T @ (codes == side)) / np.maximum((codes == side).sum(0), 1) + 1e-12) for side in (1, -1)]
    return LanguageModel(languages, codes, (sides[0] - sides[1]).astype(np.float32))


def decode(votes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Scores of all languages, a row for each text that add up to 1, from the classifiers' ``votes``."""
    loss = np.column_stack([np.logaddexp(0, -votes * code).sum(1) for code in codes])
    near = np.exp(loss.min(1, keepdims=True) - loss)
    return near / near.sum(1, keepdims=True)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text and one without a letter are undetermined, with a score of 0, and so is every text if no language was
    learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in small_batches(batches):
            votes, length = np.zeros((len(batch), model.codes.shape[1])), np.zeros((len(batch), 1))
            for runs, first in letter_runs(batch.column("text")):
                length[:, 0] += np.diff(first)
                for bit, weights in enumerate(model.weights.T):
                    total = np.concatenate([[0.0], np.cumsum(weights[runs], dtype=float)])
                    votes[:, bit] += total[first[1:]] - total[first[:-1]]
            scores = decode(votes * np.minimum(1, CERTAIN / np.maximum(length, 1)), model.codes)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, scores.argmax(1), len(model.languages))
            score = np.where(lettered, scores.max(1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(best)), pa.array(score), pa.array(score < CLEAR)],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    if not model.languages:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    lettered = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``; a quarter of them is held out from learning to measure the model."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    return identify(documents, fit_languages(documents, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
