"""Removing passages that an earlier document already has, with Aho-Corasick automata over words.

A passage is a window of ``PASSAGE`` words.  A document loses every word that lies in a window whose word sequence also
starts in a document with a smaller id.

1. Of the word runs of ``GRAM`` words inside a window, the one with the smallest hash is the window's anchor.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs, so documents are compared by about one
   anchor for each sixteen windows.
2. Only windows whose anchor also occurs in another document are hashed, and the first document of each is found:
   these are the confirmed passages.
3. The passages of each batch of documents are compiled into an automaton, and all documents of the batch are
   streamed through it to locate every occurrence.  A run of overlapping passages is covered by a few of them, so an
   automaton stays in proportion to the texts of its batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.llm.words import Words, find_words, small_batches, window_hashes
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

PASSAGE, GRAM = 50, 20

#: What tells rows apart: the id, and a hash of the text in case that rows repeat an id.
KEY = ["doc_id", "version"]


def smallest_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    lowest, width = values, 1
    while 2 * width <= size:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    return np.minimum(lowest[:len(values) - size + 1], lowest[size - width:])


def passages(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor of every window of ``size`` words that lies in one text."""
    start, hashes = window_hashes(words, size)
    if not len(start):
        return start, hashes, hashes
    gram = min(GRAM, size)
    flat = Words(words.hashes, np.array([0, len(words.hashes)]), words.start, words.end, words.data)
    return start, hashes, smallest_in_windows(window_hashes(flat, gram)[1], size - gram + 1)[start]


def as_lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The distinct values of each text as a list column."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], np.arange(n + 1)), pa.int32()),
                                    pa.array(values[new].view(np.int64)))


def anchors(documents: DataFrame, size: int) -> DataFrame:
    """Per document, told apart by ``KEY``, its distinct ``anchors`` and a ``digest`` of all its words, null for fewer than ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"))
            start, _, anchor = passages(words, size)
            digests = [hashlib.md5(words.hashes[a:b].tobytes()).digest() if b - a >= size else None
                       for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, KEY), pa.array(digests, pa.binary()), as_lists(words.texts_of()[start], anchor, len(batch))],
                [*KEY, "digest", "anchors"])

    return documents.where("doc_id is not null").select(*KEY, "text").mapInArrow(
        run, "doc_id long, version long, digest binary, anchors array<long>")


def shared_by_documents(values: DataFrame, name: str) -> DataFrame:
    """Values in the list column ``name`` that several documents have: ``value`` and its ``first_id``."""
    return values.select("doc_id", F.explode(name).alias("value")).groupBy("value").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id").drop("last_id")


def candidate_windows(documents: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """Per document the hashes of its ``windows`` whose anchor is in its list ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"))
            start, hashes, anchor = passages(words, size)
            owner = words.texts_of()[start]
            chosen = np.zeros(len(start), bool)
            first = np.searchsorted(owner, np.arange(len(batch) + 1))
            for text, known in enumerate(batch.column("shared")):
                part = slice(first[text], first[text + 1])
                chosen[part] = np.isin(anchor[part], known.values.to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), as_lists(owner[chosen], hashes[chosen], len(batch))],
                                             [*KEY, "windows"])

    return documents.select(*KEY, "text").join(shared.hint("merge"), KEY).mapInArrow(
        run, "doc_id long, version long, windows array<long>")


def covering(start: np.ndarray, size: int) -> list[int]:
    """A few of the sorted window starts that cover the same words: each run's first, last and some between."""
    chosen = []
    for run in np.split(start, np.flatnonzero(np.diff(start) > 1) + 1):
        chosen += [*run[::size].tolist(), int(run[-1])] if len(run) else []
    return chosen


def located(words: Words, ids: list[int | None], confirmed: list[dict[int, int] | int | None], size: int) -> np.ndarray:
    """Marks the words in passages of earlier documents.

    ``confirmed`` holds for each text its confirmed windows with the first document of each, or only the id of an
    earlier document with the same words, or None.
    """
    marked = np.zeros(len(words.hashes) + 1, np.int64)
    if not any(x is not None for x in confirmed):
        return marked[:-1] > 0
    letters = np.unique(words.hashes, return_inverse=True)[1]
    start, hashes, _ = passages(words, size)
    bounds = np.searchsorted(start, words.first)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for text, known in enumerate(confirmed):
        if known is not None:
            own, own_hashes = start[bounds[text]:bounds[text + 1]], hashes[bounds[text]:bounds[text + 1]].view(np.int64)
            if isinstance(known, dict):
                own = own[np.isin(own_hashes, np.fromiter(known, np.int64, len(known)))]
            for at in covering(own, size):
                phrase = tuple(letters[at:at + size].tolist())
                first = known[int(own_hashes[at - words.first[text]])] if isinstance(known, dict) else known
                automaton.add_word(phrase, min(first, automaton.get(phrase, first)))
    automaton.make_automaton()
    for text, doc_id in enumerate(ids):
        begin, end = words.first[text], words.first[text + 1]
        if doc_id is not None and end - begin >= size:
            for last, first in automaton.iter(tuple(letters[begin:end].tolist())):
                if first < doc_id:
                    marked[begin + last + 1 - size] += 1
                    marked[begin + last + 1] -= 1
    return np.cumsum(marked[:-1]) > 0


def without_repeated_passages(documents: DataFrame, size: int = PASSAGE) -> DataFrame:
    """Remove the words of passages that also start in a document with a smaller id.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one blank.  Passages are judged on the texts as they come in.  A null text has no words; a row without an
    id keeps its text and removes nothing from others; rows with the same id don't affect each other.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    found = store(spark, anchors(documents, size), "anchors")
    copies = store(spark, found.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("same_as"), F.max("doc_id").alias("last_id")).where("same_as < last_id").drop("last_id"), "copies")
    found = store(spark, found.join(copies, "digest", "left").select(
        *KEY, "anchors", F.when(F.col("same_as") < F.col("doc_id"), F.col("same_as")).alias("same_as")), "anchors")
    originals = found.where("same_as is null").select(*KEY, "anchors")
    shared = originals.select(*KEY, F.explode("anchors").alias("value")).join(
        shared_by_documents(originals, "anchors"), "value").groupBy(KEY).agg(F.collect_set("value").alias("shared"))
    windows = store(spark, candidate_windows(documents, shared, size), "windows")
    confirmed = windows.select(*KEY, F.explode("windows").alias("value")).join(
        shared_by_documents(windows, "windows"), "value").where("first_id < doc_id").groupBy(KEY).agg(
        F.collect_set(F.struct("value", "first_id")).alias("confirmed"))
    confirmed = confirmed.select(*KEY, "confirmed.value", "confirmed.first_id", F.lit(None).cast("long").alias("same_as")).union(
        found.where("same_as is not null").select(*KEY, F.lit(None), F.lit(None), "same_as").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"))
            known = [same if same is not None else dict(zip(value, first)) if value else None for value, first, same in zip(
                *(batch.column(name).to_pylist() for name in ("value", "first_id", "same_as")))]
            removed = located(words, batch.column("doc_id").to_pylist(), known, size)
            kept, n_removed = [], []
            for text, begin, end in zip(batch.column("text").to_pylist(), words.first[:-1], words.first[1:]):
                gone = removed[begin:end]
                kept.append(b" ".join(compress((text or "").encode().split(), (~gone).tolist())).decode())
                n_removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return documents.join(confirmed.hint("merge"), KEY, "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages of 50 words: word counts and a digest of the remaining words."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
