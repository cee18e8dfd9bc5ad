"""Finding benchmark items in documents, also where a few words were changed.

An item counts as found where a run of words lies within ``EDITS`` (a share of the item's words) of it, counted in
words inserted, deleted or replaced.

1. Windows as long as an item are taken at every word of every document.  An item with ``n`` words and ``k`` edits
   keeps at least ``n - 1 - 2k`` of its pairs of neighbouring words, so windows with fewer pairs that items of this
   length have are passed over without a loss.
2. Each other window is embedded by a random walk (CGK): the walk reads the window once and stays at a word or steps on
   by a random bit that depends on the word and the step.  Walks over two similar texts fall into step again after an
   edit, so a small edit distance becomes a small Hamming distance.
3. Random positions of the embedding are sampled into a key, again and again; a window that shares a key with an item
   of its length is a candidate.  The number of keys follows from the recall that is aimed at.
4. Around each candidate, the run of words with the smallest edit distance to the item is searched exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.llm.words import WORD_POWERS, Words, find_words, mix, slice_hashes, small_batches, window_hashes
from wqflow.sources.tables import read_table

#: Share of an item's words that may be edited, and the share of such windows that the sampling is to catch.
EDITS, RECALL = 0.2, 0.99

#: Positions in a key, and the share of equal positions that is expected in embeddings at the limit of edits.
POSITIONS, AGREEMENT = 3, 0.4

#: Random walks; each serves an equal share of the keys.  One walk may fall out of step for good, so many are taken.
WALKS = 16

#: Items with fewer words are found only where they stand unchanged: an edit would make them common speech.
LEAST_WORDS = 8

#: Items that are sent to the tasks at a time, and windows that are embedded at a time.
BLOCK, WINDOWS = 20_000, 20_000


def allowed_edits(n: int) -> int:
    return int(EDITS * n)


def steps(size: np.ndarray) -> np.ndarray:
    """Steps of a walk over ``size`` words: few enough that it rarely runs past them, where all windows would agree."""
    return 3 * size // 2


def embed(words: np.ndarray, start: np.ndarray, size: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of the windows of ``size`` words that begin at ``start``, one row per step."""
    padded = np.append(words, np.uint64(0))
    at, end = start.copy(), start + size
    out = np.empty((int(steps(size).max(initial=0)), len(start)), np.uint64)
    for step in range(len(out)):
        out[step] = padded[np.where(at < end, at, len(words))]
        at += (mix(out[step], 1000 * walk + step) >> np.uint64(63)).astype(np.int64)
    return out


def sampled_keys(words: np.ndarray, start: np.ndarray, size: np.ndarray, recall: float = RECALL) -> np.ndarray:
    """Keys of each window from its size and random positions of its embeddings, one row per key."""
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT**POSITIONS) / WALKS)
    keys = []
    for walk in range(WALKS):
        embedded = embed(words, start, size, walk)
        for turn, places in enumerate(np.random.default_rng(walk).random((repeats, POSITIONS))):
            key = size.astype(np.uint64) * np.uint64(WALKS * repeats) + np.uint64(walk * repeats + turn)
            for place in places:
                key = mix(key ^ embedded[(place * steps(size)).astype(np.int64), np.arange(len(start))], 5)
            keys.append(key)
    return np.array(keys)


def edit_distances(a: list[int], b: list[int], anywhere: bool = False) -> list[int]:
    """Words to insert, delete or replace to turn ``a`` into ``b[:j]``, for every ``j`` from 0.

    With ``anywhere``, into the run that ends before ``j`` and is nearest to ``a``.  A column of the table of distances
    is held as the bits of two numbers.
    """
    full, last, places = (1 << len(a)) - 1, 1 << len(a) >> 1, {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    up, down, distances = full, 0, [len(a)]
    for y in b:
        same = places.get(y, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = (down | ~(level | up)) & full, up & level
        distances.append(distances[-1] + bool(rise & last) - bool(fall & last))
        rise = (rise << 1 | (not anywhere)) & full
        up, down = (fall << 1 | ~(same | down | rise)) & full, rise & (same | down)
    return distances


def nearest_run(item: list[int], words: list[int]) -> tuple[int, int, int]:
    """Edit distance, start and length of the first and shortest run of ``words`` that is nearest to ``item``."""
    ends = edit_distances(item, words, anywhere=True)
    distance = min(ends)
    end = ends.index(distance)
    length = edit_distances(item[::-1], words[:end][::-1]).index(distance)
    return distance, end - length, length


class Items:
    """Benchmark items, ready to be looked for in batches of texts."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = find_words(pa.array(texts, pa.string()), lower=True)
        self.ids = ids
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        sizes = words.counts()
        start, pairs = window_hashes(words, 2)
        self.pairs, place = np.unique(pairs, return_inverse=True)
        #: Per pair of words, a bit for each length of the items that have it (lengths that are equal modulo 64 share one).
        self.lengths = np.zeros(len(self.pairs) + 1, np.uint64)
        np.bitwise_or.at(self.lengths, place, np.uint64(1) << (sizes[words.texts_of()[start]] % 64).astype(np.uint64))
        self.sizes = np.unique(sizes[sizes >= LEAST_WORDS])
        #: Per length, the hashes of the short items and their numbers.
        self.short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < LEAST_WORDS)]).tolist():
            which = np.flatnonzero(sizes == size)
            self.short[size] = slice_hashes(words.hashes, words.first[which], words.first[which] + size, WORD_POWERS), which
        members = np.flatnonzero(sizes >= LEAST_WORDS)
        keys = sampled_keys(words.hashes, words.first[members], sizes[members])
        order = np.argsort(keys.reshape(-1), kind="stable")
        self.keys, self.owner = keys.reshape(-1)[order], np.tile(members, len(keys))[order]

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the windows with enough pairs of items of their size; equal ones of a text count once."""
        pairs = window_pairs(words.hashes)
        place = np.searchsorted(self.pairs, pairs)
        place[np.append(self.pairs, np.uint64(0))[place] != pairs] = len(self.pairs)
        lengths, of = self.lengths[place], words.texts_of()
        starts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in self.sizes.tolist():
            least = size - 1 - 2 * allowed_edits(size)
            known = (lengths >> np.uint64(size % 64)) & np.uint64(1) != 0
            if len(known) >= size - 1 and np.count_nonzero(known) >= least:
                total = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
                start = np.flatnonzero(total[size - 1:] - total[:len(total) - size + 1] >= least)
                starts.append(start[of[start] == of[start + size - 1]])
                sizes.append(np.full(len(starts[-1]), size))
        start, size = np.concatenate(starts), np.concatenate(sizes)
        content = slice_hashes(words.hashes, start, start + size, WORD_POWERS) ^ mix(of[start].astype(np.uint64))
        once = np.unique(content, return_index=True)[1]
        return start[once], size[once]

    def candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        """Pairs of window start and item that share a key, those with most keys in common first."""
        all_starts, all_sizes = self.windows(words)
        for part in range(0, len(all_starts), WINDOWS):
            start, size = all_starts[part:part + WINDOWS], all_sizes[part:part + WINDOWS]
            found = sampled_keys(words.hashes, start, size).reshape(-1)
            low, high = np.searchsorted(self.keys, found), np.searchsorted(self.keys, found, "right")
            which = np.repeat(np.arange(len(found)), high - low)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            pair, votes = np.unique(start[which % len(start)] * len(self.words) + self.owner[low[which] + nth],
                                    return_counts=True)
            for x in pair[np.argsort(-votes, kind="stable")].tolist():
                yield divmod(x, len(self.words))


    def unchanged(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, words, item) wherever a short item stands as it is."""
        for size, (wanted, which) in self.short.items():
            start, hashes = window_hashes(words, size)
            for at in np.flatnonzero(np.isin(hashes, wanted)).tolist():
                yield from ((int(start[at]), size, int(item)) for item in which[wanted == hashes[at]])


def window_pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all neighbouring words, as ``window_hashes`` gives them for one text."""
    start = np.arange(max(0, len(hashes) - 1))
    return slice_hashes(hashes, start, start + 2, WORD_POWERS)


def spaced(words: Words, gap: int) -> Words:
    """The words with ``gap`` empty places after each text, so that a window may reach past the text's end."""
    hashes = np.zeros(len(words.hashes) + gap * (len(words.first) - 1), np.uint64)
    hashes[np.arange(len(words.hashes)) + gap * words.texts_of()] = words.hashes
    return words._replace(hashes=hashes, first=words.first + gap * np.arange(len(words.first)))


def found_items(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text number, item number, edit distance, first word, words) of the best place of each item in each text."""
    words = spaced(find_words(texts, lower=True), allowed_edits(int(items.sizes.max(initial=0))))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for start, item in items.candidates(words):
        text = int(np.searchsorted(words.first, start, "right")) - 1
        if best.get((text, item), (1,))[0]:
            size = len(items.words[item])
            edits, first = allowed_edits(size), int(words.first[text])
            low, high = max(first, start - edits), min(int(words.first[text + 1]), start + size + edits)
            distance, at, length = nearest_run(items.words[item].tolist(), words.hashes[low:high].tolist())
            if distance <= edits:
                here = distance, low + at - first, length
                best[text, item] = min(here, best.get((text, item), here))
    for start, size, item in items.unchanged(words):
        text = int(np.searchsorted(words.first, start, "right")) - 1
        best.setdefault((text, item), (0, start - int(words.first[text]), size))
    return [(*pair, *place) for pair, place in sorted(best.items())]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words``, ``distance``.

    ``n_words`` is the length of the run found, which differs from the item's where words were inserted or deleted.

    One row per row of ``documents`` and item, for the place with the fewest edits.  Null or blank texts hold nothing,
    and null or blank items are found nowhere.  Items of fewer than ``LEAST_WORDS`` words must stand unchanged.  The benchmark is read in blocks of ``BLOCK`` items, with
    one pass over the documents for each, so what a task holds is bounded whatever its size.
    """
    named = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, math.ceil(named.count() / BLOCK))
    schema = "doc_id long, item_id long, first_word long, n_words long, distance long"
    out = None
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()

        def run(batches: Iterator[pa.RecordBatch], items=Items(*map(list, zip(*rows))) if rows else Items([], [])
                ) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, limit=3 << 20):
                ids = batch.column("doc_id")
                found = [(ids[text].as_py(), items.ids[item], start, length, distance)
                         for text, item, distance, start, length in found_items(batch.column("text"), items)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), pa.int64()) for c in (zip(*found) if found else [()] * 5)],
                    ["doc_id", "item_id", "first_word", "n_words", "distance"])

        part = documents.select("doc_id", "text").mapInArrow(run, schema)
        out = part if out is None else out.union(part)
    return out


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` that stand in ``documents``, up to a fifth of their words edited."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
