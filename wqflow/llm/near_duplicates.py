"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a limit; linked documents
form groups, and the document with the smallest id of each group is kept.

1. Each set is reduced to a sketch with as many bins as coordinates.  Rounds of hashing place every shingle in one
   bin per round, and a bin keeps its smallest value of the first round that reaches it; after as many rounds as there
   are bins, each further round fills one bin for certain.  Two sketches agree in a coordinate with a probability
   equal to the similarity, as with MinHash, at a few hashes per shingle instead of one per coordinate.
2. Documents with equal sets count as one from here on, so large groups of copies cost one row each.
3. Documents that agree in a whole band of coordinates are candidates.  ``BANDS`` and ``BAND_SIZE`` leave a pair at
   similarity 0.8 uncaught once in about 2,000 cases, and at 0.85 once in 5 million.
4. Groups of candidates are compared on their full sets, in blocks of bounded size.  Each block first meets itself and a
   few members that every block of the group meets, which joins a large group of near copies at a cost in proportion to
   its size.  Then only the members left outside the group's largest part are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wqflow.llm.components import connected_components
from wqflow.llm.words import find_words, mix, slice_hashes, small_batches, window_hashes, WORD_POWERS
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

BANDS, BAND_SIZE = 40, 7
BINS = BANDS * BAND_SIZE
EMPTY = np.uint64(2**64 - 1)

#: Documents of one candidate group that a task compares with one another, or with as many others, and their shingles.
BLOCK, BLOCK_SHINGLES = 400, 2_000_000

#: About this many members of a candidate group are compared with all others of the group first.
HEADS = 8


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 52-bit hashes, text after text, and where each text's begin.

    A text with fewer than ``size`` words has its whole word sequence as the only shingle; one without words, none.
    """
    words = find_words(texts, lower=True)
    start, hashes = window_hashes(words, size)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    owner = np.concatenate([words.texts_of()[start], short])
    hashes = np.concatenate([hashes, slice_hashes(words.hashes, words.first[short], words.first[short + 1],
                                                  WORD_POWERS)])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    return keys & np.uint64(2**52 - 1), np.searchsorted(
        keys >> np.uint64(52), np.arange(len(texts) + 1, dtype=np.uint64))


def sketches(shingles: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches, one row per set; the row of an empty set stays ``EMPTY``."""
    n = len(first) - 1
    out = np.full((n, bins), EMPTY)
    owner = np.repeat(np.arange(n), np.diff(first))
    open_sets = np.flatnonzero(np.diff(first))
    for turn in range(2 * bins):
        if not len(open_sets):
            break
        hashes = mix(shingles, turn)
        place = (hashes % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out.reshape(-1), owner * bins + place, (np.uint64(turn) << np.uint64(54)) | (hashes >> np.uint64(10)))
        is_open = np.zeros(n, bool)
        open_sets = open_sets[(out[open_sets] == EMPTY).any(axis=1)]
        is_open[open_sets] = True
        shingles, owner = shingles[is_open[owner]], owner[is_open[owner]]
    return out


def band_keys(sketch: np.ndarray, size: int = BAND_SIZE) -> np.ndarray:
    """One 64-bit key per band of each sketch."""
    keys = np.zeros((len(sketch), sketch.shape[1] // size), np.uint64)
    keys += np.arange(keys.shape[1], dtype=np.uint64)
    for i in range(size):
        keys = mix(keys ^ sketch[:, i::size], i)
    return keys


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document: size of its shingle set, two order-free sums that identify the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, first = shingle_sets(batch.column("text"), shingle)
            sums = []
            for seed in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, seed))])
                sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
            keys = band_keys(sketches(shingles, first))
            bands = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1],
                                             pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *sums, bands],
                ["doc_id", "n_shingles", "set_1", "set_2", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Groups of sets (``id``, ``bands``) that share bands, directly or through others: ``id``, ``component``."""
    rows = sets.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return connected_components(rows.join(shared, "band").where("id <> low").select(
        F.col("id").alias("a"), F.col("low").alias("b")).distinct())


def linked(shingles: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the sets whose similarity is at least ``percent``, from their exact intersections."""
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])[:len(shingles)]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], np.cumsum(new & common)[common] - 1
    both = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // max(n, 1))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        incidence = np.zeros((n, int(column[part][-1]) - low + 1), np.float32)
        incidence[owner[part], column[part] - low] = 1
        both += incidence @ incidence.T
    both = both.astype(np.int64)
    return (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)) & (sizes[:, None] > 0)


def spanning_edges(links: np.ndarray, ids: np.ndarray) -> tuple[list[int], list[int]]:
    """Edges that connect the same documents as the matrix ``links``: each document to the first of its group."""
    a, b, fresh = [], [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if fresh[root]:
            fresh[root], stack = False, [root]
            while stack:
                found = np.flatnonzero(links[stack.pop()] & fresh)
                fresh[found] = False
                stack += found.tolist()
                a += ids[found].tolist()
                b += [int(ids[root])] * len(found)
    return a, b


def compare_blocks(dealt: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Compare the full sets of the documents (``doc_id``, ``text``) dealt to each ``component``, ``i``, ``j``.

    Returns edges ``a``, ``b`` that connect the same documents as all links found there.
    """
    def run(table: pa.Table) -> pa.Table:
        sets = [shingle_sets(batch.column("text"), shingle) for batch in small_batches(iter(
            table.combine_chunks().to_batches()))]
        shingles = np.concatenate([s for s, _ in sets])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
        a, b = spanning_edges(linked(shingles, first, percent), table.column("doc_id").to_numpy())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.select("doc_id", "text", "component", "i", "j").groupBy("component", "i", "j").applyInArrow(run, "a long, b long")


def blocks_of(members: Column) -> Column:
    """Number of blocks for the rows where ``members`` holds."""
    return F.ceil(F.greatest(F.count_if(members) / BLOCK,
                             F.coalesce(F.sum(F.when(members, F.col("n_shingles"))), F.lit(0)) / BLOCK_SHINGLES)).cast("int")


def confirmed_groups(documents: DataFrame, candidates: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Groups of documents (``id``, ``component``) that links connect, within ``candidates`` (with ``n_shingles``)."""
    spark, anyone = documents.sparkSession, F.lit(True)
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"), blocks_of(anyone).alias("blocks"))
    dealt = store(spark, candidates.join(sizes, "component"), "candidates")
    head = (F.col("id") == F.col("component")) | (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < HEADS)
    block = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    own = F.when(head, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block(F.col("blocks"))))
    # The documents are shuffled once, for the texts of all candidates.  These grow with the corpus, so the join has the same
    # plan at every size.
    texts = store(spark, documents.select("doc_id", "text").join(
        dealt.select(F.col("id").alias("doc_id"), "component", own.alias("own")).hint("merge"), "doc_id"), "texts")
    links = store(spark, compare_blocks(texts.withColumn("i", F.explode("own")).withColumn("j", F.col("i")), shingle, percent), "links")
    found = connected_components(links)

    # Groups of one block are done.  In others, what isn't in the largest part yet may still have links to any member.
    part = F.coalesce("part", "id").alias("part")
    members = dealt.where("blocks > 1").join(found.withColumnRenamed("component", "part"), "id", "left").select(
        "id", "component", "n_shingles", part)
    largest = members.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"))
    members = store(spark, members.join(largest, "component").withColumn("outside", F.col("part") != F.col("largest")), "members")
    if members.where("outside").isEmpty():
        return found
    counts = members.groupBy("component").agg(blocks_of(F.col("outside")).alias("few"), blocks_of(~F.col("outside")).alias("most"))
    met = members.join(counts.where("few > 0"), "component").withColumns({
        "block": F.when(F.col("outside"), block(F.col("few"))).otherwise(F.col("few") + block(F.col("most"))),
        "last": F.when(F.col("outside"), F.col("few") + F.col("most") - 1).otherwise(F.col("few") - 1)})
    met = texts.select("doc_id", "text").join(met.select(F.col("id").alias("doc_id"), "component", "block", "last"), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), "last")))
    more = compare_blocks(met.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}), shingle, percent)
    return connected_components(links.union(more))


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group, the document itself if it has no links) and ``kept`` (whether it is that document).  A null or blank text
    has no shingles and no links.  Rows are told apart by ``doc_id``; rows that repeat an id form one group.  A row
    without an id can't be linked: it is kept with a null ``component_id``.  Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    all_sets = store(spark, signatures(documents, shingle), "signatures")
    key = ["n_shingles", "set_1", "set_2"]
    named = all_sets.where("n_shingles > 0 and doc_id is not null")
    sets = store(spark, named.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "sets")
    candidates = candidate_groups(sets.select("id", "bands")).join(sets.select("id", "n_shingles"), "id")
    found = sets.select("id", *key).join(confirmed_groups(documents, candidates, shingle, percent), "id", "left").select(
        *key, F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return all_sets.select("doc_id", *key).join(found, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of three words, at a similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
