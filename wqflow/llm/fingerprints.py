"""Document fingerprints that keep every shingle hash below a fixed fraction of all hash values.

Because the fraction is the same for every text, the fingerprint of a union is the union of fingerprints, and the
likeness or containment of texts of very different length can be estimated from fingerprints alone.  A text with few
hashes below the fraction keeps its ``LEAST`` smallest ones, so that short texts can be compared as well.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.llm.words import mix
from wqflow.sources.tables import read_table

#: Bytes in a shingle, the share of hashes to keep, and the hashes that a text keeps at least if it has them.
SHINGLE, FRACTION, LEAST = 8, 1 / 32, 32
LIMIT = np.uint64(int(FRACTION * 2**64) - 1)


def sketch(text: str) -> np.ndarray:
    """Sorted hashes that stand for a text; an empty text has none, one shorter than a shingle has one."""
    data = text.encode()
    if len(data) < SHINGLE:
        return mix(np.array([int.from_bytes(data, "little") + (len(data) << 56)], np.uint64)) if data else np.zeros(0, np.uint64)
    hashes = mix(np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,)).astype(np.uint64))
    low = np.unique(hashes[hashes <= LIMIT])
    return low if len(low) >= LEAST else np.unique(hashes)[:LEAST]


def completeness(hashes: np.ndarray) -> np.uint64:
    """The value up to which a fingerprint holds every hash of its text."""
    return np.uint64(2**64 - 1) if len(hashes) < LEAST else max(LIMIT, hashes[-1])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles; two empty texts are alike."""
    top = min(completeness(a), completeness(b))
    a, b = a[a <= top], b[b <= top]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts taken together, from theirs: all hashes up to where both are complete."""
    top = min(completeness(a), completeness(b))
    return np.union1d(a[a <= top], b[b <= top])


def containment(part: np.ndarray, whole: np.ndarray) -> float | None:
    """Estimated share of a text's shingles that another text has; None if no hash of the first can be judged.

    The texts may differ in length by any factor.  The estimate rests on the hashes that both fingerprints would hold,
    about one for each 32 bytes of the shorter text.
    """
    known = part[part <= min(completeness(part), completeness(whole))]
    return len(np.intersect1d(known, whole, assume_unique=True)) / len(known) if len(known) else None


def as_string(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8").astype(np.uint64)


def in_id_order(documents: DataFrame) -> DataFrame:
    """Deal texts into segments of descending ids: ``segment``, ``borrowed``, ``doc_id``, ``text``.

    Each segment also borrows the first document of the next one (the last segment that of the first), so that every
    document meets its successor without a global sort.  A row without an id comes last.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("place"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / (4 * partitions) for i in range(1, 4 * partitions)]
    row = texts.agg(F.max("place"), F.percentile_approx("place", steps, 100 * partitions)).first()
    heads = sorted({row[0], *(row[1] or [])} - {None}, reverse=True)
    first_ids = F.array(*map(F.lit, heads)).cast("array<long>")
    own = F.size(F.filter(first_ids, lambda head: head >= F.col("place"))) - 1
    before = F.pmod(own - 1, F.lit(max(len(heads), 1)))
    places = F.when(F.array_contains(first_ids, F.col("place")), F.array(
        F.struct(own.alias("segment"), F.lit(False).alias("borrowed")),
        F.struct(before.alias("segment"), F.lit(True).alias("borrowed")))).otherwise(
        F.array(F.struct(own.alias("segment"), F.lit(False).alias("borrowed"))))
    return texts.select(F.inline(places), "doc_id", "text", "place").repartition(partitions, "segment").sortWithinPartitions(
        "segment", "borrowed", F.desc("place"), "text")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one, whose last third begins like the next document in descending id order.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    text to the edited one, ``near_edited``, and to the next document, ``near_next``, and ``contained_next``, the share of
    the text that the next document contains (null if unknown).  A null text is empty; rows that repeat an id follow one
    another in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for segment, borrowed, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own = sketch(text) if last or not borrowed else None
                if last and last[0] == segment:
                    _, last_id, before, hashes = last
                    n = len(before) // 3
                    edited = before[:len(before) - n] + text[:n]
                    changed = sketch(edited)
                    rows.append((last_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), as_string(hashes),
                                 as_string(changed), likeness(hashes, changed), likeness(hashes, own), containment(hashes, own)))
                last = None if borrowed else (segment, doc_id, text, own)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
                [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 3)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "contained_next"]
    return in_id_order(documents).select("segment", "borrowed", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, contained_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
