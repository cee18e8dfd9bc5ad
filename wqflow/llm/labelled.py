"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def id_remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id's decimal text modulo ``modulus``: a fixed split of documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents that meet ``usable``: ``doc_id``, ``text`` and ``label``.

    The sample is the same in every run.  Documents whose label is null or contradicts itself are left out.  Because
    the sample of labels is bounded, it is broadcast and the texts are read without a shuffle.
    """
    sample = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
              .where("label = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "label"))
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
