"""Turns crawled documents into a training mix: five stages, each written as Parquet and read by the next.

``run(spark, sf_dir)`` applies ``STAGES`` in order to the ``documents`` table.  Every stage takes (spark, docs, sf_dir);
all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.llm.decontamination import benchmark_leaks
from wqflow.llm.near_duplicates import near_duplicate_groups
from wqflow.llm.quality import fit_quality, keep_good
from wqflow.llm.site_lines import drop_site_lines
from wqflow.llm.source_mixing import with_copies
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model, fitted on the labelled ones, scores as good."""
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True)))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that are common on their own source, and count the characters again."""
    cleaned = drop_site_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    dropped = store(spark, near_duplicate_groups(docs).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = store(spark, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents that the target weights of their sources take, with the number of copies."""
    return with_copies(docs).where("copies > 0")


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
