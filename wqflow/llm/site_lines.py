"""Removing boilerplate lines by how common they are within their site.

A menu or a footer stands on a large share of one site's pages, and hardly anywhere else, so each line's page count is
compared with the page count of its own site.  Near copies of a page count once: the lines that they share are the
text that was copied, not boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wqflow.llm.near_duplicates import near_duplicate_groups
from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

#: Share of a site's pages above which a line is boilerplate, and the pages that it must stand on at least.
RATIO, LEAST_PAGES = 0.05, 5


def line_key(line: Column) -> Column:
    """What lines are compared by: a hash of the line without blanks at its ends, null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.xxhash64(bare))


def repeated_pages(documents: DataFrame, site: str = "source") -> DataFrame:
    """Documents that have a near-duplicate with a smaller id on their own site: ``doc_id``."""
    groups = store(documents.sparkSession, near_duplicate_groups(documents).where("not kept").select(
        "doc_id", "component_id").distinct(), "near-copies")
    members = groups.union(groups.select("component_id", "component_id").distinct()).join(
        documents.select("doc_id", F.col(site).alias("site")), "doc_id")
    first = members.groupBy(F.col("site").alias("of"), "component_id").agg(F.min("doc_id").alias("first_id"))
    return members.join(first, (members["component_id"] == first["component_id"]) & F.col("site").eqNullSafe(F.col("of"))).where(
        "doc_id > first_id").select("doc_id").distinct()


def boilerplate_lines(documents: DataFrame, site: str = "source", ratio: float = RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site, the keys of the lines on more than ``ratio`` of its pages: ``site``, ``keys``.

    Near-duplicates and pages with the same lines count as one, in a line's pages and in the site's: copies of a text say
    nothing about which of its lines are boilerplate.  A site's list holds at most (distinct lines per page) / ``ratio`` keys, however
    many pages the site has.  A page counts once per line.  Pages without a site count as one site.
    """
    keys = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), line_key), lambda key: key.isNotNull()))
    copies = store(documents.sparkSession, repeated_pages(documents, site), "repeated-pages")
    pages = documents.select("doc_id", F.col(site).alias("site"), keys.alias("page")).join(copies, "doc_id", "left_anti").select(
        "site", "page").distinct()
    lines = pages.select("site", F.explode("page").alias("key")).groupBy("site", "key").agg(F.count("*").alias("pages"))
    totals = pages.groupBy(F.col("site").alias("own_site")).agg(F.count("*").alias("all_pages"))
    return (lines.where(F.col("pages") >= least_pages)
            .join(totals, F.col("site").eqNullSafe(F.col("own_site")))
            .where(F.col("pages") > ratio * F.col("all_pages")).groupBy("site").agg(F.collect_list("key").alias("keys")))


def with_kept_lines(documents: DataFrame, site: str = "source", ratio: float = RATIO,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add ``kept lines``: the lines of ``text`` that aren't boilerplate on their site, null for a null text.

    The short table of boilerplate is written first, so that the planner knows its size when it chooses how to join
    it to the texts; the side of the texts can be split where one site has most of them.
    """
    found = store(documents.sparkSession, boilerplate_lines(documents, site, ratio, least_pages), "site-lines").select(
        F.col("site").alias("boilerplate site"), F.col("keys").alias("boilerplate keys"))
    joined = documents.join(found, F.col(site).eqNullSafe(F.col("boilerplate site")), "left")
    return joined.withColumn("kept lines", F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(
        F.array_contains("boilerplate keys", line_key(line)), F.lit(False)))).drop("boilerplate site", "boilerplate keys")


def drop_site_lines(documents: DataFrame, site: str = "source", ratio: float = RATIO,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """Rewrite ``text`` without the lines that are boilerplate on their site; other columns stay as they are.

    A null text stays null, a text of boilerplate only becomes empty, and blank lines are kept.
    """
    return with_kept_lines(documents, site, ratio, least_pages).withColumn(
        "text", F.array_join("kept lines", "\n")).drop("kept lines")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that stand on over a twentieth of their source's documents.

    Returns ``doc_id``, ``n_lines`` and ``n_dropped`` (0 for a null text) and the remaining ``text``.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return with_kept_lines(documents).select(
        "doc_id", n_lines.alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines - F.size("kept lines")).alias("n_dropped"),
        F.array_join("kept lines", "\n").alias("text"))
