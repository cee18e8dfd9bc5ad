"""A Merkle manifest of a dataset: one digest that vouches for every document, and a short proof for each.

Documents are the leaves of one tree per source, in the order of their ids, and the sources' roots are the leaves of one
more tree.  Up to three neighbouring nodes make the node above them, until one is left.

Trees are cut into aligned subtrees of ``HEIGHT`` levels, so that a task holds few nodes however large a tree is, and the
roots of the subtrees are the leaves of the next round.  A subtree is stored as one value in van Emde Boas layout: its
upper half comes first, then each subtree of its lower half, all laid out the same way.  The way from a leaf to the root
thus stays in few neighbouring pieces for any size of cache or disk page, and ``address`` finds a node without pointers,
both to build a subtree and to look up the siblings that a proof needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

#: Children of a node, levels below the root of a stored subtree, and the leaves of such a subtree.
FAN, HEIGHT = 3, 6
WIDTH = FAN**HEIGHT

#: Length of a digest in hexadecimal digits.
DIGITS = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """Stored subtrees of the documents' trees and of the tree of sources, lowest level first."""

    documents: list[DataFrame]
    sources: list[DataFrame]


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields, each with its length so that no two documents read alike."""
    values = [F.col(name).cast("string") for name in FIELDS[:-1]] + [F.col("text") if text is None else text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


@cache
def address(levels: int, depth: int, at: int) -> int:
    """Where node ``at`` of a depth stands in a complete subtree of ``levels`` levels in van Emde Boas layout."""
    upper = levels // 2
    if not upper:
        return 0
    if depth < upper:
        return address(upper, depth, at)
    below = FAN ** (depth - upper)
    return nodes_in(upper) + at // below * nodes_in(levels - upper) + address(levels - upper, depth - upper, at % below)


def nodes_in(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def join_digests(texts: str) -> str:
    return sha256(texts.encode()).hexdigest()


def build_subtree(leaves: list[str], height: int) -> tuple[str, str]:
    """The nodes above ``leaves``, as one text in van Emde Boas layout, and their root; absent nodes are blank."""
    out = [" " * DIGITS] * nodes_in(height + 1)
    for depth in range(height, -1, -1):
        for at, node in enumerate(leaves):
            out[address(height + 1, depth, at)] = node
        if depth:
            leaves = [join_digests("".join(leaves[i:i + FAN])) for i in range(0, len(leaves), FAN)]
    return "".join(out), leaves[0]


def siblings(nodes: str, height: int, at: int) -> list[tuple[str, str]]:
    """For each level above leaf ``at`` of a stored subtree: the siblings before it and those after it."""
    found = []
    for depth in range(height, 0, -1):
        first = at - at % FAN
        run = [nodes[DIGITS * a:DIGITS * (a + 1)].strip() for a in (address(height + 1, depth, first + i) for i in range(FAN))]
        found.append(("".join(run[:at - first]), "".join(run[at - first + 1:])))
        at //= FAN
    return found


def fold(digest: str, way: list[tuple[str, str]]) -> str:
    """The root that a digest leads to with the siblings on its way."""
    for before, after in way:
        digest = join_digests(before + digest + after)
    return digest


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place from 0 in the given order (nulls first), without sorting in one task.

    Ranges of the order are sorted apart and written; then each is shifted by the number of rows before it.
    """
    placed = store(rows.sparkSession, rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "ordered").withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("range").agg(F.count("*").alias("rows"))
    ranges = ranges.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(ranges, "range").select(*rows.columns, number.alias("number"))


def subtrees(nodes: DataFrame) -> DataFrame:
    """Group nodes (``tree``, ``at``, ``size`` of their level, ``digest``) into stored subtrees.

    Returns ``tree``, ``block``, ``size``, ``leaves``, ``height``, ``nodes`` and ``root``.  The last subtree of a tree
    that goes on above has the full height too, even with one leaf.
    """

    def build(table: pa.Table) -> pa.Table:
        at, size = table.column("at").to_numpy(), table.column("size")[0].as_py()
        leaves = table.column("digest").take(pa.array(np.argsort(at))).to_pylist()
        height = HEIGHT if size > WIDTH else next(h for h in range(HEIGHT + 1) if FAN**h >= size)
        laid, root = build_subtree(leaves, height)
        return pa.table({"tree": [table.column("tree")[0].as_py()], "block": [int(at[0]) // WIDTH], "size": [size],
                         "leaves": [len(leaves)], "height": [height], "nodes": [laid], "root": [root]})

    return nodes.withColumn("block", F.floor(F.col("at") / WIDTH)).groupBy("tree", "block").applyInArrow(
        build, "tree long, block long, size long, leaves long, height long, nodes string, root string")


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build and store all trees of ``nodes``, one level of subtrees after the other."""
    levels = []
    while not levels or not nodes.isEmpty():
        levels.append(store(nodes.sparkSession, subtrees(nodes), "subtrees"))
        nodes = levels[-1].where(F.col("size") > WIDTH).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / WIDTH).alias("size"), F.col("root").alias("digest"))
    return levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the trees of ``leaves`` (``tree``, the source's place among all; ``at``, ``size``, ``digest``)."""
    documents = build_levels(leaves)
    roots = None
    for level in documents:
        ended = level.where(F.col("size") <= WIDTH).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("digest"))
        roots = ended if roots is None else roots.union(ended)
    return Manifest(documents, build_levels(roots.withColumn("size", F.lit(roots.count()))))


def ways(blocks: DataFrame) -> DataFrame:
    """For each leaf of some subtrees, ``tree`` and ``at``, with its ``digest`` and its ``way`` to the manifest's root.

    ``blocks`` also have the ``way`` above them and the ``top`` that it leads to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                height, nodes = row["height"], row["nodes"]
                own = [[{"before": b, "after": a} for b, a in siblings(nodes, height, at)] for at in range(row["leaves"])]
                found = [nodes[DIGITS * a:DIGITS * (a + 1)] for a in (address(height + 1, height, at) for at in range(len(own)))]
                yield pa.RecordBatch.from_pylist([
                    {"tree": row["tree"], "at": WIDTH * row["block"] + at, "digest": digest, "way": way + row["way"], "top": row["top"],
                     "subroot": row["subroot"]} for at, (digest, way) in enumerate(zip(found, own))], WAY)

    return blocks.select("tree", "block", "leaves", "height", "nodes", "way", "top", "subroot").mapInArrow(
        run, "tree long, at long, digest string, way array<struct<before string, after string>>, top string, subroot string")


WAY = pa.schema({"tree": pa.int64(), "at": pa.int64(), "digest": pa.string(), "way": pa.list_(pa.struct(
    {"before": pa.string(), "after": pa.string()})), "top": pa.string(), "subroot": pa.string()})


def with_ways(manifest: Manifest) -> DataFrame:
    """The lowest subtrees of the documents with the ``way`` from their roots to the ``top``, and their ``subroot``."""
    above = None
    for level in reversed(manifest.sources):
        blocks = level.withColumns({"way": F.expr("array()").cast("array<struct<before string, after string>>"), "top": F.col("root"), "subroot": F.lit(None).cast(
            "string")}) if above is None else level.join(above, ["tree", "block"])
        above = ways(blocks).withColumnRenamed("at", "block").drop("digest")
        tops = ways(blocks).select(F.col("at").alias("tree"), "way", "top", F.col("digest").alias("subroot"))
    above = None
    for level in reversed(manifest.documents):
        blocks = level.where(F.col("size") <= WIDTH).join(tops, "tree")
        if above is not None:
            blocks = blocks.unionByName(level.where(F.col("size") > WIDTH).join(above, ["tree", "block"]))
        above = ways(blocks).withColumnRenamed("at", "block").drop("digest")
    return blocks


def prove(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Check documents as they are ``seen`` now against the manifest.

    ``leaves`` are those of all or some documents, with ``doc_id``, ``tree``, ``at``, ``digest`` and ``seen``.  Returns ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (digest of all siblings on the way), ``folded_root`` (where ``seen`` leads) and ``verified``.
    """

    def check(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        block, out = blocks.to_pylist()[0], []
        above = [(x["before"], x["after"]) for x in block["way"]]
        for row in leaves.to_pylist():
            way = siblings(block["nodes"], block["height"], row["at"] % WIDTH) + above
            root = fold(row["seen"], way)
            out.append((row["doc_id"], row["digest"], block["subroot"], block["top"], join_digests("".join(map("".join, way))), root, root == block["top"]))
        kinds = [pa.int64()] + 5 * [pa.string()] + [pa.bool_()]
        names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
        return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*out)) or [()] * 7, kinds)], names)

    asked = leaves.select("doc_id", "at", "digest", "seen", "tree", F.floor(F.col("at") / WIDTH).alias("block"))
    return asked.groupBy("tree", "block").cogroup(with_ways(manifest).groupBy("tree", "block")).applyInArrow(
        check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def placed_leaves(documents: DataFrame, seen: Column) -> DataFrame:
    """The documents' leaves in their trees, with the text ``seen`` now: what ``build_manifest`` and ``prove`` take.

    Within a source, leaves are ordered by id; rows that repeat an id by their digest.  A null source comes first.
    """
    digests = store(documents.sparkSession, documents.select(  # so that finding the ranges doesn't read the texts again
        "source", "doc_id", leaf_digest().alias("digest"), leaf_digest(seen).alias("seen")), "digests")
    leaves = store(documents.sparkSession, numbered(digests, "source", "doc_id", "digest"), "leaves")
    trees = numbered(leaves.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size")), "first")
    trees = trees.select(F.col("source").alias("of"), "first", "size", F.col("number").alias("tree"))
    return leaves.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest", "seen")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of ``documents``, and which of them it still vouches for after line breaks were lost in about half.

    A document with an even checksum of its id is seen without its line feeds.  Returns the columns of ``prove``; an
    empty table gives no rows.
    """
    documents = read_table(spark, data_dir, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = placed_leaves(documents, F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text")))
    return prove(leaves, build_manifest(leaves))
