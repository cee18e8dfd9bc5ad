"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A document first gets the whole copies that its expected number of copies holds
for certain.  The rest of the target is drawn: each document has a random number ``u`` from its id and is ranked by the
odds of ``u`` divided by the odds of its inclusion, and the lowest ranks are taken until the target is filled.  The
size of the sample is so fixed in words, while documents can have unequal inclusion probabilities.

The plan is a table with one row per source, so it is applied to the documents without moving their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

#: Weights of the sources in the order of their names, repeated as needed, and the most copies of a document.
WEIGHTS, MOST_COPIES = (5, 2, 1), 3

#: Classes of ranks whose words are counted, so that only the ranks of one class have to be sorted.
CLASSES = 4096


def word_count(text: str = "text") -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words that each source is to give: ``source``, ``source_size``, ``mean_weight``, ``target``.

    All words are shared among the sources by weight.  No source gives more than ``most`` times its size; what it
    can't give is shared again by weight.  There is one row per source, so one task can order them.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.try_divide(F.sum(F.col("size") * F.col("weight")), F.sum("size")).alias("mean_weight"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    totals = totals.withColumn("share", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).withColumn(
        "bound", F.col("source_size") * float(most))
    full_at = F.col("bound") / F.col("share")
    order = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("share").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - before) / left
    totals = totals.withColumn("level", F.when(level < full_at, level))
    level = F.max("level").over(Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.withColumn("target", F.least("bound", F.coalesce(F.col("share") * level, F.col("bound")))).select(
        "source", "source_size", "mean_weight", "target")


def copies_for(target: Column, source_size: Column, weight: Column, mean_weight: Column, most: float) -> Column:
    """Copies of a document on average; none in a source without words or weight."""
    even = F.try_divide(F.try_divide(target, source_size) * weight, mean_weight)
    return F.least(F.lit(float(most)), F.coalesce(even, F.lit(0.0)))


def expected_copies(most: float) -> Column:
    """Copies of a document on average, from its source's target and its own weight."""
    return copies_for(F.col("target"), F.col("source_size"), F.col("weight"), F.col("mean_weight"), most)


def pareto_rank(copies: Column, seed: int) -> Column:
    """Odds of a random number that depends on the id only, over the odds of inclusion; null if none is due."""
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    chance = copies - F.floor(copies)
    return F.when(chance > 0, u / (1 - u) * (1 - chance) / chance)


def mixing_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES,
                weight: str | None = None, seed: int = 17) -> DataFrame:
    """The targets, and per source the highest rank to take (``last_rank``) and ``fillers``.

    The next document in rank can be much longer than the words that are still missing, so these are filled with
    shorter ones: of the documents not taken, that with the lowest rank of each class of size, the largest that fits
    first.  There are four classes for each doubling of the size.
    """
    own = F.lit(1.0) if weight is None else F.coalesce(F.col(weight).cast("double"), F.lit(1.0))
    sized = store(documents.sparkSession, documents.select(
        "doc_id", "source", word_count().alias("size"), own.alias("weight")), "sizes")
    targets = store(documents.sparkSession, source_targets(sized, weights, most), "targets")
    copies = expected_copies(most)
    ranked = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "size", "target", F.floor(copies).alias("whole"), pareto_rank(copies, seed).alias("rank"))
    ranked = ranked.withColumn("class", F.floor(F.col("rank") / (1 + F.col("rank")) * CLASSES))
    due = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("due"))
    classes = ranked.where("rank is not null").groupBy(F.col("source").alias("of"), "class").agg(F.sum("size").alias("words"))
    below = F.sum("words").over(Window.partitionBy("of").orderBy("class")) - F.col("words")
    cut = due.join(classes.withColumn("below", below), F.col("source").eqNullSafe(F.col("of"))).where(
        "below <= due").groupBy("source").agg(F.first("due").alias("due"), F.max(F.struct("class", "below")).alias("cut"))
    cut = cut.select(F.col("source").alias("of"), "due", "cut.*").withColumnRenamed("class", "last_class")
    edge = ranked.where("rank is not null").join(cut, F.col("source").eqNullSafe(F.col("of")))
    sum_to = F.col("below") + F.sum("size").over(Window.partitionBy("of").orderBy("rank"))
    taken = edge.where("class = last_class").withColumn("sum_to", sum_to).where("sum_to <= due").groupBy("of").agg(
        F.max("rank").alias("rank_in_class"), F.max("sum_to").alias("sum_to"))
    cut = store(documents.sparkSession, cut.join(
        taken.withColumnRenamed("of", "taken_of"), F.col("of").eqNullSafe(F.col("taken_of")), "left").select(
        "of", (F.col("due") - F.coalesce("sum_to", "below")).alias("missing"),
        F.coalesce("rank_in_class", F.col("last_class") / (CLASSES - F.col("last_class"))).alias("last_rank")), "cuts")
    spare = ranked.join(cut, F.col("source").eqNullSafe(F.col("of"))).where("rank > last_rank and size between 1 and missing")
    spare = spare.groupBy("of", F.floor(4 * F.log2("size")).alias("class")).agg(
        F.min(F.struct("rank", "doc_id", "size")).alias("first"), F.first("missing").alias("missing"))
    fillers = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(F.struct("first.size", "first.doc_id")))),
        F.struct(F.first("missing").alias("missing"), F.array().cast("array<long>").alias("ids")),
        lambda kept, x: F.when(x["size"] <= kept["missing"], F.struct(
            (kept["missing"] - x["size"]).alias("missing"), F.array_append(kept["ids"], x["doc_id"]).alias("ids"))).otherwise(kept),
        lambda kept: kept["ids"])
    filler = spare.groupBy(F.col("of").alias("filler_of")).agg(fillers.alias("fillers"))
    return targets.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").join(
        filler, F.col("source").eqNullSafe(F.col("filler_of")), "left").select(
        F.col("source").alias("mixed source"), "source_size", "mean_weight", "target", "last_rank", "fillers")


def with_copies(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES,
                weight: str | None = None, seed: int = 17) -> DataFrame:
    """``documents`` with ``copies``, the times that the mix takes each, and its source's ``source_size``, ``target``.

    Sources are ordered by code point, a null source last.  Empty and null texts count no words, and a source without
    words has a target of 0; a document without an id is drawn like any other.  The three new columns replace input
    columns of the same names.  Reruns agree, and rows that repeat an id within a source are taken alike.
    """
    spark = documents.sparkSession
    plan = store(spark, mixing_plan(documents, weights, most, weight, seed), "mixing-plan")
    plan = plan.select("mixed source", F.struct(*plan.columns[1:]).alias("mixing plan"))
    own = F.lit(1.0) if weight is None else F.coalesce(F.col(weight).cast("double"), F.lit(1.0))
    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("copies", "source_size", "target")]
    joined = documents.join(plan, F.col("source").eqNullSafe(F.col("mixed source")), "left")
    plan_of = {name: F.col(f"mixing plan.{name}") for name in ("target", "source_size", "mean_weight")}
    copies = copies_for(weight=own, most=most, **plan_of)
    rank = pareto_rank(copies, seed)
    drawn = (rank <= F.col("mixing plan.last_rank")) | ((rank > F.col("mixing plan.last_rank"))
                                                        & F.array_contains("mixing plan.fillers", F.col("doc_id")))
    return joined.select(*kept, (F.floor(copies) + F.coalesce(drawn, F.lit(False)).cast("int")).cast("long").alias("copies"),
                         F.col("mixing plan.source_size").alias("source_size"), F.col("mixing plan.target").alias("target"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all ``documents`` takes, with the sources at weights 5, 2, 1 in turn.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (``size`` times its copies).
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    size = word_count()
    return with_copies(documents).select("doc_id", size.alias("size"), "source_size", "target",
                                         (size * F.col("copies")).alias("taken"))
