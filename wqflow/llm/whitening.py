"""Whitening embeddings along their principal components, by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a matrix X that is never multiplied out.  Starting from random directions V, the products X·V
and Xᵀ·U alternate and turn X into a small bidiagonal matrix, whose singular values and vectors are those of X.

* A whole block of directions goes through each pass over the vectors, which needs as many times fewer passes and also
  finds components of equal variance.  A task forms X·v and then Xᵀ·u of its own rows, so nothing as long as X is kept.
* Every new direction is made orthogonal to all earlier ones, on both sides and twice.
* Left directions are held as the combinations of columns of X that they are, so the driver keeps matrices of the size
  of (dimensions x directions) only.

Vectors are first put on a grid of 1/64, so that their sums and deviations are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wqflow.sources.sinks import store
from wqflow.sources.tables import read_table

#: Steps of the grid per unit, and what is added to make grid values positive.
STEPS, SHIFT = 64, 1_000_000

#: Share of the largest variance under which a direction counts as constant.
CONSTANT = 1e-12


class Whitening(NamedTuple):
    """What the fit list tells: its size and sums, the components as columns, and how they came out."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a usable vector, on the grid: ``vec_id`` and ``x`` (array of long).

    Null vectors and those with null, non-finite or absurd (2**31 and beyond) entries are left out.  If lengths differ,
    the most common one stays, of equally common ones the longest.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float(1 << 31), F.lit(False)) & ~F.isnan(c))
    rows = embeddings.where(F.col("embedding").isNotNull() & usable)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(STEPS * c.cast("double")) + SHIFT).alias("x"))


def centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors of a column as rows, less their mean; the difference is taken between whole numbers."""
    return (column.flatten().to_numpy().reshape(len(column), -1) * n - sums) / n


def summed(vectors: DataFrame, n: int, sums: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``part`` makes from some centred rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = part(centred(batch.column("x"), n, sums))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(cells.collect())]).reshape(part(np.zeros((1, len(sums)))).shape)


def without(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``block`` without its parts along the columns of an orthonormal ``basis``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                  seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, falling, and their right vectors as columns.

    ``product`` gives XᵀX·v for some columns v, in one pass over X.  Ends when ``wanted`` components are exact to
    double precision, or when no direction is left.
    """
    right, left, back = (np.zeros((size, 0)) for _ in range(3))  # V, C with U = X·C, and Xᵀ·U
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(wanted, size))))[0]
    scale = 0.0
    while True:
        right = np.hstack([right, block])
        image = product(block)
        for _ in range(2):
            along = left.T @ image
            block, image = block - left @ along, image - back @ along
        squares, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        scale = max(scale, squares.max(initial=0.0))
        kept = squares > CONSTANT * scale
        turn = turn[:, kept] / np.sqrt(squares[kept])
        left, back = np.hstack([left, block @ turn]), np.hstack([back, image @ turn])
        rest = without(image @ turn, right)
        across, values, turned = np.linalg.svd(back.T @ right, full_matrices=False)
        directions, sizes, _ = np.linalg.svd(rest, full_matrices=False)
        missed = np.linalg.norm(rest @ across[len(across) - rest.shape[1]:, :wanted], axis=0)
        block = without(directions[:, sizes > CONSTANT * np.sqrt(scale)], right)
        if not block.shape[1] or len(values) >= wanted and missed.max() <= 1e-14 * values[0]:
            return values[:wanted], (right @ turned.T)[:, :wanted]
        block = np.linalg.qr(block)[0]


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on every distinct vector once; directions without variance give no component."""
    fit = store(vectors.sparkSession, vectors.select("x").distinct(), "distinct-vectors")
    totals = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value"), F.count("*")).orderBy("at").collect()
    if not totals:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums = totals[0][2], np.array([row[1] for row in totals])
    values, axes = bidiagonalise(lambda block: summed(fit, n, sums, lambda x: x.T @ (x @ block)), len(sums), components)
    some = values > np.sqrt(CONSTANT) * values.max(initial=0.0)
    values, axes = values[some], axes[:, some]
    scaled = axes / values * np.sqrt(n)
    last = summed(fit, n, sums, lambda x: np.vstack([(x @ scaled).T @ (x @ scaled), np.full((1, len(values)), (x**2).sum())]))
    error = np.abs(last[:-1] / n - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, axes, values**2 / n, values**2 / last[-1], float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Every row's ``vec_id``, ``deviation`` and ``whitened``, its coordinates along the components.

    ``deviation`` is the squared distance from the mean in units of 1/n, a whole number.
    """
    scaled = model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = centred(batch.column("x"), model.n, model.sums) @ scaled
            at = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("deviation"), pa.ListArray.from_arrays(
                at, pa.array(found.reshape(-1)))], ["vec_id", "deviation", "whitened"])

    away = F.zip_with("x", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, total: (x * model.n - total).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return vectors.select("vec_id", "x", deviation.alias("deviation")).mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable ``embeddings`` along the 16 components with most variance, one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance of
    the whitened distinct vectors is from the identity).  Repeated rows and ids stay.  Vectors that are all equal have no
    component, and so no rows.
    """
    vectors = grid_vectors(read_table(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors)
    if not model.axes.size:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.element_at(F.lit(model.explained.tolist()), F.col("component"))
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened").withColumns(
        {"explained": explained, "identity_error": F.lit(model.identity_error)})
