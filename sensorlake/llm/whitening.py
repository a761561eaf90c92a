"""Whitened embeddings: uncorrelated components of equal variance, from a distributed QR factorisation.

The covariance itself would square the condition of the data. Instead the centred
vectors are made orthogonal in passes: each pass sums the products of all columns
(the Gram matrix) over the cluster, factors it on the driver and solves the small
triangular system for every vector. The first pass shifts the diagonal, so that
it also works on nearly dependent columns. The triangular factors multiply to the R
of the centred data, and the singular values and vectors of R, a small square
matrix, are the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.llm.tables import written

COMPONENTS = 16
GRID, ORIGIN = 64, 1_000_000
PASSES = 3
#: Components whose variance is a smaller part of the largest one are rounding errors, not data.
LEAST_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with sums ``total``; ``components`` are columns, with the variances of the data along them."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference from the mean, in whole numbers."""
        return self.n * x - self.total

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x) / self.n @ self.components / np.sqrt(self.variances)


def grid_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """``embeddings`` with ``_x``: every entry as ``floor(64 * entry) + 1000000``; rows with nulls or non-finite entries go.

    All vectors must have one length; where they differ, those of the most frequent length stay.
    """
    entry = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.coalesce(finite, F.lit(False)))
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    return usable.where(F.size(vector) == (sizes[0]["size"] if sizes else 0)).withColumn("_x", F.transform(entry, lambda c: F.floor(c * GRID) + ORIGIN))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, measure, kind: str) -> np.ndarray:
    """The sum over all vectors of ``measure``, a function from a matrix of vectors to one array, added up by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(measure(_matrix(batch["_x"])) for batch in batches if batch.num_rows)
        if not isinstance(found, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["k", "v"])

    sums = vectors.select("_x").mapInArrow(run, f"k long, v {kind}").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    return sums.sort_values("k")["v"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of distinct ``_x`` vectors by falling variance; None if there are no vectors.

    The driver holds square matrices of the vectors' length only. Directions in
    which the vectors don't vary are no components.
    """
    sums = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    n, total = int(sums[-1]), sums[:-1]
    d, eps = len(total), np.finfo(float).eps
    r = np.eye(d)
    for turn in range(PASSES):
        gram = _summed(vectors, lambda x, r=r: _products(np.linalg.solve(r.T, ((n * x - total) / n).T)), "double").reshape(d, d)
        scale = max(np.trace(gram), np.finfo(float).tiny / eps)
        # The first shift makes the factorisation possible, later ones only hold up directions without variance.
        shift = min(1.0, 11 * (n * d + d * (d + 1)) * eps) if turn == 0 else eps
        r = np.linalg.cholesky(gram + shift * scale * np.eye(d)).T @ r
    _, sizes, directions = np.linalg.svd(r)
    variances = sizes**2 / n
    kept = (variances > LEAST_VARIANCE * max(1.0, variances[0]))[:components].nonzero()[0]
    found = Whitening(n, total, directions[kept].T, variances[kept], variances.sum())
    if not len(kept):
        return found
    moments = _summed(vectors, lambda x: np.append(_products(found.whiten(x).T), found.whiten(x).sum(axis=0)), "double") / n
    products, means = moments[: len(kept) ** 2].reshape(len(kept), -1), moments[len(kept) ** 2 :]
    return replace(found, identity_error=float(np.abs(products - np.outer(means, means) - np.eye(len(kept))).max()))


def _products(columns: np.ndarray) -> np.ndarray:
    return columns @ columns.T


def _squares(apart: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact also beyond 64 bits."""
    if np.abs(apart).max(initial=0).astype(float) ** 2 * apart.shape[1] < 2**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in apart], pa.decimal128(38, 0))


def whitened(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened components, one row for each.

    The components are fitted on distinct vectors, so copies have no weight; every
    usable row gets its values, repeated rows each time. Rows whose vector is null,
    empty or holds null or non-finite entries are left out, as are those of another
    length than most. Returns ``[id_column, component, n, deviation, whitened,
    explained, identity_error]``: the number of vectors in the fit, the summed squares
    of ``n`` times the difference from the mean, the value, the component's share of
    all variance, and how far the covariance of all values is from the identity.
    No usable vector, or none that differs, gives no rows. Other columns are not read.
    """
    vectors = written(grid_vectors(embeddings.select(id_column, vector_column), vector_column).select(id_column, "_x"), "grid_vectors")
    model = fit_whitening(written(vectors.select("_x").distinct(), "distinct_vectors"), components)
    added = StructType.fromDDL("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not batch.num_rows or not len(model.variances):
                continue
            x, k = _matrix(batch["_x"]), len(model.variances)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            every = len(row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(every, model.n)), _squares(model.apart(x)).take(row),
                    pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.variances / model.trace, len(x))), pa.array(np.full(every, model.identity_error)),
                ],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, StructType([vectors.schema[id_column], *added.fields]))
