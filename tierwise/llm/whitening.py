"""Whitening of embeddings by shifted CholeskyQR.

The rows, centred on their mean, are made orthonormal by repeated passes: each
task adds up the Gram matrix of its rows, the driver factors the sum (a small
triangle, dimensions squared), and the next pass solves every row against the
factors so far. The first factors carry a small shift, so that vectors of any
condition can be factored. The product R of all factors has the same singular
values and right vectors as the centred table, which give the components.

Rows never leave their tasks; only sums for each dimension and the triangles
reach the driver.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task handles at once.
BLOCK_ROWS = 4096
MAX_PASSES = 12
# Orthonormal rows have a Gram matrix that equals its own square.
TOLERANCE = 1e-12
# Directions whose deviation is below this part of the largest have none.
NO_DEVIATION = 1e-10


@dataclasses.dataclass
class Whitening:
    """What whitens a vector: subtract ``whole`` and then ``rest`` (their sum
    is the mean; two parts keep all digits), multiply by ``directions``
    (dimensions x components) and divide by ``deviations``."""

    count: int
    sums: list
    whole: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of each row, by falling variance."""
        return ((rows - self.whole) - self.rest) @ self.directions / np.sqrt(self.variances)


def usable(vector: Column | str) -> Column:
    """Whether a vector is neither null nor empty and all its entries are
    finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows; all of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gram(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of ``prepare(rows)'s`` Gram matrix. Each task adds
    up its own; Spark adds the entries of equal place."""
    at = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((width, width)), False
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                rows = prepare(_matrix(batch.column(0).slice(lo, BLOCK_ROWS)))
                total += rows.T @ rows
                seen = True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(at[0]))), pa.array(total[at])], ["at", "value"])

    parts = vectors.mapInArrow(add, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((width, width))
    for r in parts:
        out[at[0][r["at"]], at[1][r["at"]]] = r["value"]
    return np.triu(out) + np.triu(out, 1).T


def _sums(vectors: DataFrame) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension (exact for integers)."""
    whole = vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            sizes = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = _matrix(batch.column(0).filter(pa.array(sizes == size)))
                old = totals.setdefault(size, [0, 0])
                totals[size] = [old[0] + len(rows), old[1] + rows.sum(0, dtype=np.int64 if whole else np.float64)]
        for size, (count, total) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, v)) for v in (size, count)] + [pa.array(np.arange(size)), pa.array(total)], ["size", "n", "at", "value"])

    kind = "bigint" if whole else "double"
    parts = vectors.mapInArrow(add, f"size bigint, n bigint, at bigint, value {kind}")
    rows = parts.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).orderBy("size", "at").collect()
    if len({r["size"] for r in rows}) > 1:
        raise ValueError(f"vectors have different lengths: {sorted({r['size'] for r in rows})}")
    return (rows[0]["n"] if rows else 0), [r["value"] for r in rows]


def fit(vectors: DataFrame, vector: str = "embedding") -> Whitening:
    """The whitening of all rows with a usable vector (see :func:`usable`).

    Repeated rows count each time; other columns are ignored. All vectors must
    have the same length, else a ``ValueError`` names the lengths. Directions
    in which the rows do not vary get no component, so a table without rows,
    or with equal rows only, gives a whitening with none.
    """
    rows = vectors.where(usable(vector)).select(F.col(vector).alias("v"))
    count, sums = _sums(rows)
    width = len(sums)
    whole = np.array([round(s / count) for s in sums], float)
    # The sums of integers are exact, and so is what is left of them here.
    rest = np.array([(s - count * round(s / count)) / count for s in sums], float)
    if not count:
        return Whitening(0, [], whole, rest, np.zeros((0, 0)), np.zeros(0), 0.0)

    factors: list[np.ndarray] = []

    def orthogonal(block: np.ndarray) -> np.ndarray:
        out = ((block - whole) - rest).T
        for r in factors:
            out = np.linalg.solve(r.T, out)
        return out.T

    gram = first = _gram(rows, orthogonal, width)
    while np.trace(gram) > 0 and len(factors) < MAX_PASSES and (not factors or np.abs(gram @ gram - gram).max() > TOLERANCE):
        factors.append(_factor(gram, shifted=not factors))
        gram = _gram(rows, orthogonal, width)
    product = np.eye(width)
    for r in factors:
        product = r @ product
    # Directions without deviation are empty in the last Gram matrix too.
    _, deviations, directions = np.linalg.svd(gram @ product)
    kept = deviations > NO_DEVIATION * max(deviations[0], np.finfo(float).tiny) if factors else np.zeros(width, bool)
    return Whitening(count, sums, whole, rest, directions[kept].T, deviations[kept] ** 2 / count, float(np.trace(first)) / count)


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular Cholesky factor; a matrix that is not safely
    positive is shifted by a little more than its rounding errors."""
    shift = 11 * len(gram) * (BLOCK_ROWS + len(gram)) * np.finfo(float).eps * np.trace(gram) / len(gram)
    for add in ([] if shifted else [0.0]) + [shift * 10.0**i for i in range(12)]:
        try:
            return np.linalg.cholesky(gram + add * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            continue
    raise np.linalg.LinAlgError("the Gram matrix has no Cholesky factor")


def whiten(vector: Column | str, model: Whitening, components: int | None = None) -> Column:
    """The first ``components`` whitened coordinates (all without it) of each
    vector, null where the vector is not usable."""
    own = dataclasses.replace(model, sums=[], directions=model.directions[:, :components], variances=model.variances[:components])

    @F.arrow_udf(returnType="array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows = own.of(_matrix(column.drop_null())) if column.null_count < len(column) else np.zeros((0, len(own.variances)))
        offsets = np.concatenate([[0], np.cumsum(column.is_valid().to_numpy(zero_copy_only=False))]) * rows.shape[1]
        mask = column.is_null() if column.null_count else None
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel()), mask=mask)

    return project(F.when(usable(vector), F.col(vector) if isinstance(vector, str) else vector))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding", components: int | None = None) -> float:
    """How far the covariance of the whitened rows is from the identity: the
    largest absolute entry of the difference, measured over all rows."""
    own = dataclasses.replace(model, directions=model.directions[:, :components], variances=model.variances[:components])
    width = len(own.variances)
    if not width:
        return 0.0
    # A column of ones beside them gives the mean of each component.
    beside = lambda block: np.column_stack([own.of(block), np.ones(len(block))])
    gram = _gram(vectors.where(usable(vector)).select(vector), beside, width + 1) / model.count
    covariance = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1])
    return float(np.abs(covariance - np.eye(width)).max())
