"""Conjugate gradient solver for sparse linear systems with one unknown per month.

Vectors have one element per month, so their size is bounded: four-digit years span fewer than 120,000 months. The
solver is matrix-free. It only needs matrix-vector products, which Spark can compute at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Collect up to this many cells (50 MB) to the driver once, to avoid rescanning them for every product.
LOCAL_CELLS = 2_000_000

RELATIVE_TOLERANCE = 1e-15

MatVec = Callable[[np.ndarray], np.ndarray]


def build_gram_matvec(matrix_df: DataFrame, months: np.ndarray, n_cells: int) -> MatVec:
    """Return a function that multiplies a vector by the Gram matrix ``B.T @ B``.

    Each row of ``matrix_df`` holds a sparse row of ``B`` as ``cells``, an array of month ``number`` and ``weight``.
    ``months`` gives the month number of each vector index, in ascending order. ``matrix_df`` should be materialized.
    """
    if n_cells <= LOCAL_CELLS:
        return _build_local_matvec(
            matrix_df.select("cells").toArrow()["cells"].combine_chunks(), months
        )

    def matvec(vector: np.ndarray) -> np.ndarray:
        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (
                    _build_local_matvec(batch["cells"], months)(vector)
                    for batch in batches
                ),
                np.zeros(len(months)),
            )
            yield pa.record_batch(
                {"place": np.flatnonzero(total), "term": total[total != 0]}
            )

        terms_df = matrix_df.select("cells").mapInArrow(
            multiply_partition, "place bigint, term double"
        )
        indices, sums = (
            column.to_numpy()
            for column in terms_df.groupBy("place").agg(F.sum("term")).toArrow().columns
        )
        return np.bincount(indices, sums, len(months))

    return matvec


def solve(matvec: MatVec, diagonal: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``A @ x = rhs`` by conjugate gradients, using the ``diagonal`` of ``A`` as a Jacobi preconditioner.

    ``matvec`` multiplies a vector by ``A``, which must be symmetric positive definite.
    """
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs / diagonal
    norm_sq = residual @ direction
    threshold = norm_sq * RELATIVE_TOLERANCE**2
    while norm_sq > threshold:
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        solution += step * direction
        residual -= step * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def _build_local_matvec(sparse_rows: pa.ListArray, months: np.ndarray) -> MatVec:
    cells = sparse_rows.flatten()
    row_idx = sparse_rows.value_parent_indices().to_numpy()
    col_idx = np.searchsorted(months, cells.field("number").to_numpy())
    weights = cells.field("weight").to_numpy()
    return lambda vector: np.bincount(
        col_idx,
        weights * np.bincount(row_idx, weights * vector[col_idx])[row_idx],
        len(months),
    )
