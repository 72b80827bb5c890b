"""Exact top-k search with vector-approximation files (Weber, Schek and Blott, 1998).

The index stores each vector twice: at full precision, and quantized to one small cell id per dimension. The index
and queries are split into blocks, and a search has two phases:

1. Filter: every query block scans the cells of every index block, without reading the exact vectors. The cells give
   lower and upper bounds on each distance. A query's kth smallest upper bound is its pruning threshold (``ceiling``).
2. Refine: each query probes the few blocks with a lower bound within its threshold. It reads exact vectors in
   ascending order of lower bound, and stops once no remaining candidate can enter the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flatlake.llm.arrays import flatten_list_array, to_list_array
from flatlake.llm.workspace import Workspace, materialize
from flatlake.operators.ordering import top_n_per_group
from flatlake.operators.skew import HotKeys

METRICS = ("inner_product", "squared_euclidean")

# Maximum number of vector components per block (4 MB), unless a single vector is larger.
BLOCK_COMPONENTS = 2**19

# Number of (query, vector) pairs per batch when computing bounds.
PAIR_BATCH_SIZE = 2**20


def build_index(vectors: DataFrame, bits: int = 6) -> DataFrame:
    """Index rows of ``vec_id`` and ``embedding``. The result has one row per block and can be saved as Parquet.

    Each block quantizes each dimension into ``2**bits`` equal-frequency cells, so no training sample is needed.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are treated
    as zero-padded. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits.")

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            matrix = _to_padded_matrix(block["embedding"])
            quantiles = np.sort(matrix, axis=0)[
                np.linspace(0, len(matrix) - 1, 2**bits + 1).round().astype(int)
            ]
            cells = np.empty(matrix.shape, np.uint8)
            for dimension in range(matrix.shape[1]):
                cells[:, dimension] = np.searchsorted(
                    quantiles[1:-1, dimension], matrix[:, dimension]
                )
            columns = {
                "ids": _to_list_row(block["vec_id"]),
                "marks": _to_list_row(quantiles.ravel()),
                "cells": [cells.tobytes()],
            }
            norms = np.square(matrix, dtype=np.float64).sum(axis=1)
            yield pa.record_batch(
                columns
                | {"norms": _to_list_row(norms), "exact": _to_list_row(matrix.ravel())}
            )

    valid_vectors = _filter_valid_vectors(vectors)
    array_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"ids array<bigint>, marks {array_type}, cells binary, norms array<double>, exact {array_type}"
    return materialize(
        valid_vectors.mapInArrow(quantize, schema).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "vectors",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, metric: str = "inner_product"
) -> DataFrame:
    """Return up to ``k`` nearest neighbors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Results are ranked by highest inner product or lowest squared distance, with ties broken by the smaller id.
    If both inputs hold integers, scores are exact 64-bit integers; components must be small enough to avoid overflow.

    ``queries`` has the same columns as the indexed rows, and invalid rows are dropped in the same way. Vectors with
    the query's own id are excluded. Duplicate vectors are ranked separately, and queries with the same id share one
    ranking. The result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}.")
    is_euclidean = metric == "squared_euclidean"
    valid_queries = _filter_valid_vectors(queries)
    with Workspace(queries.sparkSession, "search") as workspace:
        bounds = workspace.store(
            _scan_cells(
                _tiles(workspace, index.drop("exact"), valid_queries), k, is_euclidean
            )
        )
        upper_bounds = bounds.select("vec_id", F.explode("uppers").alias("ceiling"))
        thresholds = top_n_per_group(
            upper_bounds, k, "rank", ["vec_id"], ["ceiling"]
        ).filter(F.col("rank") == k)
        candidates = bounds.join(thresholds, "vec_id").filter(
            F.col("lower") <= F.col("ceiling")
        )
        probes = materialize(
            candidates.select("vec_id", "block", "ceiling")
            .distinct()
            .join(valid_queries, "vec_id"),
            "visits",
        )
    ranked = top_n_per_group(
        _refine(index, probes, k, is_euclidean),
        k,
        "rank",
        ["query_id"],
        ["distance", "vec_id"],
    )
    score = F.col("distance") if is_euclidean else -F.col("distance")
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_type = (
        "array<bigint>" if _is_integer_array(vectors, "embedding") else "array<double>"
    )
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(array_type)
    )
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return typed.filter(F.col("vec_id").isNotNull() & is_finite)


def _is_integer_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _tiles(
    workspace: Workspace, approximations: DataFrame, queries: DataFrame
) -> DataFrame:
    """Cross join index blocks with query blocks, returning one row (tile) per pair.

    Query blocks are hashed by ``group`` and index blocks by ``lane``, so each pair matches on exactly one join key.
    """

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.record_batch(
                {
                    "query_ids": _to_list_row(block["vec_id"]),
                    "queries": _to_list_row(block["embedding"]),
                }
            )

    n_components = queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    n_groups = max(1, math.ceil(n_components / BLOCK_COMPONENTS))
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"query_ids array<bigint>, queries array<{queries.schema['embedding'].dataType.simpleString()}>"
    query_blocks = workspace.store(
        queries.repartition(n_groups).mapInArrow(pack_queries, schema)
    ).select(
        "*",
        F.pmod(F.hash("query_ids"), F.lit(n_groups)).alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))).alias("lane"),
    )
    index_blocks = approximations.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"),
        F.pmod(F.hash("block"), F.lit(n_partitions)).alias("lane"),
    )
    keys = ["group", "lane"]
    return index_blocks.repartition(n_partitions, *keys).join(
        query_blocks.repartition(n_partitions, *keys).hint("merge"), keys
    )


def _scan_cells(tiles: DataFrame, k: int, is_euclidean: bool) -> DataFrame:
    """Compute the minimum ``lower`` bound and the ``k`` smallest ``uppers`` per query (``vec_id``) and ``block``.

    Each task tracks the best upper bounds seen so far and emits no rows for the blocks they prune.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, {}
        for tile in _iter_rows(batches):
            if tile["group"][0].as_py() != group:
                group, seen = tile["group"][0].as_py(), {}
            ids = _get_list_values(tile, "query_ids")
            min_lower = []
            uppers = []
            for _, lower, upper in _Block(tile, is_euclidean).bounds():
                min_lower.append(lower.min(axis=1))
                uppers.append(_smallest_k(upper, k))
            min_lower = np.concatenate(min_lower)
            uppers = np.concatenate(uppers)
            top_k = seen[ids.tobytes()] = _smallest_k(
                np.hstack([uppers, seen.get(ids.tobytes(), uppers[:, :0])]), k
            )
            selected = np.flatnonzero(
                np.isfinite(min_lower) & (min_lower <= top_k.max(axis=1))
            )
            columns = {
                "vec_id": ids[selected],
                "block": tile["block"].take(selected * 0),
                "lower": min_lower[selected],
            }
            yield pa.record_batch(
                columns
                | {
                    "uppers": to_list_array(
                        uppers[selected].ravel(), np.arange(len(selected) + 1) * k
                    )
                }
            )

    return tiles.mapInArrow(
        scan_partition,
        "vec_id bigint, block bigint, lower double, uppers array<double>",
    )


def _refine(
    index: DataFrame, probes: DataFrame, k: int, is_euclidean: bool
) -> DataFrame:
    """Compute the exact top ``k`` in each block that a query probes. Hot blocks are replicated to reduce skew."""

    def refine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_rows(batches):
            yield _Block(tile, is_euclidean).nearest(k)

    max_dim = probes.agg(F.max(F.size("embedding"))).first()[0] or 1
    hot_keys = HotKeys(
        probes, ["block"], rows_per_piece=math.ceil(BLOCK_COMPONENTS / max_dim)
    )
    queries_by_block = (
        hot_keys.split(probes, "vec_id")
        .groupBy("block", "_piece")
        .agg(F.collect_list(F.struct("vec_id", "embedding", "ceiling")).alias("visits"))
        .selectExpr(
            "block",
            "_piece",
            "visits.vec_id AS query_ids",
            "visits.embedding AS queries",
            "visits.ceiling",
        )
    )
    score_type = (
        "bigint"
        if _is_integer_array(index, "exact") and _is_integer_array(probes, "embedding")
        else "double"
    )
    tiles = hot_keys.repeat(index).join(queries_by_block, ["block", "_piece"])
    return tiles.mapInArrow(
        refine_partition, f"query_id bigint, vec_id bigint, distance {score_type}"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = max(
            1,
            BLOCK_COMPONENTS
            // flatten_list_array(batch["embedding"])[1].max(initial=1),
        )
        yield from (
            batch.slice(start, n_rows) for start in range(0, batch.num_rows, n_rows)
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix."""
    components, sizes = flatten_list_array(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix


def _to_list_row(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([0, len(values)]))


def _get_list_values(row: pa.RecordBatch, name: str) -> np.ndarray:
    return flatten_list_array(row[name])[0]


def _smallest_k(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` smallest values in each row, padding with infinity if there are fewer."""
    padded = np.pad(
        matrix, [(0, 0), (0, max(0, k - matrix.shape[1]))], constant_values=np.inf
    )
    return np.partition(padded, k - 1, axis=1)[:, :k].copy()


class _Block:
    """An index block paired with a batch of queries. Distance is the negated inner product or squared Euclidean."""

    def __init__(self, tile: pa.RecordBatch, is_euclidean: bool):
        self._tile = tile
        self._is_euclidean = is_euclidean
        self._ids = _get_list_values(tile, "ids")
        self._query_ids = _get_list_values(tile, "query_ids")
        cells = (
            np.frombuffer(tile["cells"][0].as_py(), np.uint8)
            .reshape(len(self._ids), -1)
            .astype(np.intp)
        )
        self._width = cells.shape[1]
        self._queries = _to_padded_matrix(tile["queries"].flatten(), self._width)
        quantiles = (
            _get_list_values(tile, "marks").reshape(-1, self._width).astype(np.float64)
        )
        low = np.take_along_axis(quantiles, cells, 0)
        high = np.take_along_axis(quantiles, cells + 1, 0)
        self._centres = (low + high) / 2
        # Widen the cells slightly so that floating-point rounding can never make a bound too tight.
        self._radii = (high - low) / 2 + 1e-9 * np.maximum(np.abs(low), np.abs(high))

    def bounds(self) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
        """Yield each query batch's indices and its lower and upper distance bounds to every vector.

        Both bounds are infinite for a vector with the query's own id.
        """
        batch_size = max(1, PAIR_BATCH_SIZE // len(self._ids))
        for start in range(0, len(self._queries), batch_size):
            query_indices = range(start, min(start + batch_size, len(self._queries)))
            queries = self._queries[query_indices].astype(np.float64)
            estimate = -queries[:, : self._width] @ self._centres.T
            max_error = np.abs(queries[:, : self._width]) @ self._radii.T
            if self._is_euclidean:
                norms = np.square(queries).sum(
                    axis=1, keepdims=True
                ) + _get_list_values(self._tile, "norms")
                estimate = 2 * estimate + norms
                max_error = 2 * max_error + 1e-9 * norms
            estimate[self._query_ids[query_indices, None] == self._ids] = np.inf
            yield query_indices, estimate - max_error, estimate + max_error

    def nearest(self, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` among the vectors whose lower bound is within its pruning threshold."""
        exact = _get_list_values(self._tile, "exact").reshape(-1, self._width)
        thresholds = _get_list_values(self._tile, "ceiling")
        results = [
            self._read_until_certain(
                exact, self._queries[query_idx], lower, thresholds[query_idx], k
            )
            for query_indices, lower_bounds, _ in self.bounds()
            for query_idx, lower in zip(query_indices, lower_bounds, strict=True)
        ]
        indices, distances = map(np.concatenate, zip(*results, strict=True))
        query_ids = np.repeat(self._query_ids, [len(top_k) for top_k, _ in results])
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": self._ids[indices], "distance": distances}
        )

    def _read_until_certain(
        self,
        exact: np.ndarray,
        query: np.ndarray,
        lower: np.ndarray,
        threshold: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k indices and distances, scanning exact vectors in lower-bound order in doubling batches."""
        candidates = np.flatnonzero(np.isfinite(lower) & (lower <= threshold))
        candidates = candidates[np.argsort(lower[candidates])]
        top_k = candidates[:0]
        distances = self._distances(query, exact[:0])
        batch_size = k
        while len(candidates) and (
            len(top_k) < k or lower[candidates[0]] <= distances[-1]
        ):
            top_k = np.concatenate([top_k, candidates[:batch_size]])
            distances = np.concatenate(
                [distances, self._distances(query, exact[candidates[:batch_size]])]
            )
            order = np.lexsort((self._ids[top_k], distances))[:k]
            top_k = top_k[order]
            distances = distances[order]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
        return top_k, distances

    def _distances(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        shared_dims = query[: self._width]
        extra_dims = query[self._width :]
        if self._is_euclidean:
            return (
                np.square(vectors - shared_dims).sum(axis=1)
                + np.square(extra_dims).sum()
            )
        return -(vectors * shared_dims).sum(axis=1)
