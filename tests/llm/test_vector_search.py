"""Tests for exact vector search, using brute-force search as the reference."""

from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from flatlake.frames import create_small_df
from flatlake.llm import vector_search
from flatlake.llm.vector_search import METRICS, build_index, search
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import count_row_occurrences


def create_vectors_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_small_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    ("kind", "bits"), [("bigint", 1), ("bigint", 8), ("double", 4)]
)
def test_results_are_exact_across_blocks_duplicates_and_ties(
    spark, monkeypatch, metric, kind, bits
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 200)
    rng = np.random.default_rng(1)
    matrix = (
        rng.integers(-3, 4, (600, 6)) if kind == "bigint" else rng.normal(size=(600, 6))
    )
    matrix[::3], matrix[7] = matrix[0], 0
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()), kind)
    neighbors_df = search(
        build_index(vectors_df, bits), vectors_df.filter("vec_id % 7 = 0"), 5, metric
    )

    expected = []
    for query_id in range(0, 600, 7):
        is_inner_product = metric == "inner_product"
        scores = (
            matrix * matrix[query_id]
            if is_inner_product
            else np.square(matrix - matrix[query_id])
        ).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(
                -scores if is_inner_product else scores, kind="stable"
            )
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:5], start=1)
        ]
    assert count_row_occurrences(neighbors_df) == Counter(expected)


def test_search_prunes_most_blocks_and_exact_vector_reads(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 32 * 50)
    n_block_visits = spark.sparkContext.accumulator(0)
    n_vectors_read = spark.sparkContext.accumulator(0)

    class InstrumentedBlock(vector_search._Block):
        def _distances(self, query, vectors):
            n_block_visits.add(len(vectors) == 0)
            n_vectors_read.add(len(vectors))
            return super()._distances(query, vectors)

    monkeypatch.setattr(vector_search, "_Block", InstrumentedBlock)
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(5000, 32)).tolist())
    )
    assert (
        len(
            search(
                build_index(vectors_df), vectors_df.filter("vec_id < 100"), 5
            ).collect()
        )
        == 500
    )
    # Without pruning, each of the 100 queries would scan 100 blocks and 5,000 vectors.
    assert 100 < n_block_visits.value < 100 * 100 / 3
    assert n_vectors_read.value < 0.01 * 100 * 5000


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])], "bigint"
    )
    assert count_row_occurrences(
        search(build_index(vectors_df), vectors_df.limit(1), 1)
    ) == {(0, 1, 2, 2**60 + 2): 1}


def test_stored_index_handles_edge_case_vectors(spark, tmp_path):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan, 1.0]),
        (8, [-inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            (0, [1.0, 2.0]),
            (1, [3.0]),
            (1, [3.0]),
            (2, [1.0, 2.0, 7.0]),
            (3, []),
            *invalid_rows,
        ],
    )
    build_index(vectors_df).write.parquet(f"{tmp_path}/index")
    neighbors_df = search(
        spark.read.parquet(f"{tmp_path}/index"),
        vectors_df.filter("vec_id = 0 OR vec_id > 4"),
        9,
    )
    assert count_row_occurrences(neighbors_df) == Counter(
        [(0, 1, 2, 5), (0, 2, 1, 3), (0, 3, 1, 3), (0, 4, 3, 0)]
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = create_vectors_df(spark, [(0, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        search(build_index(vectors_df), queries_df, 5).isEmpty()
        for vectors_df, queries_df in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )
