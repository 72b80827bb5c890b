"""Tests for sequence packing: cutting-stock instances with known optima and exact token ID round trips."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from flatlake.frames import create_small_df
from flatlake.llm.cutting_stock import solve_cutting_stock
from flatlake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from flatlake.llm.tokens import ID_TYPE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
    create_documents_with_ids,
)
from tests.support.compare import count_row_occurrences


def count_bins(demand, capacity):
    plan = solve_cutting_stock(demand, capacity)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= capacity and count > 0
        packed_counts.update({size: count * pattern.count(size) for size in pattern})
    assert packed_counts == +Counter(demand)
    return plan.total()


def test_linear_program_beats_greedy_packing_worst_case():
    # First-fit decreasing needs 11 million bins for this input.
    assert (
        count_bins({51: 6 * 10**6, 27: 6 * 10**6, 26: 6 * 10**6, 23: 12 * 10**6}, 100)
        <= 9 * 10**6 + 1
    )


@pytest.mark.parametrize("scale", [1, 10**3, 10**10])
def test_bin_count_is_near_optimal_when_perfect_packing_exists(scale):
    rng, demand = Random(1), Counter()
    for _ in range(200):
        cuts = [0, *sorted(rng.sample(range(1, 64), rng.randrange(4))), 64]
        for size in np.diff(cuts).tolist():
            demand[size] += scale
    assert 200 * scale <= count_bins(demand, 64) <= 200 * scale * 1.0001 + 2


def test_handles_edge_case_demands():
    assert count_bins({}, 10) == count_bins({3: 0}, 10) == 0
    assert count_bins({6: 5, 10: 2}, 10) == 7
    assert count_bins({1: 1}, 256) == 1
    with pytest.raises(ValueError, match="between 1 and 10"):
        solve_cutting_stock({11: 1}, 10)


def test_packs_every_token_exactly_once(spark, either_path, vocabulary, plain_ids):
    rng = Random(2)
    texts = [
        *(generate_text(rng, rng.randrange(120)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
        " a" * 255,
        " a" * 256,
    ]
    packed_df = pack_pieces(
        chunk_documents(
            create_documents(spark, texts), vocabulary, end_id=1, capacity=256
        ),
        256,
        step=2,
    )
    rows = (
        assemble_sequences(packed_df, pad_id=60_000, capacity=256)
        .orderBy("sequence_id")
        .collect()
    )
    sequences = np.array([np.frombuffer(row.ids, ID_TYPE) for row in rows])

    unpacked_ids = [[] for _ in texts]
    for chunk in packed_df.orderBy("start").collect():
        assert chunk.start == len(unpacked_ids[chunk.doc_id]) and chunk.start % 256 == 0
        unpacked_ids[chunk.doc_id] += sequences[
            chunk.sequence_id, chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert unpacked_ids == [[*plain_ids(text), 1] for text in texts]
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert (
        (sequences != 60_000).sum()
        == sum(map(len, unpacked_ids))
        >= 0.99 * sequences.size
    )


def test_packs_duplicate_rows_and_skips_null_doc_ids(spark, vocabulary):
    chunks_df = chunk_documents(
        create_documents_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")]),
        vocabulary,
        end_id=1,
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df))
    assert count_row_occurrences(
        packed_df, "doc_id", "sequence_id", "offset", "rank"
    ) == Counter((1, 0, offset, "clash") for offset in (0, 2))


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_pieces(
        chunk_documents(create_documents(spark, []), vocabulary, end_id=1)
    ).isEmpty()


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_small_df(
                spark,
                [(1, 0, 2049), (2, 0, None)],
                "doc_id bigint, start bigint, length bigint",
            )
        )
