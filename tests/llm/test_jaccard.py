"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from flatlake.frames import create_small_df
from flatlake.llm import linking
from flatlake.llm.jaccard import drop_near_duplicates, cluster_similar_documents
from flatlake.llm.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    brute_force_connected_components,
    generate_text,
    get_shingles,
    create_documents_with_ids,
    generate_words,
)
from tests.support.compare import count_row_occurrences, count_column_values


def assert_matches_brute_force(spark, texts, width, threshold):
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    roots = brute_force_connected_components(shingle_sets, Fraction(threshold))
    clusters_df = cluster_similar_documents(
        create_documents(spark, texts), width, float(threshold)
    )
    assert count_row_occurrences(clusters_df) == Counter(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )
    return roots


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_threshold_boundary_is_exact_in_every_band(spark, width, threshold):
    rng, texts = Random(1), []
    for size in [*range(1, 70), 127, 128, 129, 150, 255, 256, 300]:
        words = generate_words(rng, size + width - 1)
        min_overlap = -(-size * Fraction(threshold) // 1)
        other_words = generate_words(rng, size + width - 1)
        texts += [
            words,
            words[: min_overlap + width - 1],
            other_words,
            other_words[: min_overlap + width - 2],
        ]
    roots = assert_matches_brute_force(
        spark, list(map(" ".join, texts)), width, threshold
    )
    assert len(set(roots.values())) == len(texts) * 3 // 4


def test_dense_clusters_chains_and_boilerplate_match_brute_force(spark, either_path):
    rng = Random(2)
    base = generate_words(rng, 120)
    footer = generate_words(rng, 60)
    chain = [generate_words(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randrange(5)) for _ in range(120)
    ]
    boilerplate_docs = [
        generate_words(rng, rng.randrange(15)) + footer for _ in range(60)
    ]
    texts = list(
        map(" ".join, rng.sample([*chain, *near_duplicates, *boilerplate_docs], 206))
    )
    assert (
        20
        < len(set(assert_matches_brute_force(spark, texts, 4, "0.85").values()))
        < 150
    )


def test_small_vocabulary_with_frequent_segments_matches_brute_force(spark):
    rng = Random(3)
    assert_matches_brute_force(
        spark,
        [" ".join(generate_words(rng, rng.randrange(40), 25)) for _ in range(250)],
        1,
        "0.7",
    )


def test_edge_case_texts_match_brute_force(spark):
    text_variants = [
        "A B\tC\x0bD e",
        "a b c d E ",
        "É b c d",
        "é b c d",
        "a b",
        "a b a b",
        "x" * 17 + "a",
        "x" * 17 + "b",
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *text_variants], 4, "0.85"
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(Random(4), 50)
    text_b = generate_text(Random(5), 50)
    docs = create_documents_with_ids(
        spark,
        [
            (None, text_a),
            (1, text_a),
            (2, text_b + " x"),
            (3, text_a),
            (3, text_b),
            (4, "a"),
            (4, "a"),
        ],
    )
    actual = count_row_occurrences(
        cluster_similar_documents(docs), "doc_id", "component_id"
    )
    assert actual == Counter([(1, 1), (2, 1), (3, 1), (3, 1), (4, 4), (4, 4)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and count_column_values(
        deduplicated_df, "doc_id"
    ) == Counter([None, 1, 4, 4])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(create_documents(spark, [])).isEmpty()


def test_rejects_threshold_unsupported_by_banding(spark):
    with pytest.raises(ValueError, match="between 0.5 and 1"):
        cluster_similar_documents(create_documents(spark, []), threshold=0.4)


def test_links_hot_bucket_without_enumerating_all_pairs(spark, monkeypatch):
    # Only adjacent sets are similar, so comparing against the pivot resolves almost no candidates.
    rows = [(i, i, list(range(i, i + 10))) for i in range(3000)]
    sets_df = create_small_df(
        spark, rows, "set_id bigint, node bigint, tokens array<bigint>"
    )
    members_df = sets_df.selectExpr("0L AS bucket", "set_id", "true AS probes")
    original_verify = linking._verify
    pair_counts = []
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    with Workspace(spark, "test") as workspace:
        linked_df = linking.link_candidates(
            workspace, members_df, lambda _: sets_df, Fraction(4, 5)
        )
        assert count_column_values(linked_df, "root") == {0: 2999}
    assert pair_counts == [3000]


def test_overlapping_large_buckets_are_compared_separately(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 10_000)
    rows = [(i, i, list(range(i, i + 10))) for i in range(3000)]
    sets_df = create_small_df(
        spark, rows, "set_id bigint, node bigint, tokens array<bigint>"
    )
    members_df = sets_df.selectExpr(
        "explode(array(set_id div 10, set_id div 10 + 1)) AS bucket",
        "set_id",
        "true AS probes",
    )
    original_tiles = linking._tiles
    tile_row_counts = []
    monkeypatch.setattr(
        linking,
        "_tiles",
        lambda *args: tile_row_counts.append(
            (tiles_df := original_tiles(*args)).count()
        )
        or tiles_df,
    )
    with Workspace(spark, "test") as workspace:
        linked_df = linking.link_candidates(
            workspace, members_df, lambda _: sets_df, Fraction(4, 5)
        )
        assert count_column_values(linked_df, "root") == {0: 2999}
    # Each bucket comparison has two sides. A single merged group of 80 blocks would replicate each set 80 times.
    assert tile_row_counts[0] <= 2 * members_df.count()


def test_intersection_counts_include_frequent_and_rare_tokens(monkeypatch):
    monkeypatch.setattr(linking, "DENSE_COLUMNS", 7)
    rng = np.random.default_rng(6)
    left, right = (
        [np.unique(rng.zipf(1.3, 30)) for _ in range(count)] for count in (70, 90)
    )
    flat_arrays = [
        array
        for side in (left, right)
        for array in (np.concatenate(side), np.array(list(map(len, side))))
    ]
    assert linking._count_intersections(*flat_arrays).tolist() == [
        [len(np.intersect1d(a, b)) for b in right] for a in left
    ]
