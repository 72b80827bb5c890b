"""Tests for benchmark decontamination against a reference edit distance. All benchmark items are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from flatlake.frames import create_small_df
from flatlake.llm import decontamination
from flatlake.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from flatlake.llm.edit_distance import WalkHash, find_closest_match
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    create_documents_with_ids,
    generate_words,
)
from tests.support.compare import count_row_occurrences, count_column_values


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def brute_force_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, start=1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def test_bit_vector_edit_distance_matches_brute_force():
    rng = Random(1)
    for _ in range(1000):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_closest_match(pattern, text) == brute_force_closest_match(
            pattern, text
        )


def test_hash_collision_rate_decreases_with_window_distance():
    rng = np.random.default_rng(2)
    hasher = WalkHash(width=40, n_walks=10)
    windows = rng.integers(1, 2**64, (300, 80), np.uint64)
    collision_rates = [
        (hasher.keys(windows[:, :40]) == hasher.keys(windows[:, n : n + 40])).mean()
        for n in (0, 1, 4, 40)
    ]
    assert (
        1
        == collision_rates[0]
        > collision_rates[1]
        > collision_rates[2]
        > collision_rates[3]
        == 0
    )
    assert (
        WalkHash.calibrated(40, 8, 0.99).n_walks
        > WalkHash.calibrated(40, 8, 0.8).n_walks
    )


@pytest.mark.parametrize(
    ("edit_share", "recall"), [(0, 1), (0.1, 0.99), (0.2, 0.95), (0.35, 0.9)]
)
def test_detects_injected_items_with_exact_edit_distance(spark, edit_share, recall):
    rng, rules = Random(3), LeakRules()
    items = [generate_words(rng, size) for size in [*range(5, 110)] * 4]
    edited_items = [
        apply_random_edits(rng, item, int(edit_share * len(item))) for item in items
    ]
    texts = [
        generate_words(rng, n % 3 * 20) + edited + generate_words(rng, n % 2 * 30)
        for n, edited in enumerate(edited_items)
    ]
    closest_matches = [
        (i, i, *brute_force_closest_match(items[i], text))
        for i, text in enumerate(texts)
    ]
    expected = {
        row for row in closest_matches if row[2] <= rules.max_edits(len(items[row[0]]))
    }

    leaks_df = find_leaks(
        create_documents(spark, map(" ".join, texts)),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    actual = set(
        count_row_occurrences(
            leaks_df, "doc_id", "item_id", "edit_distance", "end_word"
        )
    )
    assert actual <= expected and len(actual) >= recall * len(expected)


def test_matching_ignores_case_and_punctuation_but_rejects_partial_items(spark):
    item = "Wie groß ist die Fläche, wenn jede Seite 12 cm misst?"
    texts = [
        "Aufgabe: „WIE GROSS ist die FLÄCHE\nwenn jede Seite – 12 cm misst“",
        item[:25],
        item[25:],
    ]
    leaks_df = find_leaks(
        create_documents(spark, texts).coalesce(1),
        create_benchmark_df(spark, [(9, item)]),
    )
    assert count_row_occurrences(leaks_df) == {(0, 9, 11, 0, 12): 1}


def test_detects_long_item_at_end_of_long_document(spark):
    rng = Random(4)
    item = generate_words(rng, 3000)
    text = " ".join(generate_words(rng, 50_000) + item[:1000] + item[1300:])
    leaks_df = find_leaks(
        create_documents(spark, [text]),
        create_benchmark_df(spark, [(1, " ".join(item))]),
    )
    assert count_row_occurrences(leaks_df) == {(0, 1, 3000, 300, 52_700): 1}


def test_detects_all_items_when_benchmark_needs_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARS_PER_SCAN", 500)
    items = [generate_text(Random(seed), 20) for seed in range(10)]
    leaks_df = find_leaks(
        create_documents(spark, [" ".join(items)]),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert count_column_values(leaks_df, "item_id") == Counter(range(10))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(Random(5), 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "word " * 9),
    ]
    benchmark_df = create_benchmark_df(spark, items)
    docs = create_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (20, item), (20, item), (None, item)]
    )
    assert count_row_occurrences(
        find_leaks(docs, benchmark_df), "doc_id", "item_id"
    ) == {(20, 1): 2, (7, 5): 1}
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and count_column_values(
        clean_df, "doc_id"
    ) == Counter([*range(7), None])


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        create_documents(spark, []), create_benchmark_df(spark, [(1, "a b c d e")])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents(spark, ["a b c d e"]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
