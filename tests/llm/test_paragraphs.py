"""Tests for paragraph and passage deduplication, using a brute-force reference and injected duplicates."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from flatlake.llm.paragraphs import DeduplicationRules, deduplicate_passages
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
from tests.support.compare import count_row_occurrences

ONLY_PARAGRAPHS = {"passage_words": 10_000}
ONLY_PASSAGES = {"min_words": 10_000}


def clean_texts(spark, texts, rules=DeduplicationRules()):
    rows = (
        deduplicate_passages(create_documents(spark, texts), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_chars for row in rows] == [
        len(text or "") - len(row.text) for text, row in zip(texts, rows)
    ]
    assert all((row.n_removed > 0) == (row.removed_chars > 0) for row in rows)
    return [row.text for row in rows]


def test_keeps_first_paragraph_per_connected_component(spark, either_path):
    rng = Random(1)
    originals = [generate_words(rng, rng.randrange(20, 120)) for _ in range(25)] + [
        generate_words(rng, 90)
    ] * 12
    variants = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(280)
    ]
    lines_by_doc = [variants[start : start + 4] for start in range(0, len(variants), 4)]
    shingle_sets = {
        (doc_id, i): get_shingles(line, 5)
        for doc_id, lines in enumerate(lines_by_doc)
        for i, line in enumerate(lines)
    }
    representatives = set(
        brute_force_connected_components(shingle_sets, Fraction(4, 5)).values()
    )
    expected = [
        [line for i, line in enumerate(lines) if (doc_id, i) in representatives]
        for doc_id, lines in enumerate(lines_by_doc)
    ]

    rules = DeduplicationRules(recall=0.999_999, n_hashes=120, **ONLY_PARAGRAPHS)
    assert [
        text.splitlines()
        for text in clean_texts(spark, list(map("\n".join, lines_by_doc)), rules)
    ] == expected
    assert 50 < len(representatives) < 200


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = Random(2)
    originals = [generate_words(rng, 54) for _ in range(1000)]
    # Keeping 40 of 50 shingles gives a Jaccard similarity of exactly 0.8.
    at_threshold = [line[:44] for line in originals[:800]]
    below_threshold = [line[:43] for line in originals[800:]]
    texts = [
        "\n".join(map(" ".join, lines))
        for lines in (originals, at_threshold, below_threshold)
    ]
    originals_result, at_threshold_result, below_threshold_result = clean_texts(
        spark, texts, DeduplicationRules(**ONLY_PARAGRAPHS)
    )
    assert (originals_result, below_threshold_result) == (texts[0], texts[2])
    assert len(at_threshold_result.splitlines()) <= 0.02 * len(at_threshold)


def test_fully_removes_duplicate_passages_embedded_in_paragraphs(spark):
    rng = Random(3)
    passages = [generate_words(rng, 50) for _ in range(100)]
    parts = [
        (generate_words(rng, rng.randrange(80)), passage, generate_words(rng, 60))
        for passage in passages * 2
    ]
    texts = [" ".join(prefix + passage + suffix) for prefix, passage, suffix in parts]
    results = clean_texts(
        spark,
        [*texts[:100], *(text.upper().replace(" ", "  ") for text in texts[100:])],
    )
    assert results[:100] == texts[:100]
    assert [result.lower().split() for result in results[100:]] == [
        prefix + suffix for prefix, _, suffix in parts[100:]
    ]


def test_removes_frequently_quoted_text_at_exact_word_boundaries(
    spark, large_data_paths
):
    rng = Random(8)
    original = [f"é{word}" for word in generate_words(rng, 150)]
    quotations = [
        original[start : start + rng.randrange(50, 150)] for start in range(101)
    ]
    contexts = [
        (generate_words(rng, i % 3 * 20), generate_words(rng, i % 2 * 30))
        for i in range(101)
    ]
    texts = [
        " ".join(prefix + quotation + suffix)
        for quotation, (prefix, suffix) in zip(quotations, contexts, strict=True)
    ]
    results = clean_texts(
        spark, ["\n".join(original), *texts], DeduplicationRules(**ONLY_PASSAGES)
    )
    assert [result.split() for result in results] == [
        original,
        *(prefix + suffix for prefix, suffix in contexts),
    ]


def test_preserves_short_lines_and_unique_paragraphs(spark):
    rng = Random(4)
    texts = [
        f"Home page\n{generate_text(rng, 70)}\r\n\n{generate_text(rng, 20)}\nAll rights reserved.\n"
        for _ in range(50)
    ]
    assert clean_texts(spark, texts) == texts


def test_handles_edge_case_texts(spark):
    accented = "é😀 " * 5 + generate_text(Random(5), 20)
    results = clean_texts(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            f"{accented}\nthe end",
            f"ß\n{accented}\n{accented}\nthe end",
        ],
    )
    unchanged = [text or "" for text in EDGE_CASE_TEXTS]
    assert results == [
        *unchanged,
        *unchanged[:-1],
        " ",
        f"{accented}\nthe end",
        "ß\nthe end",
    ]


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(Random(6), 30)
    text_b = generate_text(Random(7), 30)
    docs_df = create_documents_with_ids(
        spark, [(None, text_b), (1, text_a), (1, text_a), (2, text_a), (2, text_b)]
    )
    assert count_row_occurrences(
        deduplicate_passages(docs_df), "doc_id", "text"
    ) == Counter([(1, text_a), (1, text_a), (2, ""), (2, text_b)])


def test_handles_empty_input(spark):
    assert clean_texts(spark, []) == []


def test_lsh_banding_is_tuned_to_target_recall():
    assert DeduplicationRules().banding() == (9, 4)
    assert DeduplicationRules(threshold=1).banding() == (1, 48)
    with pytest.raises(ValueError, match="cannot reach"):
        DeduplicationRules(n_hashes=2).banding()
