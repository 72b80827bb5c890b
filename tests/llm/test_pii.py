"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from flatlake.llm import tagger as network
from flatlake.llm.pii import find_pii, fit_tagger, mask_pii
from flatlake.llm.pii_examples import generate_synthetic_examples
from flatlake.llm.pii_patterns import pattern_spans
from flatlake.llm.plans import read_corpus_table
from flatlake.llm.tagger import Span
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import count_row_occurrences


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return fit_tagger(read_corpus_table(spark, sample_dir, "documents"))


@pytest.fixture(scope="module")
def unseen_passages(spark, sample_dir):
    """Return the ends of long sample documents as held-out data. Training reads only their beginnings."""
    docs_df = read_corpus_table(spark, sample_dir, "documents").filter(
        "length(text) > 1500"
    )
    return [row.text[-1000:] for row in docs_df.collect()]


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.sub(r"\D", "", value)]

    def is_luhn_valid(value):
        return (
            sum(
                int(c)
                for i, d in enumerate(extract_digits(value)[::-1])
                for c in str(d * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_optimized_patterns_match_reference_regexes():
    rng = Random(1)
    fragments = [
        *"@@..+- (a0é٣",
        "a.b",
        "1.2.",
        "255",
        "0256",
        "4111",
        " 1111",
        "4111111111111111",
        "+12",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert list(map(pattern_spans, texts)) == list(map(plain_spans, texts))
    assert (
        min(
            Counter(
                span.kind for text in texts for span in pattern_spans(text)
            ).values()
        )
        > 100
    )


def test_patterns_avoid_excessive_backtracking_on_long_inputs():
    assert (
        pattern_spans("a" * 10**6 + " @ " + "1" * 10**5 + ".1.1.1 " + "1" * 10**5) == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    initial_weights = network.init_weights(3, 4, 2, rng)
    weights = network.Weights(
        *(param + rng.normal(0, 0.3, param.shape) for param in initial_weights)
    )
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    _, gradient = network.compute_loss_and_gradient(weights, symbols, tags)
    for name, values in weights._asdict().items():
        step = 1e-6 * rng.normal(size=values.shape)
        perturbed_weights = (
            weights._replace(**{name: values + sign * step}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            network.compute_loss_and_gradient(perturbed, symbols, tags)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-5
        )


def test_viterbi_decoding_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    paths = np.pad(list(product(range(3), repeat=8)), [(0, 0), (1, 1)])
    for _ in range(300):
        scores = rng.normal(-2, 3, (4, 2, 2))
        transitions = rng.normal(0, 1, (3, 3)) + np.eye(3) * rng.normal()
        emissions = np.pad(scores.transpose(2, 0, 1).reshape(8, 2), [(1, 1), (1, 0)])
        path_scores = emissions[np.arange(10), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        best_path = paths[path_scores.argmax(), 1:-1]
        positions, tags = network.viterbi_decode(scores, transitions)
        assert (positions.tolist(), tags.tolist()) == (
            np.flatnonzero(best_path).tolist(),
            best_path[best_path > 0].tolist(),
        )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger, unseen_passages):
    texts, labels = zip(
        *generate_synthetic_examples(unseen_passages, 2000, seed=99), strict=True
    )
    predictions = tagger.find(texts)
    n_correct = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, labels, strict=True)
    )
    assert n_correct >= 0.95 * sum(map(len, labels))
    assert n_correct >= 0.95 * sum(map(len, predictions))


def test_detects_full_span_across_window_boundaries(tagger):
    address = "jane.roe [at] example [dot] org"
    filler = "the of and " * 60
    starts = range(network.STRIDE - 50, network.STRIDE + 10)
    predictions = tagger.find(
        [f"{filler[: start - 1]} {address} {filler}" for start in starts]
    )
    assert predictions == [
        [Span("email", start, start + len(address))] for start in starts
    ]


def test_tagger_learns_custom_entity_type_from_labelled_spans():
    rng = Random(4)

    def make_example():
        prefix = "see it " * rng.randrange(1, 6)
        code = f"PT-{rng.randrange(10**5):05d}"
        return f"{prefix}{code} in {rng.randrange(10**5)}", [
            Span("patient", len(prefix), len(prefix) + len(code))
        ]

    trained_tagger = network.train([make_example() for _ in range(500)], n_steps=80)
    texts, labels = zip(*(make_example() for _ in range(20)), strict=True)
    assert trained_tagger.find(texts) == list(labels)


def test_tagger_supplements_patterns_without_false_positives_in_prose(
    spark, tagger, unseen_passages
):
    text = "😀 call (555) 010-4477 or write to jo@example.org from 10.0.0.1 in 2021, version 4.0."
    clean_passages = [
        passage for passage in unseen_passages if not re.search("[0-9@]", passage)
    ]
    pii_row, *clean_rows = (
        find_pii(create_documents(spark, [text, *clean_passages]), tagger)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (span.kind, text[span.start : span.end], span.by_pattern)
        for span in pii_row.spans
    ] == [
        ("email", "jo@example.org", True),
        ("ip", "10.0.0.1", True),
        ("phone", "(555) 010-4477", False),
    ]
    assert len(clean_rows) > 300 and not any(row.spans for row in clean_rows)


def test_masking_changes_only_pii_spans(spark, tagger):
    masked_by_text = {
        "é jo@example.org, 4111 1111 1111 1111.": "é <EMAIL>, <CARD>.",
        "to root@10.0.0.1 now": "to <EMAIL> now",
    }
    rows = [
        *enumerate([*masked_by_text, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = create_documents_with_ids(spark, rows)
    masked_df = mask_pii(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert count_row_occurrences(masked_df, "doc_id", "text", "spans") == Counter(
        (doc_id, masked_by_text.get(text, text), "clash") for doc_id, text in rows
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    empty_corpus_tagger = fit_tagger(create_documents(spark, []))
    rows = find_pii(
        create_documents_with_ids(
            spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
        ),
        empty_corpus_tagger,
    ).collect()
    assert list(map(tuple, rows)) == [(None, [])] * 2 * len(EDGE_CASE_TEXTS)
    assert find_pii(create_documents(spark, []), empty_corpus_tagger).isEmpty()
