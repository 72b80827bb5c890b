"""Tests for language identification: held-out accuracy and the effect of each feature. All pages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from flatlake.frames import create_small_df
from flatlake.llm.language import (
    extract_document_features,
    fit_text_model,
    identify_languages,
    filter_by_language,
    extract_page_features,
)
from flatlake.llm.plans import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import count_row_occurrences, count_column_values

# Two synthetic languages with equal word lengths, plus an ambiguous word shared by both.
ENGLISH = "which thing would " * 9
GERMAN = "nicht durch jetzt " * 9
EITHER = "hotel"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (ENGLISH + EITHER, "en-GB"),
        (GERMAN + EITHER, "DE"),
        ("unlabelled", None),
        (None, "fr"),
        ("123", "es"),
    ]
    return fit_text_model(
        with_conflicting_columns(
            create_small_df(spark, training_rows, "text string, lang string")
        )
    )


def create_language_documents(spark, rows):
    return with_conflicting_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))


def languages(spark, model, rows):
    """Return the predicted language for each (text, declared language, host) row, in input order."""
    features_df = extract_document_features(
        create_language_documents(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
        )
    )
    predictions_df = identify_languages(
        with_conflicting_columns(features_df), "doc_id", model
    )
    return [row.language for row in predictions_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(("n_chars", "accuracy"), [(10**6, 0.98), (60, 0.8)])
def test_held_out_accuracy_without_declared_language(
    spark, sample_dir, n_chars, accuracy
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    fitted_model = fit_text_model(docs.filter("doc_id % 2 = 0"), rows_per_language=40)
    excerpt_expr = f"substr(text, greatest((length(text) - {n_chars}) div 2, 1), {n_chars}) AS text"
    held_out_df = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang", excerpt_expr, "'' AS declared", "source AS host"
    )
    predictions_df = identify_languages(held_out_df, "lang", fitted_model)
    assert (
        predictions_df.filter("language = lang").count()
        >= accuracy * held_out_df.count()
    )


def test_ambiguous_text_uses_most_specific_domain_prior(spark, either_path, model):
    text_by_host = {
        "a.blogs.com": GERMAN,
        "b.blogs.com": ENGLISH,
        "c.blogs.com": ENGLISH,
        "www.bahn.com": GERMAN,
    }
    text_by_host |= {
        "news.de": GERMAN,
        "a.co.uk": ENGLISH,
        "b.co.uk": ENGLISH,
        "c.com": ENGLISH,
    }
    unambiguous_rows = [
        (text, None, host) for host, text in text_by_host.items() for _ in range(30)
    ]
    expected_by_host = {
        "A.blogs.com.": "de",
        "new.blogs.com": "en",
        "shop.bahn.com": "de",
        "new.de": "de",
        "new.xy": "en",
    }
    actual = languages(
        spark,
        model,
        [
            *((EITHER, None, host) for host in expected_by_host),
            (ENGLISH, "de", "news.de"),
            *unambiguous_rows,
        ],
    )
    assert actual[: len(expected_by_host) + 1] == [*expected_by_host.values(), "en"]


def test_declared_language_is_weighted_by_observed_reliability(spark, model):
    correctly_tagged_rows = [(ENGLISH, "en", None), (GERMAN, "de-AT", None)] * 40
    assert languages(
        spark,
        model,
        [(EITHER, "en", None), (EITHER, "de", None), *correctly_tagged_rows],
    )[:2] == ["en", "de"]
    # Here every German page inherits an English language tag from its template.
    mistagged_rows = [(ENGLISH, None, None), (GERMAN, "en", None)] * 40
    assert languages(spark, model, [(EITHER, "en", None), *mistagged_rows])[0] == "de"


def test_posterior_matches_smoothed_leave_one_out_counts(spark, model):
    docs = create_language_documents(
        spark,
        [
            (0, None, None, "a.b.c"),
            *((doc_id, GERMAN, None, "a.b.c") for doc_id in range(1, 6)),
        ],
    )
    german_prob = (5 + 1) / (5 + 3)
    for _ in ("suffix", "domain", "host"):
        german_prob = (5 + 10 * german_prob) / (5 + 10)
    prediction = (
        identify_languages(extract_document_features(docs), "doc_id", model)
        .filter("doc_id = 0")
        .first()
    )
    assert (prediction.language, prediction.text_language, prediction.confidence) == (
        "de",
        "und",
        pytest.approx(german_prob),
    )


def test_extracts_main_text_language_tag_and_host_from_page(spark):
    html = "<HTML class=x LANG='de-CH'><script>a='</p>'</script><nav>Home</nav>"
    html += "<!-- <b> -->Hallo&nbsp;<b>Welt</b><style>p"
    rows = [
        (1, "https://me@Shop.example.ch:8080/x?y#z", html),
        (2, "example.org/a", "1 < 2"),
        (3, None, None),
    ]
    features = extract_page_features(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    ).collect()
    assert [((row.text or "").split(), row.declared, row.host) for row in features] == [
        (["Hallo", "Welt"], "de", "Shop.example.ch"),
        (["1", "<", "2"], "", "example.org"),
        ([], None, None),
    ]


def test_filter_keeps_high_confidence_documents_in_target_languages(spark, model):
    texts = [ENGLISH, GERMAN, "Совсем другой язык " * 9, "12345 %%%", "", None]
    docs = create_language_documents(
        spark,
        [
            (None, "", None, None),
            *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
        ],
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and count_column_values(
        filtered_df, "doc_id"
    ) == Counter([None, 0, 1])
    assert count_column_values(
        filter_by_language(docs, model, ["de"]), "doc_id"
    ) == Counter([None, 1])


def test_predicts_language_for_every_edge_case_row(spark, model):
    rows = [
        (None, text, tag, host)
        for text in EDGE_CASE_TEXTS
        for tag, host in [(None, None), ("??", ".."), ("xx", "a..b")]
    ]
    predictions_df = identify_languages(
        extract_document_features(create_language_documents(spark, rows * 2)),
        "doc_id",
        model,
    )
    assert predictions_df.filter(
        "language IS NOT NULL AND confidence BETWEEN 0.3 AND 1"
    ).count() == 2 * len(rows)


def test_handles_missing_labels_and_empty_input(spark, model):
    assert model.languages == ("de", "en")
    empty_model = fit_text_model(create_language_documents(spark, []))
    predictions_df = identify_languages(
        extract_document_features(
            create_language_documents(spark, [(1, ENGLISH, "en", "web")])
        ),
        "doc_id",
        empty_model,
    )
    assert count_row_occurrences(predictions_df, "language", "confidence") == {
        ("und", 1): 1
    }
    assert filter_by_language(create_language_documents(spark, []), model).isEmpty()
