"""Tests for filtering documents by ID using a broadcast join or a Bloom pre-filter."""

from __future__ import annotations

from collections import Counter

import pytest

from flatlake.llm import documents
from flatlake.llm.documents import (
    join_on_doc_id,
    split_by_bloom_filter,
    exclude_documents,
)
from flatlake.llm.workspace import materialize
from tests.llm.corpus import create_documents_with_ids
from tests.support.compare import count_column_values


def materialize_doc_ids(spark, ids):
    return materialize(
        create_documents_with_ids(spark, ((doc_id, None) for doc_id in ids)).select(
            "doc_id"
        ),
        "ids",
    )


@pytest.mark.parametrize(
    "listed", [[], [None, 3, *range(-30, 300, 3), 2**40]], ids=["no ids", "some ids"]
)
@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_exclude_and_join_on_doc_id_are_exact(spark, either_path, listed, id_type):
    doc_ids = [None, 3, 4, *range(-20, 400)]
    docs = create_documents_with_ids(
        spark, ((doc_id, "text") for doc_id in doc_ids)
    ).selectExpr("*", "1 AS word", "2 AS bits")
    docs = docs.withColumn("doc_id", docs["doc_id"].cast(id_type))
    ids = materialize_doc_ids(spark, listed)
    filtered_df = exclude_documents(docs, ids)
    assert filtered_df.dtypes == docs.dtypes
    assert count_column_values(filtered_df, "doc_id") == Counter(
        doc_id for doc_id in doc_ids if doc_id is None or doc_id not in listed
    )
    expected_matches = Counter(
        doc_id
        for doc_id in doc_ids
        for listed_id in listed
        if doc_id is not None and doc_id == listed_id
    )
    assert count_column_values(join_on_doc_id(docs, ids), "doc_id") == expected_matches


def test_bloom_filter_has_low_false_positive_rate_at_ten_ids_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "FILTER_WORDS", 1024)
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(110_000).toDF("doc_id"), materialize_doc_ids(spark, range(10_000))
    )
    assert unmatched_df.filter("doc_id < 10000").isEmpty()
    assert (
        candidates_df.count() + unmatched_df.count() == 110_000
        and unmatched_df.count() >= 94_000
    )
