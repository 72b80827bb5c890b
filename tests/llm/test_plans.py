"""Tests for the predefined plans and the corpus pipeline on sample and synthetic tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flatlake.frames import create_small_df
from flatlake.llm import plans, statements
from flatlake.llm.pii_patterns import pattern_spans
from flatlake.llm.tokens import ID_TYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import (
    assert_same_result,
    count_row_occurrences,
    count_column_values,
)


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        sorted(
            plans.read_corpus_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, ID_TYPE).tobytes())


def write_table(spark, folder, table_name, rows):
    create_small_df(spark, rows, plans.TABLE_SCHEMAS[table_name]).write.parquet(
        f"{folder}/{table_name}.parquet"
    )


def drop_executor_state(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()


@pytest.mark.parametrize(
    ("plan", "table", "statement"),
    [
        (
            plans.near_duplicate_groups,
            "documents",
            statements.NEAR_DUPLICATE_GROUPS_SQL,
        ),
        (plans.nearest_embeddings, "embeddings", statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["near duplicates", "nearest embeddings"],
)
def test_plan_matches_reference_sql(spark, sample_dir, plan, table, statement):
    result_df = plan(spark, sample_dir)
    drop_executor_state(spark)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_result(
            result_df.toArrow(), connection.sql(statement).to_arrow_table()
        )


def test_pii_report_hashes_and_counts_pattern_matches(spark, sample_dir, texts):
    report = plans.personal_data_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == list(texts)
    for row in report:
        matches = [
            f"{kind}:{start}:{end}"
            for kind, start, end in pattern_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(matches).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))


def test_removes_paragraphs_from_later_duplicate_documents(spark, sample_dir, texts):
    deduplicated_df = plans.texts_without_repeats(spark, sample_dir)
    drop_executor_state(spark)
    n_removed = dict(deduplicated_df.select("doc_id", "n_removed").collect())
    first_id_by_text = {}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text.setdefault(text, doc_id) != doc_id
        and len(text.split()) >= 50
    ]
    assert (
        len(n_removed) == len(texts)
        and duplicate_ids
        and all(n_removed[doc_id] for doc_id in duplicate_ids)
    )


def test_shards_are_contiguous_and_balanced(spark, sample_dir, texts):
    rows = plans.balanced_shards(spark, sample_dir).orderBy("shard", "slot").collect()
    assert [row[:3] for row in rows] == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 16 and np.abs(
        shard_sizes - shard_sizes.mean()
    ).max() <= max(row.size for row in rows)


def test_packed_pieces_and_token_files_match_tokenizer_output(
    spark, sample_dir, texts, plain_ids
):
    ids_by_doc = {doc_id: plain_ids(text) for doc_id, text in texts.items()}
    pieces_df = plans.packed_pieces(spark, sample_dir)
    expected_pieces = [
        (doc_id, start, checksum([*token_ids, 1][start : start + 2048]))
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids) + 1, 2048)
    ]
    assert count_row_occurrences(pieces_df, "doc_id", "start", "ids_crc32") == Counter(
        expected_pieces
    )
    assert 2048 * len(count_column_values(pieces_df, "sequence_id")) <= 1.01 * sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )

    starts = accumulate(
        (len(token_ids) + 1 for token_ids in ids_by_doc.values()), initial=0
    )
    expected_file_rows = [
        (doc_id, start, len(token_ids) + 1, checksum([*token_ids, 0]))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert count_row_occurrences(
        plans.token_file_contents(spark, sample_dir)
    ) == Counter(expected_file_rows)


def test_detected_language_mostly_matches_declared_language(spark, sample_dir):
    predictions_df = plans.identified_languages(spark, sample_dir)
    for table, key in (("pages", "page_id"), ("documents", "doc_id")):
        table_predictions_df = predictions_df.filter(f"{key} IS NOT NULL")
        n_rows = plans.read_corpus_table(spark, sample_dir, table).count()
        assert (
            table_predictions_df.count() == n_rows
            and table_predictions_df.filter("text_language = declared").count()
            >= 0.95 * n_rows
        )


def test_every_verbatim_benchmark_item_is_reported(spark, sample_dir, texts):
    items = plans.read_corpus_table(spark, sample_dir, "benchmark").collect()
    exact_matches = {
        (doc_id, item.item_id, 0)
        for doc_id, text in texts.items()
        for item in items
        if item.text in text
    }
    leaks = count_row_occurrences(
        plans.benchmark_leaks(spark, sample_dir), "doc_id", "item_id", "edit_distance"
    )
    assert exact_matches and exact_matches <= set(leaks)


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    rng = Random(1)

    def make_text(n_words):
        return " ".join(
            "".join(rng.choices(["ba", "lo", "ri", "ten", "mu"], k=3))
            for _ in range(n_words)
        )

    clean_texts = [make_text(200) for _ in range(20)]
    benchmark_text = make_text(30)
    pii_prefix = make_text(100)
    # The email address is synthetic.
    dirty_texts = [
        None,
        "12 34 56",
        clean_texts[0],
        f"{clean_texts[1]} ba",
        f"{make_text(50)} {benchmark_text}",
        f"{pii_prefix} jo@example.org",
    ]
    rows = [
        (doc_id, text, "xx", "web", 0)
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    write_table(spark, tmp_path, "documents", rows)
    write_table(spark, tmp_path, "benchmark", [(1, benchmark_text)])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    drop_executor_state(spark)

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, ID_TYPE)[:-1].tolist())
        for row in pieces_df.collect()
    }
    assert decoded_texts == dict(enumerate(clean_texts)) | {25: f"{pii_prefix} <EMAIL>"}
    assert not [
        folder
        for folder in checkpoint_dir.iterdir()
        if re.match("jaccard|language-sample", folder.name)
    ]


@pytest.mark.parametrize(
    "odd_texts", [[], EDGE_CASE_TEXTS * 2], ids=["no rows", "odd rows"]
)
@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, name, stage, odd_texts
):
    rows = [
        (i % 9 or None, text, ["en", None][i % 2], None, None)
        for i, text in enumerate(odd_texts)
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows * 2, plans.TABLE_SCHEMAS["documents"])
    )
    result_df = stage(spark, docs_df, sample_dir)
    assert bool(result_df.collect()) == bool(rows)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
