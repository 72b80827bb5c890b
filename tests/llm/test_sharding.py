"""Tests for sharding, using a pure-Python cumulative sum as the reference."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatlake.llm.sharding import assign_shards, text_size_bytes, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import count_row_occurrences, count_column_values


@pytest.fixture
def partitioned(spark):
    """Return a session that keeps multiple range partitions even for small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.mark.parametrize(
    "texts",
    [
        ["é" * size for size in Random(1).choices(range(300), k=500)],
        EDGE_CASE_TEXTS,
        [None],
    ],
)
def test_assigns_shard_by_row_midpoint_offset(partitioned, texts):
    sizes = [len((text or "").encode()) + 1 for text in texts]
    shards = [
        (2 * end - size) * 16 // (2 * sum(sizes))
        for size, end in zip(sizes, accumulate(sizes), strict=True)
    ]
    expected = Counter(
        (doc_id, shard, doc_id - shards.index(shard))
        for doc_id, shard in enumerate(shards)
    )

    docs_df = create_documents(partitioned, texts).repartition(3)
    sharded_df = assign_shards(docs_df, 16, ["doc_id"], text_size_bytes())
    assert count_row_occurrences(sharded_df, "doc_id", "shard", "slot") == expected
    assert sharded_df.columns == docs_df.columns and count_column_values(
        sharded_df, "size"
    ) == {"clash": len(texts)}
    shard_sizes = sharded_df.groupBy("shard").agg(F.sum(text_size_bytes())).collect()
    assert all(
        abs(shard_size - sum(sizes) / 16) <= max(sizes) for _, shard_size in shard_sizes
    )


def test_distributes_duplicate_rows_and_null_keys_evenly(partitioned):
    docs_df = create_documents_with_ids(
        partitioned, [(None, "a")] * 20 + [(1, "a")] * 60
    ).repartition(5)
    sharded_df = assign_shards(docs_df, 4, ["doc_id"], text_size_bytes())
    expected = Counter(
        (1 if shard else None, shard, slot) for shard in range(4) for slot in range(20)
    )
    assert count_row_occurrences(sharded_df, "doc_id", "shard", "slot") == expected


def test_handles_null_sizes_and_empty_input(spark):
    assert count_column_values(
        assign_shards(create_documents(spark, "abc"), 2, ["doc_id"], F.lit(None)),
        "slot",
    ) == Counter(range(3))
    assert assign_shards(
        create_documents(spark, []), 2, ["doc_id"], text_size_bytes()
    ).isEmpty()


def test_shard_files_preserve_row_order(partitioned, tmp_path):
    write_shards(
        assign_shards(
            create_documents(partitioned, ["a"] * 90), 3, ["doc_id"], text_size_bytes()
        ),
        f"{tmp_path}/shards",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        doc_id
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == list(range(90))
