"""Tests for workspaces, sampling and word hashing."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import pytest

from flatlake.llm.sampling import bounded_sample
from flatlake.llm.words import split_words
from flatlake.llm.workspace import STEP_SETTINGS, Workspace, salted_join
from tests.support.compare import count_row_occurrences, count_column_values


def test_workspace_removes_files_and_restores_config_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = list(map(spark.conf.get, STEP_SETTINGS))
    with pytest.raises(InterruptedError), Workspace(spark, "stopped") as workspace:
        assert workspace.store(spark.range(3)).count() == 3 and any(
            checkpoint_dir.glob("stopped-*/*/*.parquet")
        )
        raise InterruptedError
    assert not any(checkpoint_dir.glob("stopped-*"))
    assert list(map(spark.conf.get, STEP_SETTINGS)) == original_conf


@pytest.mark.parametrize("count", [None, "count"])
def test_join_salts_hot_key_and_preserves_all_rows(
    spark, large_data_paths, capsys, count
):
    df = spark.range(90).selectExpr("id", "if(id < 30, 0, id) AS key")
    joined_df = salted_join(
        df, df.filter("id < 80").groupBy("key").count(), ["key"], "id", "left", count
    )
    assert count_column_values(joined_df, "count") == {30: 30, 1: 50, None: 10}
    joined_df.explain()
    assert "_piece" in capsys.readouterr().out


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 4, 'rare', 'common') AS lang", "string(greatest(id, 1)) AS text"
    )
    sample_df = bounded_sample(df, "lang", 50)
    assert count_column_values(sample_df, "lang") == {"common": 50, "rare": 3}
    assert count_row_occurrences(
        bounded_sample(df.repartition(7), "lang", 50)
    ) == count_row_occurrences(sample_df)


def test_word_hashes_differ_by_content_and_length_but_not_case():
    chunks = [b"", b"\x00", b"a" * 7, b"a" * 8, b"b" * 8, b"\x00" * 8]
    words = sorted({b"".join(parts) for parts in product(chunks, repeat=5)} - {b""})
    hashes = split_words([b" ".join(words), b"\t".join(words).upper()]).hashes.tolist()
    assert (
        len(set(hashes)) == len(words) and hashes[: len(words)] == hashes[len(words) :]
    )
