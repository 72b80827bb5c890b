"""Tests for lakes with many small batches. All documents, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import Row

from flatlake.feeds import RESALE
from flatlake.frames import create_small_df
from flatlake.loads import bulk, takeover
from flatlake.loads.audited import AuditedSalesLoad
from flatlake.schemas import CURATED_RATE_TYPES, ddl
from flatlake.sinks import batches as batch_sinks
from flatlake.sinks import mounted
from flatlake.sinks.batches import write_raw_batches
from flatlake.sinks.staging import Staging
from flatlake.sources import batches, listing
from flatlake.sources.pages import VARIANT_MAP_SCHEMA, parse_deduplicated_pages
from tests.support.compare import count_row_occurrences, count_column_values
from tests.support.rows import (
    make_document,
    create_input_df,
    make_page,
    rate,
    sale,
    to_split_json,
)

PATHS = [f"set {index}/raw/2022-11_2022-11.json" for index in range(200)]


@pytest.fixture
def published_by_tasks(monkeypatch):
    monkeypatch.setattr(
        Staging,
        "publish",
        Mock(side_effect=AssertionError("A batch was moved outside the tasks.")),
    )


def land_documents(spark, lake_path, documents):
    documents_df = create_small_df(spark, documents, "path string, body string")
    write_raw_batches(documents_df, documents_df.select("path"), str(lake_path))


def test_batches_are_published_and_listed_on_executors(
    spark, tmp_path, published_by_tasks
):
    land_documents(spark, tmp_path, [(path, "{}") for path in PATHS])
    listing_df = listing.list_batches(spark, str(tmp_path))
    assert count_row_occurrences(
        listing_df, "batch_path", "n_objects", "size_bytes"
    ) == Counter((path, 1, 3) for path in PATHS)
    assert not listing_df.inputFiles()
    assert all((tmp_path / path / "_SUCCESS").exists() for path in PATHS)


def test_hadoop_and_mounted_listings_match(spark, tmp_path, monkeypatch):
    for name, text in {
        "top": "1",
        "empty": "",
        ".dot": "1",
        "_hidden": "1",
        "_key=1": "1",
        "a._COPYING_": "1",
    }.items():
        (tmp_path / name).write_text(text)
    with monkeypatch.context() as patch:
        for module in (batch_sinks, listing):
            patch.setattr(module, "mounted_folder", Mock(return_value=None))
        for body in ("old", "newer"):
            land_documents(spark, tmp_path, [(path, body) for path in PATHS[:2]])
        expected = count_row_occurrences(listing.list_objects(spark, str(tmp_path)))
    assert len(expected) == 4
    assert count_row_occurrences(listing.list_objects(spark, str(tmp_path))) == expected


def test_failed_task_attempt_output_is_not_published(spark, tmp_path):
    def write_then_fail(rows, file):
        mounted.write_lines(rows, file)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    df = create_small_df(
        spark, [(PATHS[0], body) for body in "abc"], "path string, body string"
    )
    mounted.write_batches(
        df, "path", df.select("path"), str(tmp_path), write_then_fail, ".txt"
    )
    assert count_column_values(
        batches.scan_raw_batches(spark, str(tmp_path)), "body"
    ) == Counter("abc")


def test_batch_publish_is_idempotent(tmp_path):
    staging_dir = tmp_path / "_staging"
    files = ["a/part-a", "b/part-b"]
    for file in files:
        (staging_dir / file).parent.mkdir(parents=True)
        (staging_dir / file).write_text(file)
    for _ in range(2):
        mounted._publish(
            Row(path=PATHS[0], files=files),
            staging_dir,
            "run",
            mounted.write_lines,
            ".txt",
        )
    assert {file.name for file in (tmp_path / PATHS[0]).iterdir()} == {
        "part-a",
        "part-b",
        "_SUCCESS",
    }
    assert not (tmp_path / "_previous").exists()


def test_small_file_scan_uses_default_parallelism(spark, tmp_path):
    land_documents(
        spark, tmp_path, [(path, to_split_json([sale(block=path)])) for path in PATHS]
    )
    df = batches.scan_split_json(
        spark, str(tmp_path), {"block": "string"}, whole_lake=True, whole_files=True
    )
    assert count_row_occurrences(df) == Counter(zip(PATHS, PATHS, strict=True))
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("whole_files", [False, True])
def test_mounted_reader_returns_same_bytes_as_spark_reader(
    spark, tmp_path, monkeypatch, whole_files
):
    (raw_dir := tmp_path / "a+b %41/raw").mkdir(parents=True)
    for index, content in enumerate(
        [b"", b"\n", b"a\rb\r\nc\n\nd", b"\xef\xbb\xbfe\n", b"\xff\x85\x0c\x00"]
    ):
        (raw_dir / f"{index}.json").write_bytes(content)

    def scan():
        return count_row_occurrences(
            batches.scan_raw_batches(spark, str(tmp_path), whole_files).selectExpr(
                "path", "hex(body) AS body"
            )
        )

    mounted_result = scan()
    monkeypatch.setattr(batches, "mounted_folder", Mock(return_value=None))
    assert mounted_result == scan()


def test_reads_compressed_documents(spark, tmp_path):
    (tmp_path / PATHS[0]).mkdir(parents=True)
    (tmp_path / PATHS[0] / "part-0.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    assert count_column_values(
        batches.scan_raw_batches(spark, str(tmp_path)), "body"
    ) == Counter("ab")


def test_mounted_round_trip_of_curated_rates_matches_spark_reader(
    spark, tmp_path, monkeypatch, published_by_tasks
):
    body = to_split_json(
        [rate("2022-11-01"), rate("2022-11-01"), rate("0001-01-01"), rate("junk")]
    )
    documents = [
        *(make_document(path, body) for path in PATHS),
        make_document("cut/raw/x.json", "{"),
    ]
    bulk.transform_rate_batches(
        create_input_df(spark, "raw_batches", documents),
        str(tmp_path),
        f"{tmp_path}/_rejected",
    )

    schema = f"{ddl(CURATED_RATE_TYPES)}, absent int"
    curated_df = batches.scan_curated_batches(spark, str(tmp_path), schema)
    assert curated_df.count() == 3 * len(PATHS)
    assert curated_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(batches, "mounted_folder", Mock(return_value=None))
    assert count_row_occurrences(curated_df) == count_row_occurrences(
        batches.scan_curated_batches(spark, str(tmp_path), schema)
    )


def test_resale_transform_does_not_cache_documents(
    spark, tmp_path, monkeypatch, published_by_tasks
):
    documents_df = create_input_df(
        spark,
        "raw_batches",
        [make_document(path, to_split_json([sale(block=path)] * 2)) for path in PATHS],
    )
    monkeypatch.setattr(
        type(documents_df),
        "persist",
        Mock(side_effect=AssertionError("Documents were cached.")),
    )
    bulk.transform_resale_batches(documents_df, str(tmp_path), f"{tmp_path}/_rejected")
    assert count_column_values(
        batches.scan_curated_batches(spark, str(tmp_path), "block string"), "block"
    ) == Counter(PATHS * 2)


def test_takeover_extraction_uses_all_shuffle_partitions(spark):
    watermarks_df = create_small_df(
        spark,
        [(f"set {index}", None) for index in range(40)],
        "dataset string, found_mark string",
    )
    source_df = create_input_df(
        spark, "rates_raw", map(rate, ["2022-12-30", "2023-01-03"])
    )
    extracts_df = takeover._extract_incremental_documents(
        watermarks_df.coalesce(1), source_df
    )
    rows_per_partition = count_column_values(
        extracts_df.selectExpr("spark_partition_id() AS task"), "task"
    )
    assert len(rows_per_partition) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert rows_per_partition.total() == 80


def test_pulls_are_encoded_once_and_landed_on_executors(
    spark, tmp_path, capsys, published_by_tasks
):
    pages = [
        make_page(index, [sale("2022-11")], pull_id=index, dataset=f"set {index}")
        for index in range(len(PATHS))
    ]
    _, landed_df = bulk.land_pages(
        parse_deduplicated_pages(
            create_input_df(spark, "resale_pages", pages), VARIANT_MAP_SCHEMA
        ),
        RESALE,
        str(tmp_path),
    )
    assert count_column_values(landed_df, "path") == Counter(PATHS)
    assert count_row_occurrences(
        batches.scan_raw_batches(spark, str(tmp_path))
    ) == count_row_occurrences(landed_df, "path", "body")
    landed_df.explain()
    assert "transform(" not in capsys.readouterr().out


def test_audited_load_does_not_reparse_json_on_append(
    spark, tmp_path, capsys, published_by_tasks
):
    load = AuditedSalesLoad(spark, f"{tmp_path}/lake", f"{tmp_path}/sales")
    original_append = load.table.append

    def explain_and_append(df):
        df.explain()
        original_append(df)

    load.table.append = explain_and_append
    pages_df = create_input_df(
        spark,
        "resale_pages",
        [make_page(1, [sale("2022-11", _id=1)], asked_months=["2022-11"])],
    )
    load.run(pages_df, date(2023, 1, 2))
    assert count_row_occurrences(load.table.read(), "dataset", "month") == {
        ("north", date(2022, 11, 1)): 1
    }
    assert "from_json" not in capsys.readouterr().out
