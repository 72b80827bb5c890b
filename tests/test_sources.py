"""Test reading snapshots, pages, raw batches and listings. All corrupt input is synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from math import inf

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flatlake.frames import create_small_df
from flatlake.schemas import SALE_COLUMNS, SALE_TYPES
from flatlake.sinks.batches import write_raw_batch, write_raw_batches
from flatlake.sources.batches import (
    parse_documents,
    get_rejected_records,
    scan_raw_batches,
    scan_raw_zone,
    scan_split_json,
)
from flatlake.sources.listing import get_latest_batch, list_batches
from flatlake.sources.pages import extract_deduplicated_records
from tests.support.compare import (
    assert_same_result,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import (
    make_document,
    create_input_df,
    make_page,
    sale,
    create_sales_df,
)

HEADER = ",".join(SALE_COLUMNS)
READ_FAILURES = (PySparkException, Py4JJavaError)


def test_page_deduplication_keeps_latest_valid_attempt(spark):
    pages = [
        make_page(1, [{"block": "first"}]),
        make_page(2, [{"block": 474, "unknown": 1}, {}, 5]),
        make_page(3, [{"block": "failed"}], http_status=503),
        make_page(4, body='{"result": {"records": [{"block": "cut"}]'),
        make_page(5, [{"block": "next"}], page_offset=500),
    ]
    records = extract_deduplicated_records(
        create_input_df(spark, "resale_pages", pages), ["block"], keep=["page_id"]
    )
    assert count_row_occurrences(records) == Counter(
        [(2, "474"), (2, None), (2, None), (5, "next")]
    )


def test_raw_batch_round_trips_in_spark_and_pandas(spark, tmp_path):
    streets = ["", None, '"":', '":"', "\\", "a\nb\r", "],[", "😀"]
    sales = [
        sale(street_name=street, resale_price=0.1 + 0.2, block="0531")
        for street in streets
    ]
    sales += [
        sale(floor_area_sqm=area, lease_commence_date=2**62 + 1)
        for area in (None, inf - inf, -inf, 1e-300)
    ]
    df = create_sales_df(spark, sales).select(*SALE_COLUMNS).coalesce(1)
    write_raw_batch(df, str(tmp_path), rows_per_document=8)

    assert_same_result(
        scan_split_json(spark, str(tmp_path), SALE_TYPES).toArrow(), df.toArrow()
    )
    documents = pd.read_json(next(tmp_path.glob("part-*")), lines=True)
    assert [len(data) for data in documents["data"]] == [8, 4]
    assert (
        pd.DataFrame(
            documents["data"][0], columns=documents["columns"][0]
        ).street_name.tolist()
        == streets
    )


def test_batch_read_raises_on_truncated_document(spark, tmp_path):
    (tmp_path / "part-0").write_text(
        '{"columns": ["month"], "data": [["2022-06"], ["20'
    )
    with pytest.raises(READ_FAILURES, match="is not split JSON"):
        scan_split_json(spark, str(tmp_path), SALE_TYPES).collect()


def test_malformed_documents_and_rows_are_rejected_with_reasons(spark):
    documents = [
        make_document("a", '{"columns": ["x", "y"], "data": [[1, 2], [3]]}'),
        make_document("b", '{"columns": ['),
    ]
    rejected = get_rejected_records(
        parse_documents(create_input_df(spark, "raw_batches", documents))
    )
    assert set(count_row_occurrences(rejected)) == {
        ("a", "wrong_row_length", '["3"]'),
        ("b", "unreadable_document", '{"columns": ['),
    }


def test_lake_supports_single_file_and_directory_batches(spark, tmp_path):
    lake = tmp_path / "a lake+%41"
    file_batch = "my flats/raw/2017-01_2022-05.json"
    dir_batch = "my flats/raw/2022-06_2022-06.json"
    write_raw_batch(
        create_sales_df(spark, [sale(), sale()]).select(*SALE_COLUMNS),
        f"{lake}/{dir_batch}",
        1,
    )
    pd.DataFrame([sale("2017-01")]).to_json(
        lake / file_batch, orient="split", index=False
    )
    (lake / "my flats/raw/notes.txt").write_text("not a batch")
    os.utime(lake / file_batch, (0, 4_102_444_800))

    catalogue = list_batches(spark, str(lake))
    documents = scan_raw_zone(spark, str(lake), "my flats")
    assert set(count_row_occurrences(catalogue, "batch_path", "hi")) == {
        (file_batch, "2022-05"),
        (dir_batch, "2022-06"),
    }
    assert tuple(get_latest_batch(catalogue).first()) == ("my flats", file_batch)
    assert count_column_values(documents, "path") == {file_batch: 1, dir_batch: 2}
    assert max(count_column_values(documents, "landed_at")) == datetime(2100, 1, 1)


def test_write_raw_batches_overwrites_only_matching_paths(spark, tmp_path):
    unchanged = "a b=c%+/raw/2022-01_2022-01.json"
    replaced = "north/raw/2022-02_2022-02.json"
    for documents in (
        [(unchanged, "1"), (replaced, "2"), (replaced, "3")],
        [(replaced, "4")],
    ):
        df = create_small_df(spark, documents, "path string, body string")
        write_raw_batches(df, df.select("path"), str(tmp_path))
    assert count_row_occurrences(scan_raw_batches(spark, str(tmp_path))) == Counter(
        [(unchanged, "1"), (replaced, "4")]
    )
    assert set(
        count_column_values(list_batches(spark, str(tmp_path)), "batch_path")
    ) == {unchanged, replaced}
    archived = [
        line
        for file in tmp_path.glob(f"_previous/*/{replaced}/part-*")
        for line in file.read_text().split()
    ]
    assert sorted(archived) == ["2", "3"]
    assert {directory.name for directory in tmp_path.iterdir()} == {
        "a b=c%+",
        "north",
        "_previous",
    }


def test_write_raw_batches_prevents_path_traversal(spark, tmp_path):
    documents = [
        (f"{dataset}/raw/x.json", "1")
        for dataset in ("..", "../../up", "a:b", "_hidden")
    ]
    df = create_small_df(spark, documents, "path string, body string")
    write_raw_batches(df, df.select("path"), f"{tmp_path}/lake")
    assert [directory.name for directory in tmp_path.iterdir()] == ["lake"]
    assert count_row_occurrences(
        scan_raw_batches(spark, f"{tmp_path}/lake")
    ) == Counter(documents)


def test_missing_lake_reads_as_empty(spark, tmp_path):
    assert list_batches(spark, f"{tmp_path}/none").isEmpty()
    assert scan_raw_zone(spark, f"{tmp_path}/none", "resale").isEmpty()
