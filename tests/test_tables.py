"""Tests for stored table layout and recovery from interrupted writes."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatlake.frames import create_small_df
from flatlake.operators.curation import curate_rates, curate_resale
from flatlake.quality.validation import quarantine_sales
from flatlake.schemas import CLUSTER_COLUMNS
from flatlake.sinks import sales_table
from flatlake.sinks.keyed_table import KeyedTable
from flatlake.sinks.rates_table import RatesTable
from flatlake.sinks.sales_table import SalesTable
from flatlake.sources.tables import read_table
from tests.support.compare import (
    assert_same_result,
    get_file_mtimes,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import create_input_df, rate, sale, create_sales_df

JUNE, JULY = date(2022, 6, 1), date(2022, 7, 1)


@pytest.fixture
def table(spark, tmp_path):
    return SalesTable(spark, f"{tmp_path}/table")


@pytest.fixture
def curated(spark):
    return lambda *sales: curate_resale(create_sales_df(spark, sales))


def test_replace_months_leaves_other_partitions_untouched(table, curated):
    table.replace_months(curated(sale("2022-06"), sale("2022-07"), sale(None)))
    june_mtimes = get_file_mtimes(Path(table.path, f"month={JUNE}"))
    table.replace_months(
        curated(
            sale("2022-07", block="2"),
            sale("2022-07", block="2"),
            sale("junk", block="3"),
        )
    )
    assert count_row_occurrences(table.read(), "month", "block") == {
        (JUNE, "1"): 1,
        (JULY, "2"): 2,
        (None, "3"): 1,
    }
    assert get_file_mtimes(Path(table.path, f"month={JUNE}")) == june_mtimes


def test_compaction_writes_one_sorted_file_per_small_partition(table, curated):
    for town in ("YISHUN", None, "BEDOK"):
        sales = [
            sale(month, town=town, flat_model=model)
            for month in ("2022-06", "")
            for model in "ba"
        ]
        table.append(curated(*sales))
    counts_before = count_row_occurrences(table.read())
    table.compact()

    assert count_row_occurrences(table.read()) == counts_before
    assert not list(Path(f"{table.path}.rewrites").iterdir())
    for partition_dir in Path(table.path).glob("month=*"):
        (file,) = partition_dir.glob("*.parquet")
        cluster_values = pq.ParquetFile(file).read(CLUSTER_COLUMNS).to_pydict()
        assert cluster_values["town"] == [
            None,
            None,
            "BEDOK",
            "BEDOK",
            "YISHUN",
            "YISHUN",
        ]
        assert cluster_values["flat_model"] == ["a", "b"] * 3


def test_compaction_interrupted_during_file_swap_loses_no_rows(
    spark, table, curated, monkeypatch
):
    table.append(curated(sale("2022-06"), sale("2022-06"), sale("2022-07")))
    counts_before = count_row_occurrences(table.read())

    def delete_june_files_and_raise(*args, **kwargs):
        for file in Path(table.path, f"month={JUNE}").glob("*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sales_table, "write_clustered", delete_june_files_and_raise)
        table.compact()
    reopened_table = SalesTable(spark, table.path)
    reopened_table.compact()
    assert count_row_occurrences(reopened_table.read()) == counts_before

    reopened_table.append(curated(sale("2022-06")))
    reopened_table.compact([JUNE])
    assert count_column_values(reopened_table.read(), "month") == {JUNE: 3, JULY: 1}


def test_removing_rows_can_empty_a_partition(spark, table, curated):
    table.append(
        curated(
            sale("2022-06"), sale("2022-06", block="2"), sale("2022-07"), sale(None)
        )
    )
    table.remove(
        create_small_df(spark, [("1",)], "block string"),
        sales_table.in_months([JUNE, JULY, None]),
    )
    assert count_row_occurrences(table.read(), "month", "block") == {(JUNE, "2"): 1}


def test_append_new_skips_existing_rates(spark, tmp_path):
    table = RatesTable(spark, f"{tmp_path}/table")
    first_batch = [rate("2022-07-01"), rate("junk")]
    for records in (first_batch, [*first_batch, rate("2022-07-01", sora=2.0)]):
        table.append_new(curate_rates(create_input_df(spark, "rates_raw", records)))
    assert count_row_occurrences(table.read(), "end_of_day", "sora") == Counter(
        [(JULY, 1.5), (None, 1.5), (JULY, 2.0)]
    )


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, value int"
    table, expected = (
        KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=2),
        {},
    )
    steps = [
        ({"a": 1, None: 2}, []),
        ({None: 3, "b": 4}, ["a"]),
        ({"a": 5}, ["a", "b"]),
        ({"c": 6}, [None]),
        ({}, []),
    ]
    for upserts, deletes in steps:
        table.upsert(
            create_small_df(spark, upserts.items(), schema),
            create_small_df(spark, zip(deletes), "key string"),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert count_row_occurrences(table.read()) == Counter(expected.items())
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_uncommitted_upsert_is_ignored(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for value in (1, 2):
        table.upsert(create_small_df(spark, [("a", value)], schema))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    table.upsert(create_small_df(spark, [("b", 3)], schema))
    assert count_row_occurrences(table.read()) == Counter([("a", 1), ("b", 3)])


def test_union_of_accepted_and_quarantined_sales_equals_input(
    spark, awkward_dir, tmp_path
):
    sales_df = read_table(spark, awkward_dir, "resale_raw")
    quarantine_sales(sales_df, f"{tmp_path}/checked")
    stored_df = spark.read.parquet(f"{tmp_path}/checked").withColumn(
        "has_faults", F.col("broken_rules").isNotNull()
    )
    assert_same_result(
        stored_df.select(*sales_df.columns).toArrow(), sales_df.toArrow()
    )
    assert set(count_row_occurrences(stored_df, "verdict", "has_faults")) == {
        ("accepted", False),
        ("quarantined", True),
    }
