"""Tests for load idempotency, out-of-order runs and recovery from failures at each write. Corrupt input is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from flatlake.loads import bulk, incremental
from flatlake.loads.audited import AuditedSalesLoad
from flatlake.loads.current_rates import CurrentRates
from flatlake.loads.incremental import RatesLoad, ResaleLoad
from flatlake.loads.refresh import refresh
from flatlake.loads.takeover import take_over_rates
from flatlake.schemas import RATE_COLUMNS
from flatlake.sinks.manifest import Manifest
from flatlake.sinks.sales_table import SalesTable
from flatlake.sources.batches import scan_curated_batches, scan_raw_zone
from tests.support.compare import (
    read_batch_documents,
    get_file_mtimes,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import (
    make_document,
    create_input_df,
    make_page,
    rate,
    sale,
    create_sales_df,
    to_split_json,
)

NOVEMBER = date(2022, 11, 1)
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)


@pytest.fixture
def sales(spark):
    return create_sales_df(
        spark, map(sale, ["2022-11", "2022-11", "2022-12", "2023-01", "2023-02", None])
    )


@pytest.fixture
def rates(spark):
    return create_input_df(
        spark, "rates_raw", map(rate, ["2022-12-29", "2022-12-30", "2023-01-03"])
    )


def filter_through_month(sales_df, month):
    return sales_df.filter(f"month IS NULL OR month <= '{month}'")


def test_incremental_loads_match_full_load(spark, tmp_path, sales):
    incremental_load, full_load = (
        ResaleLoad(spark, str(tmp_path), dataset) for dataset in ("raw_json", "at_once")
    )
    run_dates = [date(2022, 12, 2), date(2023, 1, 2), date(2023, 2, 2)]
    reports = [
        incremental_load.run(filter_through_month(sales, f"{run_date:%Y-%m}"), run_date)
        for run_date in run_dates
    ]
    full_load.run(sales, run_dates[-1])

    assert [report.action for report in reports] == [
        "full",
        "incremental",
        "incremental",
    ]
    assert count_row_occurrences(
        incremental_load.table.read()
    ) == count_row_occurrences(full_load.table.read())
    assert set(
        count_row_occurrences(incremental_load.manifest.read(), "hi", "n_rows")
    ) == {("2022-11", 3), ("2022-12", 1), ("2023-01", 1)}
    assert (tmp_path / "at_once/raw/2022-11_2023-01.json").exists()
    assert (tmp_path / "raw_json/transformed/2022-12_2022-12.parquet").exists()


def test_refresh_without_new_data_is_noop(spark, tmp_path, sales, rates):
    refresh(spark, sales, rates, str(tmp_path), date(2023, 2, 2))
    mtimes_before = get_file_mtimes(tmp_path)
    results = refresh(spark, sales, rates, str(tmp_path), date(2023, 2, 3))
    assert [(result.report.action, result.n_table) for result in results] == [
        ("skipped", 5),
        ("skipped", 3),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (incremental, "write_curated_batch"),
        (incremental, "scan_parquet_batch"),
        (Manifest, "record"),
    ],
)
def test_refresh_recovers_from_interrupted_run(
    spark, tmp_path, monkeypatch, sales, rates, owner, step
):
    lake_path = str(tmp_path)
    refresh(
        spark,
        filter_through_month(sales, "2022-11"),
        rates.filter("end_of_day < '2023'"),
        lake_path,
        date(2022, 12, 31),
    )
    with monkeypatch.context() as patch:
        patch.setattr(owner, step, Mock(side_effect=InterruptedError))
        interrupted_results = refresh(
            spark,
            filter_through_month(sales, "2022-12"),
            rates,
            lake_path,
            date(2023, 1, 4),
        )
    results = refresh(spark, sales, rates, lake_path, date(2023, 2, 2))

    assert [result.report.action for result in interrupted_results] == [
        "failed",
        "failed",
    ]
    assert [(result.report.lo, result.n_table) for result in results] == [
        ("2022-12", 5),
        ("2022-12-30", 3),
    ]
    assert count_column_values(
        ResaleLoad(spark, lake_path).manifest.read(), "hi"
    ) == Counter(["2022-11", "2023-01"])


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    source_df = create_sales_df(
        spark, [sale("2022-11", block=str(index % 3)) for index in range(9_000)]
    )
    load = ResaleLoad(spark, str(tmp_path))
    report = load.run(
        source_df.mapInArrow(fail_first_attempt, source_df.schema), date(2022, 12, 2)
    )
    assert report.n_extracted == 9_000
    assert count_column_values(load.table.read(), "block") == dict.fromkeys(
        "012", 3_000
    )


@pytest.mark.parametrize(
    ("defer_future", "action"), [(False, "skipped"), (True, "incremental")]
)
def test_future_dated_sale_stalls_load_unless_deferred(
    spark, tmp_path, caplog, defer_future, action
):
    load = ResaleLoad(spark, str(tmp_path))
    initial_sales = [sale("2022-11"), sale("2030-01")]
    load.run(create_sales_df(spark, initial_sales), date(2022, 12, 2), defer_future)
    report = load.run(
        create_sales_df(spark, [*initial_sales, sale("2022-12")]),
        date(2023, 1, 2),
        defer_future,
    )
    assert report.action == action
    assert ("future-dated" in caplog.text) != defer_future


def test_future_dated_sale_does_not_block_next_monthly_load_by_default(spark, tmp_path):
    source_df = create_sales_df(
        spark, map(sale, ["2023-02", "2023-03", "2023-03", "2023-05"])
    )
    for run_date in (date(2023, 3, 20), date(2023, 4, 2)):
        report = incremental.load_resale(spark, source_df, str(tmp_path), run_date)
    assert (report.action, report.mark, report.n_extracted) == (
        "incremental",
        "2023-03",
        2,
    )


def test_corrupt_manifest_fails_only_affected_dataset(spark, tmp_path, sales, rates):
    (tmp_path / "resale/manifest").mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    (tmp_path / "resale/manifest/part-0.parquet").write_text("not Parquet at all")
    resale_result, rates_result = refresh(
        spark, sales, rates, str(tmp_path), date(2023, 2, 2)
    )
    assert resale_result.error is not None and not (tmp_path / "resale/raw").exists()
    assert (rates_result.report.action, rates_result.n_table) == ("full", 3)


def test_load_allows_missing_unused_columns_but_requires_string_period(
    spark, tmp_path, rates
):
    load = RatesLoad(spark, str(tmp_path))
    with pytest.raises(ValueError, match="end_of_day"):
        load.run(
            rates.withColumn("end_of_day", rates.end_of_day.cast("date")),
            date(2023, 1, 4),
        )
    assert load.run(rates.select(*RATE_COLUMNS), date(2023, 1, 4)).n_extracted == 3


def test_incomplete_watermark_day_is_recovered_on_next_run(spark, tmp_path, rates):
    load = RatesLoad(spark, str(tmp_path))
    initial_report = load.run(
        create_input_df(
            spark, "rates_raw", [rate("2022-12-29"), rate("2022-12-30", sora=None)]
        ),
        date(2022, 12, 31),
    )
    assert (initial_report.mark, load.table.read().count()) == ("2022-12-30", 1)
    load.run(rates, date(2023, 1, 4))
    assert load.table.read().count() == 3


def test_landed_rates_are_sorted_by_day_and_preserve_all_fields(spark, tmp_path):
    days = [
        f"2022-{month:02d}-{day:02d}"
        for day in range(28, 0, -1)
        for month in (5, 12, 1)
    ]
    source_df = (
        create_input_df(spark, "rates_raw", map(rate, days))
        .selectExpr("*", "7 AS new_field")
        .repartition(3)
    )
    report = RatesLoad(spark, str(tmp_path)).run(source_df, date(2023, 1, 4))
    landed_records = [
        dict(zip(body["columns"], row))
        for body in read_batch_documents(tmp_path / report.path)
        for row in body["data"]
    ]
    assert [
        (record["end_of_day"], record["new_field"]) for record in landed_records
    ] == [(day, 7) for day in sorted(days)]


def test_reprocessing_overwrites_batch_and_preserves_rejected_documents(
    spark, tmp_path
):
    curated_dir = f"{tmp_path}/curated"
    rejected_dir = f"{tmp_path}/rejected"
    initial_documents = [
        make_document(f"a/raw/{name}.json", to_split_json([sale(block=name)]))
        for name in "xy"
    ]
    for documents in (
        [*initial_documents, make_document("a/raw/z.json", "{")],
        [make_document("a/raw/y.json", to_split_json([sale()]))],
    ):
        bulk.transform_resale_batches(
            create_input_df(spark, "raw_batches", documents), curated_dir, rejected_dir
        )
    curated_counts = count_row_occurrences(
        scan_curated_batches(spark, curated_dir, "block string")
    )
    assert curated_counts == Counter(
        [("a/transformed/x.parquet", "x"), ("a/transformed/y.parquet", "1")]
    )
    assert count_column_values(spark.read.parquet(rejected_dir), "path") == {
        "a/raw/z.json": 1
    }


@pytest.mark.parametrize(
    ("transform", "record"),
    [
        (bulk.transform_resale_batches, sale()),
        (bulk.transform_rate_batches, rate("2022-12-29")),
    ],
)
def test_empty_batch_overwrites_existing_batch(spark, tmp_path, transform, record):
    for records in ([record], []):
        documents_df = create_input_df(
            spark,
            "raw_batches",
            [make_document("a/raw/x.json", to_split_json(records))],
        )
        transform(documents_df, str(tmp_path), f"{tmp_path}/_rejected")
        assert pq.read_table(tmp_path / "a/transformed/x.parquet").num_rows == len(
            records
        )
        assert (tmp_path / "a/transformed/x.parquet/_SUCCESS").exists()


def test_landed_rates_load_is_idempotent(spark, tmp_path):
    path = "a/raw/2022-12-29_2022-12-30.json"
    corrupt_document = make_document("a/raw/2022-12-30_2023-01-03.json", "{", "rates")
    documents_df = create_input_df(
        spark,
        "raw_batches",
        [
            make_document(path, to_split_json([rate("2022-12-29")]), "rates"),
            corrupt_document,
        ],
    )
    load = bulk.LandedRatesLoad(spark, str(tmp_path))
    load.write_table(documents_df)
    load.run(documents_df)
    mtimes_before = get_file_mtimes(tmp_path)
    load.run(documents_df)

    assert get_file_mtimes(tmp_path) == mtimes_before
    assert load.table.read().count() == 1
    assert count_row_occurrences(load.manifest.read(), "path", "hi") == {
        (path, "2022-12-30"): 1
    }


def test_current_rates_merge_is_order_independent(spark, tmp_path):
    older_page = make_page(
        9, [rate("2022-12-29", sora=1.0), rate("2022-12-30", sora=1.0)]
    )
    versions = [rate("2022-12-30", sora=sora) for sora in (2.0, 3.0, None)]
    newer_page = make_page(1, versions, fetched_at=datetime(2023, 1, 5))
    for name, pages in {
        "forward": [older_page, newer_page, newer_page],
        "backward": [newer_page, older_page],
    }.items():
        table = CurrentRates(spark, f"{tmp_path}/{name}")
        for page in pages:
            table.merge(create_input_df(spark, "rate_pages", [page]))
        assert count_row_occurrences(table.read(), "sora", "page_id") == Counter(
            [(1.0, 9), (3.0, 1)]
        )


def test_valid_pull_fills_gap_left_by_quarantined_pull(spark, tmp_path):
    def make_pull(pull_id, month, n_records, total, dataset="north"):
        records = [sale(month, _id=record_id) for record_id in range(n_records)]
        return make_page(
            pull_id,
            records,
            total,
            pull_id=pull_id,
            dataset=dataset,
            asked_months=[month],
        )

    load = AuditedSalesLoad(spark, f"{tmp_path}/lake", f"{tmp_path}/sales")
    run_date = date(2023, 2, 2)
    initial_pulls = [
        make_pull(1, "2022-11", 1, 1),
        make_pull(2, "2022-12", 1, 2),
        make_pull(3, "2022-11", 4, 4, "south"),
    ]
    load.run(create_input_df(spark, "resale_pages", initial_pulls), run_date)
    mtimes_before = get_file_mtimes(tmp_path)
    load.run(create_input_df(spark, "resale_pages", initial_pulls), run_date)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert count_row_occurrences(
        spark.read.parquet(f"{load.folder}/quarantined"), "page_id", "reason"
    ) == {(2, "wrong_count"): 1}
    assert (
        pq.read_table(
            tmp_path / "lake/south/transformed/2022-11_2022-11.parquet"
        ).num_rows
        == 4
    )

    load.run(
        create_input_df(
            spark,
            "resale_pages",
            [make_pull(4, "2022-11", 3, 3), make_pull(5, "2022-12", 2, 2)],
        ),
        run_date,
    )
    published = count_row_occurrences(load.report(), "pull_id", "n_published", "mark")
    assert published == Counter(
        [(4, 3, "2022-12"), (5, 2, "2022-12"), (3, 4, "2022-11")]
    )


def test_load_after_takeover_is_noop(spark, tmp_path, rates):
    lake_path = f"{tmp_path}/lake"
    rates_dir = f"{tmp_path}/rates"
    (raw_dir := tmp_path / "lake/north/raw").mkdir(parents=True)
    (raw_dir / "2022-12-29_2022-12-30.json").write_text(
        to_split_json([rate("2022-12-29"), rate("2022-12-30")])
    )
    existing_documents_df = scan_raw_zone(spark, lake_path, "north")
    assert count_row_occurrences(
        take_over_rates(existing_documents_df, rates, lake_path, rates_dir)
    ) == {("north", "2022-12-30", 2, 2, 1): 1}

    load = bulk.LandedRatesLoad(spark, rates_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    load.run(scan_raw_zone(spark, lake_path, "north"))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert count_column_values(load.manifest.read(), "hi") == Counter(
        ["2022-12-30", "2023-01-03"]
    )
