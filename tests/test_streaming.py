"""Test that streaming jobs match their reference SQL across out-of-order input, micro-batches and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from flatlake.operators.curation import curate_rates
from flatlake.plans.catalogue import load_sql_statements
from flatlake.sinks.keyed_table import KeyedTable
from flatlake.sources.tables import stream_table
from flatlake.streaming.ingest import PAGES_PER_GROUP, RatesAppend, SalesIngest
from flatlake.streaming.loads import DatasetMarks, LoadDelays
from flatlake.streaming.summaries import PublicationVolume, RecordPrices
from tests.support.compare import (
    get_file_mtimes,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import (
    create_arrow_table,
    make_document,
    create_input_df,
    assign_sale_ids,
    make_page,
    rate,
    sale,
    to_split_json,
)

N_PARTS = 3


def append_input_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a file to an input table, keeping it hidden until it is fully written."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def stop(*args, **kwargs):
    raise InterruptedError


def test_running_job_processes_new_files_and_limits_output_directories(spark, tmp_path):
    job = PublicationVolume(spark, f"{tmp_path}/job")
    sales = assign_sale_ids([sale()] * 4)
    append_input_file(tmp_path, "resale_raw", [])
    query = job.start(*job.open_inputs(str(tmp_path)), every="100 milliseconds")
    try:
        for n_published, row in enumerate(sales, start=1):
            append_input_file(tmp_path, "resale_raw", [row])
            # Wait twice: the first call can return based on a listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert count_column_values(job.read(), "n_published") == {
                n_published: job.window_days
            }
    finally:
        query.stop()
    assert len(list((tmp_path / "job/windows").iterdir())) == 2


def test_restart_does_not_duplicate_written_but_unindexed_page(
    spark, tmp_path, monkeypatch
):
    def run_ingest():
        return SalesIngest(spark, f"{tmp_path}/job").catch_up(
            stream_table(spark, str(tmp_path), "resale_pages")
        )

    append_input_file(
        tmp_path,
        "resale_pages",
        [make_page(2, [sale("2022-06"), sale(None)]), make_page(4, http_status=503)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", stop)
        run_ingest()
    assert count_column_values(run_ingest(), "page_id") == {2: 2}

    append_input_file(tmp_path, "resale_pages", [make_page(3, [sale("2022-07")])])
    assert count_column_values(run_ingest(), "page_id") == {3: 1}
    append_input_file(tmp_path, "resale_pages", [make_page(1, [sale("2022-08")])])
    assert count_column_values(run_ingest(), "page_id") == {3: 1}
    assert count_row_occurrences(
        spark.read.parquet(f"{tmp_path}/job/rejected"), "page_id", "http_status"
    ) == {(4, 503): 1}


def entry(month: int, minutes: int = 0, n_rows: int = 10) -> dict:
    """Build a manifest entry for a month of 2022, loaded ``minutes`` after the start of that month."""
    period = f"2022-{month:02d}"
    loaded_at = datetime(2022, month, 1) + timedelta(minutes=minutes)
    path = f"north/raw/{period}_{period}.json"
    return {
        "dataset": "north",
        "hi": period,
        "path": path,
        "n_rows": n_rows,
        "loaded_at": loaded_at,
    }


def landing(month: int) -> dict:
    """Build a ``lake_objects`` row for the month's batch, landed one minute before the month starts."""
    return {
        "path": entry(month)["path"],
        "modification_time": entry(month, -1)["loaded_at"],
        "size_bytes": 1,
    }


MONTHS = range(1, 13)

# Per job: historical input, one small micro-batch, and the expected value counts of an output column.
SMALL_MICRO_BATCHES = {
    SalesIngest: (
        {
            "resale_pages": [
                make_page(month * PAGES_PER_GROUP, [sale()], pull_id=month)
                for month in MONTHS
            ]
        },
        {
            "resale_pages": [
                make_page(7 * PAGES_PER_GROUP + 1, [sale(block="new")], pull_id=7)
            ]
        },
        ("block", {"1": 11, "new": 1}),
    ),
    DatasetMarks: (
        {"load_manifest": list(map(entry, MONTHS))},
        {"load_manifest": [entry(7, minutes=1, n_rows=15)]},
        ("n_rows_loaded", {125: 1}),
    ),
    LoadDelays: (
        {
            "lake_objects": list(map(landing, MONTHS)),
            "load_manifest": [entry(month, 9) for month in MONTHS],
        },
        {"load_manifest": [entry(7, 4)]},
        ("delay_seconds", {600: 11, 300: 1}),
    ),
    RecordPrices: (
        {
            "resale_raw": assign_sale_ids(
                sale(street_name=f"STREET {month}") for month in MONTHS
            )
        },
        {
            "resale_raw": assign_sale_ids(
                [sale(street_name="STREET 7", resale_price=5e5, record_id=99)]
            )
        },
        ("previous_high", {None: 12, 450_000: 1}),
    ),
}


def is_affected_file(file: Path) -> bool:
    """Return whether a file contains a pull, street, time range or dataset totals affected by the micro-batches."""
    rows = pq.ParquetFile(file).read().to_pylist()
    timestamps = [row.get("loaded_at") or row.get("landed_at") for row in rows]
    affected_keys = {7, 7 * PAGES_PER_GROUP, "STREET 7"}
    matches_key = any(
        row.get(name) in affected_keys
        for row in rows
        for name in ("pull_id", "page_id", "street_name")
    )
    return (
        matches_key
        or "marks" in file.parts
        or any(ts and ts.month in (6, 7) for ts in timestamps)
    )


@pytest.mark.parametrize("job_class", SMALL_MICRO_BATCHES)
def test_small_micro_batch_does_not_read_or_rewrite_unaffected_files(
    spark, tmp_path, job_class
):
    def ingest_tables(tables):
        for table, rows in tables.items():
            append_input_file(tmp_path, table, rows)
        job = job_class(spark, f"{tmp_path}/job")
        job.start(*job.open_inputs(str(tmp_path))).awaitTermination()
        return job

    history, micro_batch, (column, expected) = SMALL_MICRO_BATCHES[job_class]
    ingest_tables(history)
    data_files = list((tmp_path / "job").rglob("part-*.parquet"))
    unaffected_files = {
        file: file.read_bytes() for file in data_files if not is_affected_file(file)
    }
    assert len(unaffected_files) >= 0.7 * len(data_files)

    # Corrupt the unaffected files so that the job fails if it opens any of them.
    for file in unaffected_files:
        file.write_text("not Parquet at all")
    mtimes_before = get_file_mtimes(tmp_path / "job")
    job = ingest_tables(micro_batch)
    assert all(
        file.stat().st_mtime_ns == mtimes_before[file] for file in unaffected_files
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert count_column_values(job.read(), column) == expected


def test_incoming_rates_lookup_pushes_down_dataset_and_date_filters(
    spark, tmp_path, capsys
):
    job = RatesAppend(spark, f"{tmp_path}/job")
    history = to_split_json([rate(f"2022-{month:02d}-01") for month in MONTHS])
    append_input_file(
        tmp_path,
        "raw_batches",
        [make_document(f"{name}/raw/x.json", history, "rates") for name in "abc"],
    )
    job.catch_up(*job.open_inputs(str(tmp_path)))

    incoming_df = curate_rates(
        create_input_df(spark, "rates_raw", [rate("2022-01-01"), rate("2022-12-01")])
    )
    matched_df = job.table.read_near(
        incoming_df.selectExpr("*", "if(month(end_of_day) = 1, 'a', 'b') AS dataset"),
        ["dataset"],
    )
    assert count_column_values(matched_df, "dataset") == {"a": 1, "b": 1}
    matched_df.explain("formatted")
    (pushed_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert (
        "EqualNullSafe(dataset,a)" in pushed_filters
        and "LessThanOrEqual(end_of_day,2022-01-01)" in pushed_filters
    )


def test_restart_after_failed_batch_upsert_does_not_double_count_totals(
    spark, tmp_path
):
    append_input_file(tmp_path, "load_manifest", [entry(1), entry(2)])
    failing_job, restarted_job = (
        DatasetMarks(spark, f"{tmp_path}/job") for _ in range(2)
    )
    failing_job._batches.upsert = stop
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(*failing_job.open_inputs(str(tmp_path)))
    watermarks = restarted_job.catch_up(*restarted_job.open_inputs(str(tmp_path)))
    assert count_row_occurrences(watermarks, "mark", "n_batches", "n_rows_loaded") == {
        ("2022-02", 2, 20): 1
    }
