"""End-to-end CLI tests, from the initial load to publishing a catalog table."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
import pytest

from flatlake.cli import main
from flatlake.plans.catalogue import get_all_plans
from tests.support.compare import (
    get_file_mtimes,
    count_row_occurrences,
    count_column_values,
)
from tests.support.rows import assign_sale_ids, rate, sale, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, expected_exit_code=0):
        assert main(list(map(str, args))) == expected_exit_code
        return capsys.readouterr().out

    return run_cli


def test_loads_maintains_and_publishes_lake(spark, tmp_path, run):
    lake_args = ("--lake", tmp_path / "lake")
    sales_path = tmp_path / "resale_raw.parquet"
    write_tables(
        tmp_path,
        {
            "resale_raw": assign_sale_ids([sale("2022-11")]),
            "rates_raw": [rate("2022-12-01")],
        },
    )
    stdout = run(
        "refresh",
        *lake_args,
        "--resale",
        sales_path,
        "--rates",
        tmp_path / "rates_raw.parquet",
    )
    assert [json.loads(line)["mark"] for line in stdout.splitlines()] == [
        "2022-11",
        "2022-12-01",
    ]
    run("publish", "resale", "published_sales", *lake_args)
    run("publish", "rates", "published_rates", *lake_args)
    assert (
        spark.table("published_sales").count()
        == spark.table("published_rates").count()
        == 1
    )

    write_tables(
        tmp_path,
        {
            "resale_raw": assign_sale_ids(
                map(sale, ["2022-11", "2022-11", "2022-12", "2023-01"])
            )
        },
    )
    assert (
        json.loads(
            run("load", "resale", sales_path, *lake_args, "--as-of", "2023-01-02")
        )["n_extracted"]
        == 1
    )
    assert "replaced" in run(
        "backfill", "resale", sales_path, *lake_args, "--as-of", "2023-01-02"
    )
    assert "resale/raw/2022-12_2022-12.json" in run("rebuild", "resale", *lake_args)
    run("compact", *lake_args, "--months", "2022-11")
    assert "true" in run("status", "resale", *lake_args)
    run("publish", "resale", "published_sales", *lake_args)
    assert spark.table("published_sales").count() == 3


def test_refresh_exits_nonzero_when_one_source_fails(tmp_path, run):
    write_tables(tmp_path, {"rates_raw": [rate("2022-12-01")]})
    source_args = (
        "--resale",
        tmp_path / "missing",
        "--rates",
        tmp_path / "rates_raw.parquet",
    )
    stdout = run(
        "refresh", "--lake", tmp_path / "lake", *source_args, expected_exit_code=1
    )
    assert [json.loads(line)["action"] for line in stdout.splitlines()] == [
        "failed",
        "full",
    ]


def test_rebuilds_rates_from_pandas_files_then_backfills(spark, tmp_path, run):
    (tmp_path / "overnight/raw").mkdir(parents=True)
    for days in (["2022-12-29", "2022-12-30"], ["2022-12-30", "2023-01-03"]):
        path = tmp_path / f"overnight/raw/{'_'.join(days)}.json"
        pd.DataFrame(map(rate, days)).to_json(path, orient="split", index=False)
    run("rebuild", "rates", "--lake", tmp_path, "--dataset", "overnight")
    assert spark.read.parquet(f"{tmp_path}/overnight/table").count() == 3

    write_tables(
        tmp_path, {"rates_raw": [rate("2022-12-29"), rate("2022-12-29", sora=2.0)]}
    )
    run(
        "backfill",
        "rates",
        tmp_path / "rates_raw.parquet",
        "--lake",
        tmp_path,
        "--dataset",
        "overnight",
    )
    assert spark.read.parquet(f"{tmp_path}/overnight/table").count() == 4


def test_load_after_rebuild_resumes_from_first_corrupt_batch(tmp_path, run):
    months = [
        f"{year}-{month:02d}" for year in range(2010, 2022) for month in range(1, 13)
    ]
    (raw_dir := tmp_path / "resale/raw").mkdir(parents=True)
    for batch_months in (months, ["2022-02"]):
        pd.DataFrame(map(sale, batch_months)).to_json(
            raw_dir / f"{batch_months[0]}_{batch_months[-1]}.json",
            orient="split",
            index=False,
        )
    # Simulate a truncated file.
    (raw_dir / "2022-01_2022-01.json").write_text('{"columns": [')
    stdout = run("rebuild", "resale", "--lake", tmp_path)
    assert all(f"{month}-01" in stdout for month in months)

    write_tables(
        tmp_path,
        {"resale_raw": assign_sale_ids(map(sale, [*months, "2022-01", "2022-02"]))},
    )
    report = json.loads(
        run("load", "resale", tmp_path / "resale_raw.parquet", "--lake", tmp_path)
    )
    assert (report["action"], report["lo"], report["n_extracted"]) == (
        "incremental",
        "2022-01",
        2,
    )


def test_prices_and_trend_commands_query_loaded_tables(spark, tmp_path, run):
    sales = [
        sale(resale_price=100.0),
        sale(resale_price=300.0),
        sale(town="YISHUN"),
        sale(flat_type="5 ROOM"),
    ]
    rates = [
        rate("2022-11-30"),
        rate("2022-12-01", sora=2.0),
        rate("2022-12-02", sora=3.0),
    ]
    write_tables(tmp_path, {"resale_raw": assign_sale_ids(sales), "rates_raw": rates})
    lake_args = ("--lake", tmp_path / "lake")
    run(
        "refresh",
        *lake_args,
        "--resale",
        tmp_path / "resale_raw.parquet",
        "--rates",
        tmp_path / "rates_raw.parquet",
    )

    run(
        "prices",
        *lake_args,
        "--by",
        "region",
        "--where",
        "flat_type = '4 ROOM'",
        "--output",
        tmp_path / "prices",
    )
    prices = count_row_occurrences(
        spark.read.parquet(f"{tmp_path}/prices"), "region", "n_sales", "mean_price"
    )
    assert prices == Counter([("East", 2, 200), ("North", 1, 450_000)])
    run("trend", *lake_args, "--first", "2022-12-01", "--output", tmp_path / "trend")
    assert count_row_occurrences(
        spark.read.parquet(f"{tmp_path}/trend"), "n_days", "mean_sora"
    ) == {(2, 2.5): 1}
    assert "2022-11-30" in run("trend", *lake_args, "--by", "day")


def test_stream_uses_town_taxonomy_from_data_dir(spark, tmp_path, run):
    rules = [{"town": "BEDOK", "maturity": "Mature", "region": "Seaside"}]
    write_tables(
        tmp_path, {"resale_raw": assign_sale_ids([sale()]), "town_taxonomy": rules}
    )
    run(
        "stream",
        "price_summary",
        "--data-dir",
        tmp_path,
        "--folder",
        tmp_path / "job",
        "--output",
        tmp_path / "out",
    )
    assert count_column_values(spark.read.parquet(f"{tmp_path}/out"), "region") == {
        "Seaside": 1
    }


def test_stream_resumes_from_checkpoint(awkward_dir, tmp_path, run):
    args = ("stream", "dataset_marks", "--data-dir", awkward_dir, "--folder", tmp_path)
    assert "raw_json-1" in run(*args)
    mtimes_before = get_file_mtimes(tmp_path / "marks")
    assert "raw_json-1" in run(*args)
    assert get_file_mtimes(tmp_path / "marks") == mtimes_before


def test_lists_and_runs_plans_by_name(spark, awkward_dir, tmp_path, run):
    assert set(get_all_plans()) <= set(run("list").split())
    assert "n_null" in run("run", "resale_column_profile", "--data-dir", awkward_dir)
    run(
        "run",
        "resale_column_profile",
        "--data-dir",
        awkward_dir,
        "--output",
        tmp_path / "profile",
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 11
