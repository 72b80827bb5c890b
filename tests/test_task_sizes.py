"""Tests that the amount of data held per task stays bounded as the table grows."""

from __future__ import annotations

import time
from collections import Counter
from unittest.mock import Mock

from flatlake.analytics import comparisons
from flatlake.models import segments
from flatlake.quality.validation import quarantine_sales
from tests.support.compare import count_row_occurrences, count_column_values
from tests.support.rows import sale, create_sales_df


def get_partition_sizes(df):
    return df.rdd.glom().map(len).collect()


def test_segments_are_fitted_on_all_sales_with_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(segments, "POINTS_PER_TASK", 25)
    monkeypatch.setattr(
        segments, "_fit_centres", fit_spy := Mock(wraps=segments._fit_centres)
    )
    sales_df = create_sales_df(
        spark, [sale(floor_area_sqm=area) for area in (40.0, 140.0) * 100]
    ).coalesce(1)
    assert count_column_values(
        segments.segment_sales(sales_df, n_segments=2), "segment"
    ) == Counter({0: 100, 1: 100})
    sizes = get_partition_sizes(fit_spy.call_args.args[0])
    assert sum(sizes) == 200 and max(sizes) <= 50


def test_quarantine_sales_writes_without_buffering_whole_partition(spark, tmp_path):
    def repeat_then_wait_for_files(batches):
        for batch in batches:
            yield from [batch.take([0, 1] * 1000)] * 5
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("part-*"))) < 2:
            assert time.monotonic() < deadline, "The task holds its rows back."
            time.sleep(0.1)

    sales_df = create_sales_df(spark, [sale(), sale("junk")]).coalesce(1)
    quarantined_df = quarantine_sales(
        sales_df.mapInArrow(repeat_then_wait_for_files, sales_df.schema),
        f"{tmp_path}/sales",
    )
    assert quarantined_df.count() == 5_000
    assert spark.read.parquet(f"{tmp_path}/sales/verdict=accepted").count() == 5_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_comparables_are_aggregated_and_joined_with_bounded_partition_size(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(comparisons, "SALES_PER_TASK", 20)
    monkeypatch.setattr(
        comparisons,
        "materialize",
        materialize_spy := Mock(wraps=comparisons.materialize),
    )
    sales = [
        sale(month, street_name=f"ST {number}")
        for number in range(100)
        for month in ("2022-05", "2022-06")
    ]
    estimates_df = comparisons.estimate_from_comparables(
        create_sales_df(session, sales).coalesce(1)
    )
    assert count_row_occurrences(estimates_df, "n_comparables", "estimate") == {
        (0, None): 100,
        (1, 450_000.0): 100,
    }
    assert max(get_partition_sizes(materialize_spy.call_args.args[0])) <= 40
    assert max(get_partition_sizes(estimates_df)) <= 40
