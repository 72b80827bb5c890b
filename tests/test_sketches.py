"""Test that approximate views match the exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from flatlake.analytics import sketches
from flatlake.schemas import BLOCK_KEYS
from flatlake.sources.tables import read_table
from tests.support.compare import count_row_occurrences, select


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def sales(spark, data_dir):
    return read_table(spark, data_dir, "resale_raw").repartition(5)


def split_by_keys(df: pd.DataFrame, keys: list[str]) -> dict[tuple, pd.DataFrame]:
    return dict(iter(df.fillna({"flat_type": "<null>"}).groupby(keys)))


def ks_statistic(sample: pd.Series, whole: pd.Series) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the two empirical CDFs."""
    cdfs = [
        np.searchsorted(np.sort(values), whole, side="right") / len(values)
        for values in (sample, whole)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_percentiles_are_within_rank_error_bound(sales, data_dir):
    keys = ["region", "flat_type", "sale_year"]
    exact = split_by_keys(select(data_dir, "FROM priced_sales"), keys)
    estimates = split_by_keys(
        sketches.estimate_price_percentiles(sales).toPandas(), keys
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        prices = exact[key].resale_price.to_numpy()
        assert row.n_sales.item() == len(prices)
        for name, probability in sketches.PERCENTILES.items():
            price = row[name].item()
            assert price in prices
            assert (prices < price).sum() <= (probability + 0.001) * len(prices) + 1
            assert (prices <= price).sum() >= (probability - 0.001) * len(prices) - 1


def test_distinct_block_counts_are_within_tolerance_and_ignore_duplicates(
    sales, data_dir
):
    block_no_sql = "dense_rank() OVER (ORDER BY town, street_name, block) AS block_no"
    exact = select(data_dir, f"SELECT *, {block_no_sql} FROM typed_sales").dropna(
        subset=["month", *BLOCK_KEYS]
    )
    estimates = sketches.estimate_active_blocks(sales)
    assert estimates.count() == len(exact.groupby(["region", "month"]))
    for row in estimates.collect():
        history = exact[
            (exact.region == row.region) & (exact.month.dt.date <= row.month)
        ]
        age_months = (
            (row.month.year - history.month.dt.year) * 12
            + row.month.month
            - history.month.dt.month
        )
        assert row.n_sales == (age_months == 0).sum()
        counts = [
            history.block_no[age_months < months].nunique()
            for months in (1, 12, np.inf)
        ]
        assert [row.blocks_month, row.blocks_12m, row.blocks_to_date] == pytest.approx(
            counts, rel=0.05, abs=2
        )
    assert count_row_occurrences(
        sketches.estimate_active_blocks(sales.union(sales)).drop("n_sales")
    ) == count_row_occurrences(estimates.drop("n_sales"))


def test_all_heavy_hitters_are_found_among_long_tail_streets(spark, sales):
    long_tail_df = spark.range(20_000).selectExpr(
        "'BEDOK' AS town", "concat('LANE ', id) AS street_name"
    )
    streets_df = sales.select("town", "street_name").union(long_tail_df)
    exact = count_row_occurrences(streets_df.dropna())
    total = exact.total()
    estimates = {
        (row.town, row.street_name): row
        for row in sketches.find_busiest_streets(streets_df).collect()
    }
    assert (
        estimates
        and {street for street, count in exact.items() if count >= 0.005 * total}
        <= estimates.keys()
    )
    for street, row in estimates.items():
        assert exact[street] >= 0.004 * total
        assert (row.estimated_sales, row.total_sales) == (
            pytest.approx(exact[street], abs=0.0005 * total),
            total,
        )


def test_stratified_sample_is_representative_and_independent_of_row_order(
    sales, data_dir
):
    keys = ["region", "flat_type"]
    sample = sketches.stratified_sample(sales)
    strata = split_by_keys(select(data_dir, "FROM priced_sales"), keys)
    sampled_strata = split_by_keys(sample.toPandas(), keys)
    assert sampled_strata.keys() == strata.keys()
    for key, stratum in strata.items():
        df = (
            sampled_strata[key]
            .merge(stratum, on=["record_id", "resale_price"])
            .sort_values("record_id")
        )
        assert df.record_id.is_unique and df.draw_no.tolist() == list(
            range(1, min(len(stratum), 200) + 1)
        )
        assert df.weight.sum() == pytest.approx(len(stratum))
        assert (
            max(
                ks_statistic(df[name], stratum[name])
                for name in ("resale_price", "month")
            )
            <= 0.2
        )
    assert count_row_occurrences(
        sketches.stratified_sample(sales.orderBy("block"))
    ) == count_row_occurrences(sample)
