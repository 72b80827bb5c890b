"""Test exact fits against brute-force least squares, and predictions against held-out rows."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flatlake.models import segments
from flatlake.models.forecasts import forecast_rates, forecast_town_prices
from flatlake.models.imputation import impute_flat_models
from flatlake.models.indices import block_premiums, repeat_sales_index
from flatlake.models.price_factors import fit_town_prices
from flatlake.models.regression import fit_linear
from flatlake.models.segments import segment_sales
from flatlake.models.similarity import find_nearest_blocks
from flatlake.models.valuation import ValuationModel, value_later_sales
from flatlake.operators.rate_records import build_rate_series
from flatlake.schemas import BLOCK_KEYS, COMPARABLE_FLAT_KEYS
from flatlake.sources.tables import read_table
from tests.support.compare import assert_same_result, count_row_occurrences, select
from tests.support.rows import sale, create_sales_df

CUTOFF = datetime(2022, 9, 1)
LEASED_SALES = "FROM sized_sales WHERE lease_commence_date BETWEEN 1900 AND sale_year"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def sales(spark, data_dir):
    return read_table(spark, data_dir, "resale_raw")


@pytest.fixture
def sample_sales(spark, sample_dir):
    return read_table(spark, sample_dir, "resale_raw")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted / actual - 1).abs().median()


def test_group_fixed_effects_do_not_bias_slopes(spark):
    df = spark.range(600).selectExpr(
        "id % 7 + 9 * (id % 3) AS x", "id % 11 AS y", "nullif(id % 3, 2) AS kind"
    )
    group_effect = F.expr("CASE kind WHEN 0 THEN 5 WHEN 1 THEN -1 ELSE -4 END")
    target = F.expr("3 + 2 * x - y") + group_effect
    prediction = fit_linear(df, target, [F.col("x"), F.col("y")], ["kind"])
    assert df.agg(F.max(F.abs(prediction + group_effect - target))).first()[0] < 1e-3


def test_valuation_fits_separate_effect_per_town(spark):
    def get_price(town_id):
        return 900_000.0 if town_id == 99 else 450_000.0

    train_rows = [
        sale(town=f"TOWN {n}", resale_price=get_price(n))
        for n in range(120)
        for _ in range(200 - n)
    ]
    model = ValuationModel.fit(create_sales_df(spark, train_rows), CUTOFF.date())
    test_df = create_sales_df(
        spark,
        [sale("2022-10", town=f"TOWN {n}", block="never sold") for n in (99, 100)],
    )
    predictions = [
        row.predicted_price
        for row in model.predict(test_df).orderBy("record_id").collect()
    ]
    assert predictions == pytest.approx([get_price(99), get_price(100)], rel=0.05)


def test_indices_scale_to_three_thousand_months(spark):
    months = [f"{1800 + i // 12}-{i % 12 + 1:02d}" for i in range(3000)]
    rows = [
        sale(month, block=block, resale_price=factor * 1.001**i)
        for i, month in enumerate(months)
        for block, factor in (("cheap", 1.0), ("dear", 4.0))
    ]
    index = to_pandas(repeat_sales_index(create_sales_df(spark, rows))).sort_values(
        "month"
    )
    assert index.price_index.to_numpy() == pytest.approx(100 * 1.001 ** np.arange(3000))
    premium = 2 ** (3000 / 3005)
    premiums = dict(
        block_premiums(create_sales_df(spark, rows))
        .select("block", "premium_ratio")
        .collect()
    )
    assert premiums == pytest.approx({"cheap": 1 / premium, "dear": premium})


@pytest.mark.parametrize("fit", [repeat_sales_index, block_premiums])
def test_distributed_fit_matches_driver_fit(request, spark, fit):
    rows = [
        sale(f"2022-0{1 + n % 5}", block=str(n % 7), resale_price=1e5 + n * n)
        for n in range(25)
    ]
    expected = fit(create_sales_df(spark, rows)).toArrow()
    request.getfixturevalue("large_data_paths")
    assert_same_result(fit(create_sales_df(spark, rows)).toArrow(), expected)


def test_repeat_sales_index_matches_least_squares(sales, data_dir):
    flat_keys = ", ".join(COMPARABLE_FLAT_KEYS)
    log_prices = select(
        data_dir,
        f"SELECT {flat_keys}, month, avg(ln(resale_price)) AS level FROM sized_sales GROUP BY ALL",
    )
    log_prices = log_prices.dropna().sort_values("month")
    pairs = log_prices.join(
        log_prices.groupby(list(COMPARABLE_FLAT_KEYS)).shift(), rsuffix="_before"
    ).dropna()
    months = np.union1d(pairs.month, pairs.month_before)
    design = (pairs.month.to_numpy()[:, None] == months) * 1.0 - (
        pairs.month_before.to_numpy()[:, None] == months
    )
    effects = np.linalg.lstsq(design[:, 1:], pairs.level - pairs.level_before)[0]

    index = to_pandas(repeat_sales_index(sales)).sort_values("month")
    assert np.array_equal(index.month, months)
    assert np.array_equal(index.n_pairs, np.abs(design).sum(axis=0))
    assert index.price_index.to_numpy() == pytest.approx(
        100 * np.exp([0, *effects]), rel=1e-9
    )


def test_repeat_sales_index_excludes_months_disconnected_from_base(spark):
    connected = [
        sale("2020-01", resale_price=100.0),
        sale("2020-03", resale_price=150.0),
    ]
    disconnected = [
        sale("2020-02", block="2"),
        sale("2020-04", block="2"),
        sale("2019-01", block="3"),
    ]
    index = (
        repeat_sales_index(create_sales_df(spark, connected + disconnected))
        .orderBy("month")
        .collect()
    )
    assert list(map(tuple, index)) == [
        (date(2020, 1, 1), 1, 100),
        (date(2020, 3, 1), 1, pytest.approx(150)),
    ]


def test_block_premiums_minimize_ridge_loss(sales, data_dir):
    valid_df = select(data_dir, "FROM sized_sales").dropna(subset=BLOCK_KEYS)
    joined_df = valid_df.merge(
        to_pandas(block_premiums(sales)), on=list(BLOCK_KEYS), how="outer"
    )
    effect = np.log(joined_df.premium_ratio)
    adjusted_log_psm = np.log(joined_df.psm) - effect
    residual = adjusted_log_psm - adjusted_log_psm.groupby(joined_df.month).transform(
        "mean"
    )
    block_residuals = residual.groupby([joined_df[name] for name in BLOCK_KEYS])
    assert (
        len(joined_df) == len(valid_df)
        and (block_residuals.transform("size") == joined_df.n_sales).all()
    )
    # The loss is convex, so a zero gradient implies a global minimum.
    assert (block_residuals.transform("sum") - 5 * effect).abs().max(
        skipna=False
    ) < 1e-8


def test_town_fits_match_ordinary_least_squares(sales, data_dir):
    valid_df = select(
        data_dir,
        rf"{LEASED_SALES} AND is_known AND regexp_full_match(storey_range, '\d\d TO \d\d')",
    )
    expected = {}
    for town, df in valid_df.groupby("town"):
        storey = (
            df.storey_range.str[:2].astype(int) + df.storey_range.str[-2:].astype(int)
        ) / 2
        years = df.month.dt.year - 2017 + (df.month.dt.month - 1) / 12
        features = [
            np.ones(len(df)),
            np.log(df.floor_area_sqm),
            storey,
            df.lease_commence_date - 1990,
            years,
        ]
        log_price = np.log(df.resale_price)
        if len(df) >= 30:
            coefficients, (rss,), *_ = np.linalg.lstsq(
                np.column_stack(features), log_price
            )
            r_squared = 1 - rss / (len(df) * log_price.var(ddof=0))
            expected[town] = pytest.approx(
                (len(df), *coefficients, r_squared), rel=1e-7, abs=1e-10
            )
    assert {row[0]: row[1:] for row in fit_town_prices(sales).collect()} == expected


def test_town_fit_is_null_for_collinear_features(spark):
    rows = [
        sale(
            f"{2000 + n % 9}-01",
            lease_commence_date=1980 + n % 9,
            floor_area_sqm=50.0 + n,
            resale_price=1e5 + n,
        )
        | {"storey_range": f"0{n % 4} TO 09"}
        for n in range(30)
    ]
    assert count_row_occurrences(fit_town_prices(create_sales_df(spark, rows))) == {
        ("BEDOK", 30, *[None] * 6): 1
    }


def test_nearest_blocks_match_brute_force_search(sales, data_dir):
    sales_by_block = select(data_dir, LEASED_SALES).groupby(list(BLOCK_KEYS))
    points = (
        sales_by_block[["floor_area_sqm", "lease_commence_date", "psm"]].mean()
        / [10, 5, 250]
    ).to_numpy()
    expected = np.sort(np.linalg.norm(points[:, None] - points[None], axis=2))[:, 1:6]
    actual = to_pandas(find_nearest_blocks(sales)).pivot(
        index="block_id", columns="neighbour_rank", values="distance"
    )
    assert len(actual) == len(points)
    assert actual.loc[sales_by_block.record_id.min()].to_numpy() == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("share", [segments.SETTLED_SHARE, 0.998])
def test_segments_converge_to_compact_clusters(monkeypatch, sales, data_dir, share):
    monkeypatch.setattr(segments, "SETTLED_SHARE", share)
    valid_df = select(data_dir, LEASED_SALES)
    joined_df = valid_df.merge(
        to_pandas(segment_sales(sales)), on="record_id", how="outer"
    )
    points = np.log(joined_df[["psm", "floor_area_sqm"]]).assign(
        lease=joined_df.lease_commence_date
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(joined_df.segment).mean()
    squared_distances = np.square(
        points.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert len(joined_df) == len(valid_df) and centroids.index.tolist() == list(
        range(8)
    )
    assert (
        (squared_distances.argmin(axis=1) == joined_df.segment).mean() >= share >= 0.95
    )
    assert (
        squared_distances[joined_df.index, joined_df.segment].sum()
        <= 0.45 * points.size
    )


@pytest.mark.parametrize("n_points", [1, 3, 8])
def test_distinct_points_get_separate_segments_up_to_cluster_limit(spark, n_points):
    rows = [sale()] * 200 + [
        sale(resale_price=450_000.0 + offset) for offset in range(n_points)
    ]
    assert (
        len(
            count_row_occurrences(
                segment_sales(create_sales_df(spark, rows)), "segment"
            )
        )
        == n_points
    )


def test_valuations_beat_flat_type_median_baseline(sample_sales, sample_dir):
    valid_df = select(sample_dir, "FROM priced_sales")
    train_df = valid_df[valid_df.month < CUTOFF]
    test_df = valid_df.merge(
        to_pandas(value_later_sales(sample_sales, CUTOFF.date())), on="record_id"
    )
    baseline = test_df.flat_type.map(
        train_df.groupby("flat_type").resale_price.median()
    ).fillna(train_df.resale_price.median())
    assert median_relative_error(
        test_df.predicted_price, test_df.resale_price
    ) <= 0.6 * median_relative_error(baseline, test_df.resale_price)


def test_all_held_out_sales_are_valued_despite_missing_features(sales, data_dir):
    predictions = to_pandas(value_later_sales(sales, CUTOFF.date()))
    assert sorted(predictions.record_id) == sorted(
        select(data_dir, f"FROM typed_sales WHERE month >= '{CUTOFF}'").record_id
    )
    assert predictions.predicted_price.between(0, np.inf, inclusive="neither").all()


def test_price_forecasts_beat_trailing_mean_baseline(sample_sales, sample_dir):
    keys = ["town", "flat_type"]
    medians = (
        select(sample_dir, "FROM sized_sales")
        .groupby([*keys, "month"], as_index=False)
        .psm.median()
    )
    history = (
        medians[medians.month < CUTOFF]
        .groupby(keys)
        .psm.agg(n="size", baseline=lambda psm: psm[-12:].mean())
    )
    forecasts = to_pandas(forecast_town_prices(sample_sales, CUTOFF.date())).join(
        history, on=keys
    )
    assert (
        len(forecasts) == 6 * (history.n >= 24).sum()
        and (forecasts.n_history_months == forecasts.n).all()
    )
    test_df = forecasts.merge(medians, on=[*keys, "month"])
    assert median_relative_error(
        test_df.forecast_psm, test_df.psm
    ) <= 0.9 * median_relative_error(test_df.baseline, test_df.psm)


@pytest.mark.parametrize("predict", [value_later_sales, forecast_town_prices])
def test_held_out_prices_do_not_leak_into_predictions(sample_sales, predict):
    masked_df = sample_sales.withColumn(
        "resale_price", F.expr("if(month >= '2022-09', NULL, resale_price)")
    )
    assert_same_result(
        predict(masked_df, CUTOFF.date()).toArrow(),
        predict(sample_sales, CUTOFF.date()).toArrow(),
    )


def test_flat_model_imputation_beats_mode_baseline_without_leakage(
    sample_sales, sample_dir
):
    df = select(sample_dir, "SELECT *, upper(flat_model) AS label FROM resale_raw")
    train_df = df[df.label.notna() & (df.published_at < CUTOFF)]
    masked_label = F.expr(
        f"if(published_at >= '{CUTOFF}' AND flat_model IS NOT NULL, 'hidden', flat_model)"
    )
    predictions = impute_flat_models(
        sample_sales.withColumn("flat_model", masked_label), CUTOFF
    )
    joined_df = df.merge(to_pandas(predictions), on="record_id")
    test_df = joined_df[~joined_df.is_missing]
    assert len(joined_df) == len(df) - len(train_df) and set(
        joined_df.predicted_model
    ) <= set(train_df.label)
    baseline = (test_df.label == train_df.label.mode()[0]).mean()
    assert (test_df.label == test_df.predicted_model).mean() >= baseline + 0.2


def test_rate_forecasts_beat_last_value_baseline_without_leakage(spark, sample_dir):
    recency_rank = F.row_number().over(
        Window.partitionBy("dataset").orderBy(F.desc("end_of_day"))
    )
    masked_rate = F.when(recency_rank > 10, F.col("comp_3m_sora")).otherwise(0.0)
    series = build_rate_series(read_table(spark, sample_dir, "rate_pages")).withColumn(
        "comp_3m_sora", masked_rate
    )
    actual = select(
        sample_dir,
        "SELECT dataset, day AS end_of_day, comp_3m_sora AS rate FROM rate_series",
    )
    rates_by_dataset = actual.sort_values("end_of_day").groupby("dataset")
    test_df = to_pandas(forecast_rates(series)).merge(
        actual, on=["dataset", "end_of_day"]
    )
    last_known = test_df.dataset.map(
        rates_by_dataset.nth(-11).set_index("dataset").rate
    )
    horizons = test_df.sort_values(["dataset", "end_of_day"]).horizon.tolist()
    assert horizons == list(range(1, 11)) * (rates_by_dataset.size() >= 60).sum()
    assert (test_df.forecast_3m - test_df.rate).abs().mean() < (
        last_known - test_df.rate
    ).abs().mean()
