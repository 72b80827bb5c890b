"""Model training and forecasting jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flatlake.frames import ensure_min_partitions
from flatlake.models import (
    forecasts,
    imputation,
    indices,
    price_factors,
    segments,
    similarity,
    valuation,
)
from flatlake.operators.rate_records import build_rate_series
from flatlake.plans.inputs import sales
from flatlake.sources.tables import read_table, read_taxonomy

# Train/test cutoff: models train on data before this date, and the rest is held out for evaluation.
HELD_OUT_FROM = datetime(2022, 9, 1)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index to the price changes between consecutive sales of comparable flats."""
    return indices.repeat_sales_index(sales(spark, data_dir))


def block_location_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's time-invariant price premium, controlling for monthly market movements."""
    return indices.block_premiums(sales(spark, data_dir))


def town_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of floor area, storey, lease year and time on price in each town."""
    return price_factors.fit_town_prices(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def flat_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a valuation model on sales before 2022-09 and predict prices for the holdout set."""
    return valuation.value_later_sales(sales(spark, data_dir), HELD_OUT_FROM.date())


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to one of eight market segments by price level, size and age."""
    return segments.segment_sales(ensure_min_partitions(sales(spark, data_dir)))


def similar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each block's five nearest neighbours by flat size, age and price level, regardless of location."""
    return similarity.find_nearest_blocks(sales(spark, data_dir))


def flat_model_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing flat models, and predict the flat model of recent sales for validation."""
    return imputation.impute_flat_models(sales(spark, data_dir), HELD_OUT_FROM)


def town_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the median price per square metre by town and flat type for six months from 2022-09."""
    return forecasts.forecast_town_prices(sales(spark, data_dir), HELD_OUT_FROM.date())


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each dataset's three-month rate for its last ten published days using earlier data."""
    return forecasts.forecast_rates(
        build_rate_series(read_table(spark, data_dir, "rate_pages"))
    )
