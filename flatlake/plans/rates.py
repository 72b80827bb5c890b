"""Analytics jobs for the overnight rate and the mortgages indexed to it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flatlake.analytics import loans, rates
from flatlake.operators.rate_records import build_rate_series, get_rates_in_range
from flatlake.plans.inputs import sales
from flatlake.sources.tables import read_table, read_taxonomy


def rates_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each dataset's raw records from 2022-07-01 to 2023-01-31, in a stable order by day."""
    return get_rates_in_range(
        read_table(spark, data_dir, "rate_pages"), "2022-07-01", "2023-01-31"
    )


def rate_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean overnight and compounded rates from 2017 through the last closed month."""
    return rates.compute_rate_trend(
        read_table(spark, data_dir, "rates_raw"),
        "day",
        date(2017, 1, 1),
        date(2023, 2, 28),
    )


def rate_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean overnight and compounded rates over the full history."""
    return rates.compute_rate_trend(read_table(spark, data_dir, "rates_raw"), "month")


def rates_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each dataset's rates across weekends and gaps to cover every calendar day."""
    return rates.forward_fill_rates(
        build_rate_series(read_table(spark, data_dir, "rate_pages"))
    )


def rates_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day mean, range and volatility of the overnight rate in each dataset."""
    return rates.compute_rolling_volatility(
        build_rate_series(read_table(spark, data_dir, "rate_pages"))
    )


def rates_compounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published three-month rate with the rate implied by the compounding index."""
    return rates.check_compounding(
        build_rate_series(read_table(spark, data_dir, "rate_pages"))
    )


def price_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each town's prices and sales volume with the three-month rate at lags of up to a year."""
    taxonomy = read_taxonomy(spark, data_dir)
    return loans.compute_rate_correlations(
        sales(spark, data_dir), read_table(spark, data_dir, "rates_raw"), taxonomy
    )


def mortgage_instalment_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's monthly mortgage payment using the latest three-month rate known before the sale month."""
    return loans.compute_first_instalments(
        sales(spark, data_dir), read_table(spark, data_dir, "rates_raw")
    )


def floating_loan_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize each sale's floating-rate loan through the last closed month and return its balance and interest."""
    return loans.compute_loan_balances(
        sales(spark, data_dir),
        read_table(spark, data_dir, "rates_raw"),
        date(2023, 2, 1),
    )
