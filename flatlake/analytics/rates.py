"""Time series analytics for the overnight rate. Each series has one row per day, which bounds window partition size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatlake.operators.rate_records import filter_valid_rates
from flatlake.schemas import RATE_COLUMNS

TREND_MEASURES = {
    "mean_sora": "sora",
    "mean_comp_1m": "comp_1m_sora",
    "mean_comp_3m": "comp_3m_sora",
    "mean_comp_6m": "comp_6m_sora",
}


def clean_rates(rates: DataFrame) -> DataFrame:
    """Return distinct records with a valid date and five finite values. Conflicting records for a day are all kept."""
    return filter_valid_rates(rates.select(*RATE_COLUMNS)).distinct()


def compute_rate_trend(
    rates: DataFrame, grain: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Average the stored 32-bit rates over records, by "day" or "month", from ``first`` to ``last`` inclusive."""
    # Valid dates sort lexicographically, so string bounds allow predicate pushdown on both raw records and the table.
    if first is not None:
        rates = rates.filter(F.col("end_of_day") >= first.isoformat())
    if last is not None:
        rates = rates.filter(F.col("end_of_day") <= last.isoformat())
    valid_rates = clean_rates(rates)
    mean_exprs = [
        F.avg(F.col(rate_col).cast("float")).alias(name)
        for name, rate_col in TREND_MEASURES.items()
    ]
    n_records = F.count("*").alias("n_records")
    if grain == "day":
        return valid_rates.groupBy("end_of_day").agg(n_records, *mean_exprs)
    if grain == "month":
        grouped_by_month = valid_rates.groupBy(
            F.trunc("end_of_day", "month").alias("month")
        )
        return grouped_by_month.agg(
            F.count_distinct("end_of_day").alias("n_days"), n_records, *mean_exprs
        )
    raise ValueError(f"A trend is by day or by month, not by {grain}.")


def _with_day_number(series: DataFrame) -> DataFrame:
    return series.withColumn("day_number", F.unix_date("end_of_day"))


def _daily_window() -> WindowSpec:
    return Window.partitionBy("dataset").orderBy("day_number")


def forward_fill_rates(series: DataFrame) -> DataFrame:
    """Return one row per calendar day in each series, forward-filling rates across gaps of any length."""
    max_age_days = F.coalesce(
        F.datediff(F.lead("end_of_day").over(_daily_window()), "end_of_day") - 1,
        F.lit(0),
    )
    return (
        _with_day_number(series)
        .withColumn("last_age", max_age_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "last_age")))
        .select(
            "dataset",
            F.date_add("end_of_day", "age_days").alias("calendar_day"),
            F.col("end_of_day").alias("rate_day"),
            "age_days",
            "sora",
            "comp_3m_sora",
        )
    )


def compute_rolling_volatility(series: DataFrame, days: int = 30) -> DataFrame:
    """Compute the overnight rate's rolling mean, min, max and sample standard deviation over ``days`` calendar days."""
    trailing_window = _daily_window().rangeBetween(1 - days, 0)
    agg_funcs = {
        "mean_sora": F.avg,
        "min_sora": F.min,
        "max_sora": F.max,
        "stddev_sora": F.stddev_samp,
    }
    return _with_day_number(series).select(
        "dataset",
        "end_of_day",
        F.count("*").over(trailing_window).cast("int").alias("n_days"),
        *(
            agg_func("sora").over(trailing_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ),
    )


def check_compounding(series: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare the published three-month rate with the rate implied by the index to flag publication errors.

    The compounding period starts on the latest day in the series that is 91 to 98 days earlier.
    """
    period_start = F.last(F.struct("end_of_day", "sora_index")).over(
        _daily_window().rangeBetween(-98, -91)
    )
    index_growth = F.col("sora_index") / F.col("start.sora_index") - 1
    return (
        _with_day_number(series)
        .withColumn("start", period_start)
        .filter(F.col("start.sora_index") > 0)
        .select(
            "dataset",
            "end_of_day",
            F.col("start.end_of_day").alias("start_day"),
            (index_growth * 36500 / F.datediff("end_of_day", "start.end_of_day")).alias(
                "implied_3m"
            ),
            F.col("comp_3m_sora").alias("published_3m"),
        )
        .withColumn(
            "suspect", F.abs(F.col("implied_3m") - F.col("published_3m")) > tolerance
        )
    )
