"""Batch forecasts for many short time series. Each has one row per month or day, which bounds its size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import is_month_before, filter_valid_areas
from flatlake.frames import all_not_null
from flatlake.functions.numbers import MAX_LOG, clamp
from flatlake.functions.periods import month_gap
from flatlake.operators.quantiles import exact_median
from flatlake.storage import materialize

PRICE_SERIES_KEYS = ("town", "flat_type")

# Half-life of the exponential decay weights used to estimate a series' level.
HALF_LIFE_MONTHS = 6

# Log prices are clipped to within this distance of the series median; larger deviations are treated as data errors.
MAX_DEVIATION = 0.25

# Each monthly median is weighted by its number of sales, capped at this value.
FULL_WEIGHT_SALES = 30

# Number of published days used to estimate a rate's level.
LEVEL_DAYS = 3


def forecast_town_prices(
    sales: DataFrame,
    first_month: date,
    months: int = 6,
    min_history: int = 24,
    trend_months: int = 18,
) -> DataFrame:
    """Forecast the median price per square metre for each town and flat type from sales before ``first_month``.

    Individual series are too noisy to fit a trend, so all share a growth rate pooled over ``trend_months``. Each is
    extrapolated from its own level: the weighted mean of its latest ``trend_months`` detrended observations.
    """
    past_sales = filter_valid_areas(
        sales.filter(is_month_before(sales, first_month))
    ).filter(all_not_null(PRICE_SERIES_KEYS))
    history = materialize(
        exact_median(
            past_sales, [*PRICE_SERIES_KEYS, "month"], F.col("psm"), "median"
        ).select(
            *PRICE_SERIES_KEYS,
            month_gap(F.col("month"), F.lit(first_month)).alias("time"),
            clamp(F.log("median"), -MAX_LOG, MAX_LOG).alias("value"),
            F.least("n_sales", F.lit(FULL_WEIGHT_SALES)).alias("weight"),
        )
    )
    growth = _fit_pooled_slope(history.filter(F.col("time") >= -trend_months))
    levels = _compute_weighted_levels(
        history.withColumn("value", F.col("value") - growth * F.col("time")),
        min_history,
        trend_months,
    )
    return levels.withColumn(
        "time", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    ).select(
        *PRICE_SERIES_KEYS,
        F.add_months(F.lit(first_month), "time").alias("month"),
        F.col("n_history_months").cast("int"),
        F.exp(F.col("level") + growth * F.col("time")).alias("forecast_psm"),
    )


def _compute_weighted_levels(
    history: DataFrame, min_history: int, n_months: int
) -> DataFrame:
    """Return the exponentially weighted mean of the last ``n_months`` of each series with enough history."""
    series_window = Window.partitionBy(*PRICE_SERIES_KEYS)
    age = F.row_number().over(series_window.orderBy(F.desc("time"))) - 1
    weight = F.col("weight") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_MONTHS)
    return (
        history.withColumns(
            {"age": age, "n_history_months": F.count("*").over(series_window)}
        )
        .filter((F.col("n_history_months") >= min_history) & (F.col("age") < n_months))
        .withColumn("value", _clip_outliers())
        .groupBy(*PRICE_SERIES_KEYS, "n_history_months")
        .agg((F.sum(weight * F.col("value")) / F.sum(weight)).alias("level"))
    )


def _clip_outliers() -> Column:
    series_median = F.median("value").over(Window.partitionBy(*PRICE_SERIES_KEYS))
    return series_median + clamp(
        F.col("value") - series_median, -MAX_DEVIATION, MAX_DEVIATION
    )


def _fit_pooled_slope(recent_history: DataFrame) -> float:
    """Fit a shared monthly slope by weighted least squares, with a separate intercept for each series."""
    weight = F.col("weight")
    time = F.col("time")
    value = F.col("value")

    def comoment(other: Column) -> Column:
        return F.sum(weight * time * other) - F.sum(weight * time) * F.sum(
            weight * other
        ) / F.sum(weight)

    series = recent_history.withColumn("value", _clip_outliers()).groupBy(
        *PRICE_SERIES_KEYS
    )
    moments = series.agg(
        comoment(value).alias("rise"), comoment(time).alias("run")
    ).filter(F.col("run") > 0)
    return moments.agg(F.sum("rise") / F.sum("run")).first()[0] or 0.0


def forecast_rates(
    series: DataFrame, horizon: int = 10, min_days: int = 60, drift_days: int = 10
) -> DataFrame:
    """Forecast the three-month rate for each series' last ``horizon`` days from the preceding days.

    A compounded rate is a moving average, so its trend persists in the short term. The forecast extrapolates the
    median pairwise slope (Theil-Sen) of the last ``drift_days`` training days, which is robust to a few outliers.
    """
    newest_first = Window.partitionBy("dataset").orderBy(F.desc("end_of_day"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = F.unix_date("end_of_day")
    rate = F.col("comp_3m_sora")
    recency_rank = F.col("back")
    recent_points = F.col("recent")

    def compute_pairwise_slopes(later_point: Column, index: Column) -> Column:
        earlier_points = F.slice(recent_points, index + 2, drift_days)
        return F.transform(
            earlier_points,
            lambda point: (later_point.rate - point.rate)
            / (later_point.day - point.day),
        )

    def extrapolate_from(point: Column) -> Column:
        return point.rate + F.col("drift") * (day - point.day)

    training_point = F.when(
        recency_rank > horizon, F.struct(day.alias("day"), rate.alias("rate"))
    )
    forecast = _array_median(
        F.transform(F.slice(recent_points, 1, LEVEL_DAYS), extrapolate_from)
    )
    return (
        series.withColumns(
            {
                "back": F.row_number().over(newest_first),
                "n_days": F.count("*").over(full_window),
            }
        )
        .filter((F.col("n_days") >= min_days) & (recency_rank <= horizon + drift_days))
        .withColumn("recent", F.collect_list(training_point).over(full_window))
        .filter(recency_rank <= horizon)
        .withColumn(
            "drift",
            F.coalesce(
                _array_median(
                    F.flatten(F.transform(recent_points, compute_pairwise_slopes))
                ),
                F.lit(0.0),
            ),
        )
        .select(
            "dataset",
            "end_of_day",
            (horizon + 1 - recency_rank).alias("horizon"),
            forecast.alias("forecast_3m"),
        )
    )


def _array_median(values: Column) -> Column:
    """Return the median of an array, taking the upper middle value if its length is even."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))
