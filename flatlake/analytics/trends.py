"""Trends in price per square metre (psm). Windows run over aggregated periods, never over individual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_areas
from flatlake.frames import all_not_null
from flatlake.functions.periods import month_from_number, month_number
from flatlake.operators.curation import classify_region
from flatlake.operators.ordering import with_position
from flatlake.operators.quantiles import exact_median, rolling_median
from flatlake.schemas import STREET_KEYS
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def compute_monthly_town_psm(sales: DataFrame) -> DataFrame:
    """Compute the sales count and mean price per square metre for each town and month."""
    valid_sales = filter_valid_areas(sales).filter(F.col("town").isNotNull())
    return valid_sales.groupBy("town", "month").agg(
        F.count("*").alias("n_sales"), F.avg("psm").alias("mean_psm")
    )


def compute_psm_trend(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year mean psm ratios per town; null if the exact base month is missing."""
    town_window = Window.partitionBy("town").orderBy("number")

    def compute_lag_ratio(lag_months: int) -> Column:
        return F.try_divide(
            "mean_psm",
            F.max("mean_psm").over(town_window.rangeBetween(-lag_months, -lag_months)),
        )

    monthly_psm = compute_monthly_town_psm(sales).withColumn(
        "number", month_number(F.col("month"))
    )
    return monthly_psm.withColumns(
        {"mom_ratio": compute_lag_ratio(1), "yoy_ratio": compute_lag_ratio(12)}
    ).drop("number")


def compute_trailing_street_medians(sales: DataFrame, months: int = 12) -> DataFrame:
    """Compute the exact rolling median psm over ``months`` calendar months for each street and month with a sale."""
    valid_sales = filter_valid_areas(sales).filter(all_not_null(STREET_KEYS))
    return rolling_median(
        valid_sales, STREET_KEYS, month_number(F.col("month")), F.col("psm"), months
    ).select(
        *STREET_KEYS,
        month_from_number(F.col("step")).alias("month"),
        F.col("n_step").alias("n_sales"),
        F.col("n_span").alias(f"n_sales_{months}m"),
        F.col("median").alias(f"median_psm_{months}m"),
    )


def rank_streets_by_growth(
    sales: DataFrame, first_year: int, last_year: int, min_sales: int = 5
) -> DataFrame:
    """Rank each town's streets by median psm growth between two years, requiring at least ``min_sales`` in each."""
    year_by_column = {f"median_psm_{year}": year for year in (first_year, last_year)}
    first_year_col, last_year_col = year_by_column
    valid_sales = filter_valid_areas(sales).filter(
        all_not_null(STREET_KEYS) & F.col("sale_year").isin(first_year, last_year)
    )
    street_growth = (
        exact_median(valid_sales, [*STREET_KEYS, "sale_year"], F.col("psm"), "median")
        .filter(F.col("n_sales") >= min_sales)
        .groupBy(*STREET_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("sale_year") == year, F.col("median"))).alias(name)
                for name, year in year_by_column.items()
            )
        )
        .filter(all_not_null(year_by_column))
        .withColumn("growth_ratio", F.try_divide(last_year_col, first_year_col))
        # Round so that ratios differing only by floating-point error tie. Ties are broken by street name.
        .withColumn("score", F.round("growth_ratio", 9))
    )
    ranked_streets = with_position(
        street_growth, "town_rank", ["town"], [F.desc("score"), "street_name"]
    )
    return ranked_streets.withColumn("town_rank", F.col("town_rank").cast("int")).drop(
        "score"
    )


def compute_mix_adjusted_index(
    sales: DataFrame, base_year: int, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute a quarterly price index per region, weighting each town and flat type by its ``base_year`` sales count.

    Fixed weights keep a shift in the sales mix towards larger or more central flats from inflating the index.
    """
    stratum_window = Window.partitionBy("town", "flat_type")

    def sum_in_base_year(metric: str) -> Column:
        return F.sum(F.when(F.year("quarter") == base_year, F.col(metric))).over(
            stratum_window
        )

    quarterly_totals = (
        filter_valid_areas(sales)
        .filter(taxonomy.knows(F.col("town")) & F.col("flat_type").isNotNull())
        .groupBy("town", "flat_type", F.trunc("month", "quarter").alias("quarter"))
        .agg(F.count("*").alias("n_sales"), F.sum("psm").alias("sum_psm"))
        .withColumns(
            {
                "weight": sum_in_base_year("n_sales"),
                "base_value": sum_in_base_year("sum_psm"),
            }
        )
        .filter(F.col("weight").isNotNull())
    )
    weighted_psm_sum = F.sum(F.col("weight") * F.col("sum_psm") / F.col("n_sales"))
    return (
        classify_region(quarterly_totals, taxonomy)
        .groupBy("region", "quarter")
        .agg(
            F.count("*").alias("n_strata"),
            F.try_divide(100 * weighted_psm_sum, F.sum("base_value")).alias(
                "price_index"
            ),
        )
    )
