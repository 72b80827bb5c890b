"""Premiums in price per square metre (psm) by town maturity, storey and remaining lease."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_areas
from flatlake.frames import all_not_null, null_safe_join, key_hash
from flatlake.functions.flats import is_storey_range, lease_months_left
from flatlake.operators.curation import classify_maturity, classify_region
from flatlake.operators.quantiles import exact_median
from flatlake.schemas import BLOCK_KEYS
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def compute_premium_by_maturity(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compare the exact median psm of mature and non-mature towns, per quarter and flat type."""

    def pivot_metric(maturity: str, metric: str) -> Column:
        return F.max(F.when(F.col("maturity") == maturity, F.col(metric)))

    known_town_sales = classify_maturity(
        filter_valid_areas(sales).filter(taxonomy.knows(F.col("town"))), taxonomy
    )
    sales_with_quarter = known_town_sales.withColumn(
        "quarter", F.trunc("month", "quarter")
    )
    return (
        exact_median(
            sales_with_quarter,
            ["quarter", "flat_type", "maturity"],
            F.col("psm"),
            "median",
        )
        .groupBy("quarter", "flat_type")
        .agg(
            F.coalesce(pivot_metric("Mature", "n_sales"), F.lit(0)).alias("n_mature"),
            F.coalesce(pivot_metric("Non-Mature", "n_sales"), F.lit(0)).alias(
                "n_non_mature"
            ),
            pivot_metric("Mature", "median").alias("mature_psm"),
            pivot_metric("Non-Mature", "median").alias("non_mature_psm"),
        )
        .withColumn("premium_ratio", F.try_divide("mature_psm", "non_mature_psm"))
    )


def compute_premium_by_storey(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Compute the mean ratio of a sale's psm to its peer group's mean, per region and storey range.

    Peers share a block, flat type and year. Groups with only one storey range carry no information about height
    and are excluded. Within a group the ratios share a denominator, so sales are pre-aggregated by storey range,
    which avoids joining each sale back to its peers.
    """
    peer_keys = [*BLOCK_KEYS, "flat_type", "sale_year"]
    peer_window = Window.partitionBy("_hash", *peer_keys)
    peer_psm = F.sum("sum_psm").over(peer_window) / F.sum("n_sales").over(peer_window)
    storey_totals = (
        filter_valid_areas(sales)
        .filter(
            all_not_null([*BLOCK_KEYS, "flat_type"])
            & is_storey_range(F.col("storey_range"))
        )
        .groupBy(*peer_keys, "storey_range")
        .agg(F.count("*").alias("n_sales"), F.sum("psm").alias("sum_psm"))
        .select("*", key_hash(peer_keys))
        .withColumns(
            {
                "sum_ratio": F.try_divide("sum_psm", peer_psm),
                "n_ranges": F.count("*").over(peer_window),
            }
        )
        .filter(F.col("n_ranges") >= 2)
    )
    return (
        classify_region(storey_totals, taxonomy)
        .groupBy("region", "storey_range")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            (F.sum("sum_ratio") / F.sum("n_sales")).alias("mean_ratio"),
        )
    )


def compute_psm_by_lease(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, band_years: int = 5
) -> DataFrame:
    """Compute the exact median psm per maturity and remaining lease band. Unparseable leases form a null band."""
    group_keys = ["maturity", "band_years"]
    months_left = lease_months_left(F.col("remaining_lease"))
    lease_band = (F.floor(F.col("months_left") / (12 * band_years)) * band_years).cast(
        "int"
    )

    def with_lease_band(df: DataFrame) -> DataFrame:
        return df.withColumn("months_left", months_left).withColumn(
            "band_years", lease_band
        )

    valid_sales = classify_maturity(filter_valid_areas(sales), taxonomy)
    medians = exact_median(
        with_lease_band(valid_sales), group_keys, F.col("psm"), "median_psm"
    )
    lease_means = (
        with_lease_band(valid_sales.groupBy("maturity", "remaining_lease").count())
        .groupBy(*group_keys)
        .agg(
            (F.sum(F.col("months_left") * F.col("count")) / F.sum("count")).alias(
                "mean_months_left"
            )
        )
    )
    return null_safe_join(medians, lease_means, group_keys).select(
        *group_keys, "n_sales", "mean_months_left", "median_psm"
    )
