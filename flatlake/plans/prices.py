"""Analytics jobs for flat resale prices."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.analytics import comparisons, premiums, prices, sketches, trends
from flatlake.analytics.rates import clean_rates
from flatlake.analytics.views import build_monthly_view
from flatlake.loads.incremental import RatesLoad, ResaleLoad
from flatlake.operators.curation import curate_resale, narrow_numerics
from flatlake.plans.inputs import read_curated_sales, sales
from flatlake.schemas import CLUSTER_COLUMNS
from flatlake.sinks.sales_table import SalesTable
from flatlake.sources.tables import read_table, read_taxonomy
from flatlake.storage import create_scratch_folder


def resale_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count and min, mean and max price by month, region and maturity."""
    return prices.price_summary(
        read_curated_sales(spark, data_dir), ["month", "region", "maturity"]
    )


def resale_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price metrics for every selectable combination of month, location, flat model and flat type."""
    taxonomy = read_taxonomy(spark, data_dir)
    return prices.price_cube(curate_resale(sales(spark, data_dir), taxonomy), taxonomy)


def resale_price_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a year of 4- and 5-room prices in the North and East, scanning only those months of the table."""
    taxonomy = read_taxonomy(spark, data_dir)
    table = SalesTable(spark, f"{create_scratch_folder(spark, 'lake')}/table")
    table.append(curate_resale(sales(spark, data_dir), taxonomy))
    predicate = (
        F.col("month").between(date(2022, 3, 1), date(2023, 2, 1))
        & F.col("town").isin(taxonomy.towns_in("North", "East"))
        & F.col("flat_type").isin("4 ROOM", "5 ROOM")
    )
    return prices.price_summary(table.read(), CLUSTER_COLUMNS, predicate)


def lake_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake and build three views of monthly prices and rates, each with its own filters and grouping."""
    lake = create_scratch_folder(spark, "lake")
    ResaleLoad(spark, lake).table.append(read_curated_sales(spark, data_dir))
    RatesLoad(spark, lake).table.append_new(
        narrow_numerics(clean_rates(read_table(spark, data_dir, "rates_raw")))
    )
    family_filter = (F.col("maturity") == "Mature") & F.col("flat_type").isin(
        "4 ROOM", "5 ROOM"
    )
    budget_filter = F.col("resale_price").between(100_000, 450_000) & F.col(
        "floor_area_sqm"
    ).between(60, 120)
    views = {
        "overview": build_monthly_view(spark, lake, "region"),
        "family": build_monthly_view(
            spark,
            lake,
            "flat_model",
            date(2021, 1, 1),
            date(2022, 12, 1),
            family_filter,
        ),
        "budget": build_monthly_view(
            spark, lake, "town", first=date(2022, 7, 1), where=budget_filter
        ),
    }
    return reduce(
        DataFrame.union,
        (
            view.select(F.lit(name).alias("view_name"), "*")
            for name, view in views.items()
        ),
    )


def town_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles by year, town and flat type."""
    return prices.price_quartiles(sales(spark, data_dir))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket sales into price bands of 50,000 by year and region, with a top band for 1,000,000 and above."""
    return prices.price_bands(sales(spark, data_dir), read_taxonomy(spark, data_dir))


def top_sales_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced sales per town and year."""
    return prices.dearest_sales(sales(spark, data_dir))


def block_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale and the price range for each block and flat type."""
    return prices.latest_block_prices(sales(spark, data_dir))


def town_psm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's monthly price per square metre with month-over-month and year-over-year changes."""
    return trends.compute_psm_trend(sales(spark, data_dir))


def street_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing twelve-month median price per square metre for each street."""
    return trends.compute_trailing_street_medians(sales(spark, data_dir))


def street_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each town's streets by growth in median price per square metre from 2017 to 2022."""
    return trends.rank_streets_by_growth(sales(spark, data_dir), 2017, 2022)


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index per region, with town and flat type weights fixed at the 2017 mix."""
    return trends.compute_mix_adjusted_index(
        sales(spark, data_dir), 2017, read_taxonomy(spark, data_dir)
    )


def maturity_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium per square metre in mature towns by quarter and flat type."""
    return premiums.compute_premium_by_maturity(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def storey_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storey range's premium per region, relative to flats of the same block, type and year."""
    return premiums.compute_premium_by_storey(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def lease_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square metre by maturity and five-year band of remaining lease."""
    return premiums.compute_psm_by_lease(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def like_flat_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's price change since the previous sale of a comparable flat in the same block."""
    return comparisons.compute_change_since_comparable_sale(sales(spark, data_dir))


def comparable_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's value from the previous year's comparable sales on the same street."""
    return comparisons.estimate_from_comparables(sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price per square metre is an outlier for their town, flat type and year."""
    return comparisons.find_psm_outliers(sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles by region, flat type and year."""
    return sketches.estimate_price_percentiles(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def approx_active_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct counts of blocks with a sale per region."""
    return sketches.estimate_active_blocks(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets that account for at least 0.5% of all sales, with approximate counts."""
    return sketches.find_busiest_streets(sales(spark, data_dir))


def resale_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted sample of up to 200 sales per region and flat type for scatter plots."""
    return sketches.stratified_sample(
        sales(spark, data_dir), read_taxonomy(spark, data_dir)
    )
