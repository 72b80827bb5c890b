"""Compare each sale with similar sales, using aggregates such as sums and medians to avoid pairwise self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_areas
from flatlake.frames import all_not_null, key_hash, compute_num_partitions
from flatlake.functions.periods import month_number
from flatlake.operators.ordering import with_preceding_max
from flatlake.operators.quantiles import exact_median
from flatlake.operators.skew import HotKeys, lookup_join
from flatlake.schemas import COMPARABLE_FLAT_KEYS, STREET_KEYS
from flatlake.storage import materialize

# Sales are compared within a market. Sales in the same cell (market, month, truncated area) share their comparables.
MARKET_KEYS = (*STREET_KEYS, "flat_type")
# The area is keyed as a string because Spark normalizes floating-point keys, which would add a shuffle.
CELL_KEYS = (*MARKET_KEYS, "number", "area_text")
AREA_BAND_WIDTH = 256

SALES_PER_TASK = 250_000


def compute_change_since_comparable_sale(sales: DataFrame) -> DataFrame:
    """Compute each sale's price change since the latest sale of a comparable flat in an earlier month."""
    month_index = month_number(F.col("month")).alias("number")
    valid_sales = (
        filter_valid_areas(sales)
        .filter(all_not_null(COMPARABLE_FLAT_KEYS))
        .select(*COMPARABLE_FLAT_KEYS, month_index, "record_id", "resale_price")
    )
    sale_struct = F.struct("number", "record_id", "resale_price")
    return (
        with_preceding_max(
            valid_sales,
            "previous",
            sale_struct,
            COMPARABLE_FLAT_KEYS,
            "number",
            spread_by="record_id",
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "record_id",
            F.col("previous.record_id").alias("previous_record_id"),
            (F.col("number") - F.col("previous.number")).alias("months_between"),
            (F.col("resale_price") / F.col("previous.resale_price")).alias(
                "price_ratio"
            ),
        )
        .withColumn("annual_ratio", F.pow("price_ratio", 12 / F.col("months_between")))
    )


def estimate_from_comparables(
    sales: DataFrame, months: int = 12, area_margin: int = 5
) -> DataFrame:
    """Estimate each sale's value from the mean price per square metre of all its comparables.

    Comparables are sales with the same street and flat type in the preceding ``months`` months whose area,
    truncated to whole square metres, differs by at most ``area_margin``.
    """
    area = F.col("floor_area_sqm")
    valid_sales = (
        filter_valid_areas(sales)
        .filter(all_not_null(MARKET_KEYS))
        .withColumns(
            {
                "number": month_number(F.col("month")),
                "area_text": (area - area % 1).cast("string"),
            }
        )
    )
    num_partitions = compute_num_partitions(
        sales.sparkSession, sales.count(), SALES_PER_TASK
    )
    cells = materialize(_cells(valid_sales, num_partitions))
    hot_keys = HotKeys(cells, CELL_KEYS, count="n_sales")
    sales_with_comparables = hot_keys.join(
        valid_sales,
        _aggregate_comparables(cells, months, area_margin, num_partitions),
        "record_id",
        "left",
        num_partitions,
    )
    return sales_with_comparables.select(
        "record_id",
        F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"),
        (F.col("mean_psm") * area).alias("estimate"),
    )


def _cells(valid_sales: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate sales to one row per cell, with ``area``, ``n_sales`` and ``sum_psm``.

    There can be nearly as many cells as sales, so map-side aggregation would hold a whole input split in memory.
    Partial aggregation runs after the shuffle instead, salted by input partition id to spread out hot keys.
    """
    return (
        valid_sales.select(*CELL_KEYS, "psm", F.spark_partition_id().alias("_split"))
        .repartition(num_partitions, *CELL_KEYS, "_split")
        .groupBy(*CELL_KEYS, "_split")
        .agg(F.count("*").alias("n_sales"), F.sum("psm").alias("sum_psm"))
        .repartition(num_partitions, *CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("n_sales").alias("n_sales"), F.sum("sum_psm").alias("sum_psm"))
        .withColumn("area", F.col("area_text").cast("double"))
    )


def _aggregate_comparables(
    cells: DataFrame, months: int, margin: int, num_partitions: int
) -> DataFrame:
    """Return the count and mean price per square metre of comparables for each cell that has any.

    Each cell is replicated to the similar floor areas in its market, then aggregated with a window over months.
    Areas are banded to bound the window partition size; a cell near a boundary is also copied to the adjacent band.
    """
    area = F.col("area")
    band_keys = [*MARKET_KEYS, "band"]
    overlapping_bands = F.sequence(
        F.floor((area - margin) / AREA_BAND_WIDTH),
        F.floor((area + margin) / AREA_BAND_WIDTH),
    )
    is_original = (area == F.col("for_area")) & (
        F.col("band") == F.floor(area / AREA_BAND_WIDTH)
    )
    area_window = (
        Window.partitionBy("_hash", *band_keys)
        .orderBy("area")
        .rangeBetween(-margin, margin)
    )
    lookback_window = (
        Window.partitionBy("_hash", "for_area", *band_keys)
        .orderBy("number")
        .rangeBetween(-months, -1)
    )
    return (
        cells.withColumn("band", F.explode(overlapping_bands))
        .select("*", key_hash(band_keys))
        .repartition(num_partitions, "_hash")
        .withColumn("for_area", F.collect_set("area").over(area_window))
        .withColumn("for_area", F.explode("for_area"))
        .withColumns(
            {
                "n_comparables": F.sum("n_sales").over(lookback_window),
                "sum_psm": F.sum("sum_psm").over(lookback_window),
            }
        )
        .filter(is_original & F.col("n_comparables").isNotNull())
        .select(
            *CELL_KEYS,
            "n_comparables",
            (F.col("sum_psm") / F.col("n_comparables")).alias("mean_psm"),
        )
    )


def find_psm_outliers(
    sales: DataFrame, threshold: float = 6.0, min_sales: int = 10
) -> DataFrame:
    """Find sales over ``threshold`` median absolute deviations from the median psm of their town, flat type and year."""
    group_keys = ["town", "flat_type", "sale_year"]
    valid_sales = filter_valid_areas(sales).select(*group_keys, "record_id", "psm")
    medians = exact_median(valid_sales, group_keys, F.col("psm"), "median_psm").filter(
        F.col("n_sales") >= min_sales
    )
    sales_with_median = lookup_join(
        valid_sales, medians.drop("n_sales"), group_keys, spread_by="record_id"
    )

    deviation = F.abs(F.col("psm") - F.col("median_psm"))
    median_deviations = exact_median(
        sales_with_median, group_keys, deviation, "mad"
    ).filter(F.col("mad") > 0)
    direction = F.when(F.col("psm") > F.col("median_psm"), "high").otherwise("low")
    return (
        lookup_join(
            sales_with_median, median_deviations, group_keys, spread_by="record_id"
        )
        .filter(deviation > threshold * F.col("mad"))
        .select("record_id", "psm", "median_psm", "mad", direction.alias("direction"))
    )
