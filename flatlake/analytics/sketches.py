"""Approximate analytics for very large sales histories. Tasks shuffle fixed-size sketches or samples, not all rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_months, filter_valid_prices
from flatlake.frames import all_not_null, null_safe_join
from flatlake.functions.periods import month_number
from flatlake.operators.curation import classify_region
from flatlake.operators.ordering import top_n_per_group
from flatlake.schemas import BLOCK_KEYS, STREET_KEYS
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# Frequent-items sketches are first merged in this many groups, so no single task has to merge every task's sketch.
MERGE_GROUPS = 256


def estimate_price_percentiles(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, rank_error: float = 0.001
) -> DataFrame:
    """Estimate four price percentiles per region, flat type and year, with ranks accurate to within ``rank_error``."""
    percentiles = F.percentile_approx(
        "resale_price", list(PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        classify_region(filter_valid_prices(sales), taxonomy)
        .groupBy("region", "flat_type", "sale_year")
        .agg(
            F.count("*").alias("n_sales"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_active_blocks(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative counts of distinct blocks with sales, per region and month."""

    def estimate_cardinality(sketch_col: str) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order, a merged one's does not.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col)).alias(
            sketch_col
        )

    region_window = Window.partitionBy("region").orderBy("number")
    merged_sketch = F.hll_union_agg("blocks_month")
    return (
        classify_region(
            filter_valid_months(sales).filter(all_not_null(BLOCK_KEYS)), taxonomy
        )
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg(F.xxhash64(*BLOCK_KEYS), HLL_BITS).alias("blocks_month"),
        )
        .withColumn("number", month_number(F.col("month")))
        .withColumns(
            {
                "blocks_12m": merged_sketch.over(region_window.rangeBetween(-11, 0)),
                "blocks_to_date": merged_sketch.over(region_window),
            }
        )
        .select(
            "region",
            "month",
            "n_sales",
            *map(
                estimate_cardinality, ["blocks_month", "blocks_12m", "blocks_to_date"]
            ),
        )
    )


def find_busiest_streets(
    sales: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find streets with at least ``share`` of all sales, with counts accurate to within ``error`` times total sales.

    There are no false negatives. Streets below the threshold by less than twice ``error`` may also be returned.
    """
    # The error of a frequent-items sketch is less than 3.5 * input count / number of tracked items.
    max_items_tracked = math.ceil(3.5 / error)
    num_candidates = math.ceil(1 / (share - 2 * error))
    # The sketch counts plain strings, so prefix the key with the town's length to split it into town and street later.
    street_key = F.concat(F.length("town").cast("string"), F.lit(":"), *STREET_KEYS)
    town_length = F.substring_index("item", ":", 1).cast("int")
    town_and_street = F.substr("item", F.instr("item", ":") + 1)
    return (
        sales.filter(all_not_null(STREET_KEYS))
        .select(
            street_key.alias("street"),
            F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(street, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Combining zero sketches raises an error. Grouping by a constant avoids it, as empty input yields no groups.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("total_sales"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "total_sales",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
        )
        .filter(F.col("count") >= (share - error) * F.col("total_sales"))
        .select(
            F.left(town_and_street, town_length).alias("town"),
            F.substr(town_and_street, town_length + 1).alias("street_name"),
            F.col("count").alias("estimated_sales"),
            "total_sales",
        )
    )


def stratified_sample(
    sales: DataFrame,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` sales per region and flat type, each weighted by the number of sales it represents.

    Sales with the lowest record id hashes are selected, so the sample is deterministic for a given input and seed.
    """
    stratum_keys = ["region", "flat_type"]
    hashed_sales = classify_region(filter_valid_prices(sales), taxonomy).withColumn(
        "lot", F.xxhash64(F.lit(seed), "record_id")
    )
    sample = top_n_per_group(
        hashed_sales, size, "draw_no", stratum_keys, ["lot", "record_id"]
    )
    numbered_sample = sample.withColumn(
        "draw_no",
        F.row_number().over(Window.partitionBy(*stratum_keys).orderBy("record_id")),
    )
    weight = F.greatest(F.col("count") / size, F.lit(1.0))
    sample_with_counts = null_safe_join(
        numbered_sample, hashed_sales.groupBy(*stratum_keys).count(), stratum_keys
    )
    return sample_with_counts.select(
        *stratum_keys, "draw_no", "record_id", "resale_price", weight.alias("weight")
    )
