"""Nearest-neighbour search for blocks with similar flat size, age and price level, regardless of location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_leases
from flatlake.frames import all_not_null
from flatlake.operators.neighbours import find_nearest_neighbours
from flatlake.schemas import BLOCK_KEYS

# One unit of distance equals 10 square metres, 5 lease years or 250 dollars per square metre.
FEATURE_SCALES = {"floor_area_sqm": 10, "lease_commence_date": 5, "psm": 250}


def find_nearest_blocks(sales: DataFrame, count: int = 5) -> DataFrame:
    """Find each block's exact nearest neighbours. A block's ID is the minimum ``record_id`` of its sales."""
    blocks_df = (
        filter_valid_leases(sales)
        .filter(all_not_null(BLOCK_KEYS))
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.min("record_id").alias("block_id"),
            *(
                (F.avg(name) / scale).alias(name)
                for name, scale in FEATURE_SCALES.items()
            ),
        )
    )
    return find_nearest_neighbours(blocks_df, "block_id", list(FEATURE_SCALES), count)
