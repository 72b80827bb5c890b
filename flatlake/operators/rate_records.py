"""Filtering and deduplication of fetched rate records, which can have several versions per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.frames import all_of
from flatlake.functions.numbers import finite, is_finite
from flatlake.functions.periods import parse_day
from flatlake.operators.curation import read_rate_numbers
from flatlake.operators.ordering import top_n_per_group, with_position
from flatlake.operators.selection import filter_date_range
from flatlake.schemas import RATE_COLUMNS, RATE_NUMERIC_COLUMNS
from flatlake.sources.pages import (
    extract_deduplicated_records,
    parse_readable_pages,
    unnest_records,
)

DATASET_DAY_KEYS = ("dataset", "end_of_day")


def filter_valid_rates(records: DataFrame) -> DataFrame:
    """Keep records with a valid date and five finite numeric values, parsed without reducing precision."""
    parsed = read_rate_numbers(records).withColumn(
        "end_of_day", parse_day(F.col("end_of_day").cast("string"))
    )
    return parsed.filter(
        F.col("end_of_day").isNotNull()
        & all_of(is_finite(F.col(name)) for name in RATE_NUMERIC_COLUMNS)
    )


def get_latest_rate_records(pages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest valid record per dataset and day across all readable pages, ranked by ``order_by``."""
    valid_rates = filter_valid_rates(
        unnest_records(
            parse_readable_pages(pages, RATE_COLUMNS), ["dataset", *order_by]
        )
    )
    return top_n_per_group(
        valid_rates, 1, "_rank", DATASET_DAY_KEYS, [F.desc(name) for name in order_by]
    ).drop("_rank")


def build_rate_series(pages: DataFrame) -> DataFrame:
    """Build each dataset's full-precision daily series, keeping the last valid record by page and position."""
    return get_latest_rate_records(pages, ["page_id", "position"]).select(
        "dataset", *RATE_COLUMNS
    )


def get_rates_in_range(pages: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Return each dataset's uncleaned records in the inclusive date range, numbered by day and arrival order."""
    arrival_order = ["page_id", "position"]
    records = filter_date_range(
        extract_deduplicated_records(pages, RATE_COLUMNS, ["dataset", *arrival_order]),
        start_date,
        end_date,
    )
    numbered = with_position(
        read_rate_numbers(records),
        "row_no",
        ["dataset"],
        ["end_of_day", *arrival_order],
    )
    numeric_columns = [finite(F.col(name)).alias(name) for name in RATE_NUMERIC_COLUMNS]
    return numbered.select(
        "dataset", "row_no", F.col("end_of_day").cast("date"), *numeric_columns
    )
