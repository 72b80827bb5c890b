"""Data quality reports for the paginated sources: schema drift, records dropped by cleaning and missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.frames import all_of, all_not_null
from flatlake.functions.numbers import parse_whole
from flatlake.functions.periods import parse_day, parse_month
from flatlake.operators.curation import read_rate_numbers
from flatlake.operators.rate_records import build_rate_series, filter_valid_rates
from flatlake.operators.skew import lookup_join
from flatlake.schemas import RATE_COLUMNS, RATE_NUMERIC_COLUMNS
from flatlake.sources.pages import (
    VARIANT_MAP_SCHEMA,
    PAGE_KEYS,
    extract_deduplicated_records,
    parse_pages,
    parse_readable_pages,
)
from flatlake.storage import materialize

# Maps each count column to a regex for the variant types that it counts.
JSON_TYPES = {
    "n_null": "VOID",
    "n_string": "STRING",
    "n_number": "BIGINT|DECIMAL|DOUBLE",
    "n_other": "BOOLEAN|ARRAY|OBJECT",
}


def profile_schema_drift(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count how often each field is absent, null, a string, a number or another type, per group of pages.

    Includes every readable request attempt and assumes no schema.
    """
    records = parse_readable_pages(pages, VARIANT_MAP_SCHEMA).select(
        *by, F.explode("records").alias("record")
    )
    # The outer explode keeps empty records, so every record has exactly one leading row to count it by.
    fields = F.posexplode_outer("record").alias("index", "field_name", "value")
    type_counts = [
        F.sum(
            F.when(F.col("type").rlike(f"^({type_pattern})"), F.col("n")).otherwise(0)
        ).alias(name)
        for name, type_pattern in JSON_TYPES.items()
    ]
    field_counts = materialize(
        records.filter(F.col("record").isNotNull())
        .select(*by, fields)
        .groupBy(
            *by,
            "field_name",
            F.coalesce(F.schema_of_variant("value"), F.lit("VOID")).alias("type"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_leading"),
        )
        .groupBy(*by, "field_name")
        .agg(
            F.sum("n").alias("n_present"),
            F.sum("n_leading").alias("n_leading"),
            *type_counts,
        )
    )
    totals = field_counts.groupBy(*by).agg(F.sum("n_leading").alias("n_records"))
    drift = lookup_join(
        field_counts.filter(F.col("field_name").isNotNull()),
        totals,
        by,
        spread_by="field_name",
    )
    return drift.select(
        *by,
        "field_name",
        (F.col("n_records") - F.col("n_present")).alias("n_absent"),
        *JSON_TYPES,
    )


def build_cleaning_report(pages: DataFrame) -> DataFrame:
    """Count each dataset's fetched rate records by curation outcome, and the days with conflicting kept records."""
    records = read_rate_numbers(
        extract_deduplicated_records(pages, RATE_COLUMNS, keep=["dataset"])
    )
    is_complete = all_not_null(RATE_COLUMNS) & all_of(
        ~F.isnan(name) for name in RATE_NUMERIC_COLUMNS
    )
    daily_counts = (
        records.groupBy("dataset", *RATE_COLUMNS)
        .count()
        .groupBy("dataset", parse_day(F.col("end_of_day")).alias("day"))
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(F.when(is_complete, 0).otherwise(F.col("count"))).alias(
                "n_incomplete"
            ),
            F.count_if(is_complete).alias("n_kept"),
        )
    )
    is_invalid_day = F.col("day").isNull()
    n_kept = F.col("n_kept")
    return daily_counts.groupBy("dataset").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.sum(F.col("n_records") - F.col("n_incomplete") - n_kept).alias("n_duplicate"),
        F.sum(n_kept).alias("n_kept"),
        F.sum(F.when(is_invalid_day, n_kept).otherwise(0)).alias("n_bad_day"),
        F.count_if(~is_invalid_day & (n_kept > 1)).alias("n_conflict_days"),
    )


def reconcile_with_source(sales: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the source sales that were never delivered, delivered once or delivered repeatedly, per requested month."""
    delivery_counts = (
        extract_deduplicated_records(pages, ["_id"])
        .groupBy(parse_whole(F.col("_id")).alias("record_id"))
        .count()
    )
    n_deliveries = F.col("count")
    monthly_counts = (
        sales.join(delivery_counts, "record_id", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("n_source"),
            F.count_if(n_deliveries.isNull()).alias("n_missing"),
            F.count_if(n_deliveries == 1).alias("n_once"),
            F.count_if(n_deliveries > 1).alias("n_repeated"),
        )
    )
    requested_months = pages.select(F.explode("asked_months").alias("month")).distinct()
    return (
        requested_months.join(monthly_counts, "month", "left")
        .fillna(0)
        .withColumn("month", parse_month(F.col("month")))
        .filter(F.col("month").isNotNull())
    )


def reconcile_rates(rates: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the source days that are current, outdated or missing in each dataset, within its date range.

    The source revises rates weeks later, but a daily load never rereads days before its high-water mark.
    A day's current version is its valid record with the latest ``timestamp``.
    """
    rate_values = F.struct(*RATE_NUMERIC_COLUMNS)
    version = F.struct(parse_whole(F.col("timestamp")), rate_values.alias("numbers"))
    current_rates = (
        filter_valid_rates(rates)
        .groupBy("end_of_day")
        .agg(F.max(version).numbers.alias("current"))
    )

    day = F.col("end_of_day")
    fetched_values = F.col("held")
    gap_end = F.date_sub(
        F.lead(day).over(Window.partitionBy("dataset").orderBy(day)), 1
    )
    date_spine = (
        build_rate_series(pages)
        .withColumn("until", F.coalesce(gap_end, day))
        .withColumn("calendar_day", F.explode(F.sequence(day, "until")))
        .withColumn("held", F.when(F.col("calendar_day") == day, rate_values))
        .select("dataset", F.col("calendar_day").alias("end_of_day"), "held")
    )
    return (
        lookup_join(date_spine, current_rates, ["end_of_day"], spread_by="dataset")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("n_source_days"),
            F.count_if(fetched_values == F.col("current")).alias("n_current"),
            F.count_if(fetched_values != F.col("current")).alias("n_outdated"),
            F.count_if(fetched_values.isNull()).alias("n_missing"),
            F.max(F.abs(fetched_values.sora - F.col("current.sora"))).alias(
                "max_sora_error"
            ),
        )
    )


def summarize_request_outcomes(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count request failures by type, pages recovered by a retry and unrecovered pages, per group of pages."""
    status = F.col("http_status")
    is_readable = F.col("records").isNotNull()
    failure_conditions = {
        "n_timeouts": status.isNull(),
        "n_http_errors": status != 200,
        "n_garbled": (status == 200) & ~is_readable,
    }
    return (
        parse_pages(pages, ["_id"])
        .groupBy(*by, *PAGE_KEYS)
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            F.min("page_id").alias("first_attempt"),
            F.min(F.when(is_readable, F.col("page_id"))).alias("first_readable"),
        )
        .groupBy(*by)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_requests", *failure_conditions)),
            F.count("*").alias("n_pages"),
            F.count_if(F.col("first_readable") > F.col("first_attempt")).alias(
                "n_pages_saved"
            ),
            F.count_if(F.col("first_readable").isNull()).alias("n_pages_lost"),
        )
    )
