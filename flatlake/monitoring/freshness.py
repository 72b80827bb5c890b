"""Dataset freshness checks and source request planning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.feeds import RATES, RESALE
from flatlake.frames import with_expensive_column
from flatlake.functions.periods import (
    day_filter,
    day_gap,
    format_month,
    missing_months,
    month_filter_json,
    month_gap,
)
from flatlake.sources.pages import get_latest_period, parse_envelope

FEEDS = (RESALE, RATES)


def get_source_positions(probes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each probed dataset's ``latest`` source period and watermark (``mark``), as strings and as dates.

    Periods that are invalid for the dataset's grain are ignored. Either value is null if it has no valid period.
    """
    watermarks_df = manifest.groupBy("dataset").agg(
        *(F.max(feed.valid(F.col("hi"))).alias(feed.kind) for feed in FEEDS)
    )
    records = parse_envelope(
        F.col("body"), [feed.period_field for feed in FEEDS]
    ).records
    responses_df = with_expensive_column(
        probes.filter(F.col("grain").isin([feed.grain for feed in FEEDS])),
        "records",
        records,
    )
    latest = _by_grain(
        get_latest_period(F.col("records"), RESALE),
        get_latest_period(F.col("records"), RATES),
    )
    return (
        responses_df.select("dataset", "grain", "probed_at", latest.alias("latest"))
        .join(watermarks_df, "dataset", "left")
        .withColumn("mark", _by_grain(F.col(RESALE.kind), F.col(RATES.kind)))
        .withColumns(
            {
                "latest_date": F.col("latest").cast("date"),
                "mark_date": F.col("mark").cast("date"),
            }
        )
        .drop(RESALE.kind, RATES.kind)
    )


def has_new_months(probes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check whether each monthly dataset's source is at least one calendar month ahead of its watermark."""
    return _check_freshness(
        probes.filter(F.col("grain") == RESALE.grain), manifest, "month_gap", month_gap
    )


def has_new_days(probes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check whether each daily dataset's source is at least one day ahead of its watermark."""
    return _check_freshness(
        probes.filter(F.col("grain") == RATES.grain), manifest, "day_gap", day_gap
    )


def plan_requests(probes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Plan each dataset's next extract: full, incremental (with period count and filter), skip or probe_failed.

    Monthly datasets request the months after the watermark, excluding the month in progress at probe time.
    Daily datasets request the days from the watermark onwards, inclusive.
    """
    watermark = F.col("mark_date")
    latest = F.col("latest_date")
    months = F.array_remove(
        missing_months(watermark, latest), format_month(F.col("probed_at").cast("date"))
    )
    n_periods = _by_grain(
        F.size("months"),
        F.when(latest > watermark, day_gap(latest, watermark) + 1).otherwise(0),
    )
    request_filter = _by_grain(
        month_filter_json(F.col("months")), day_filter(F.col("mark"), F.col("latest"))
    )
    action = (
        F.when(watermark.isNull(), "full")
        .when(latest.isNull(), "probe_failed")
        .when(n_periods == 0, "skip")
        .otherwise("incremental")
    )
    is_incremental = F.col("action") == "incremental"
    return (
        get_source_positions(probes, manifest)
        .withColumn("months", _by_grain(months, F.lit(None)))
        .withColumn("action", action)
        .select(
            "dataset",
            "action",
            F.when(is_incremental, n_periods).alias("n_periods"),
            F.when(is_incremental, request_filter).alias("request_filter"),
        )
    )


def _check_freshness(
    probes: DataFrame,
    manifest: DataFrame,
    gap_col: str,
    gap_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    gap = gap_fn(F.col("latest_date"), F.col("mark_date"))
    gaps_df = get_source_positions(probes, manifest).select(
        "dataset", "latest", "mark", gap.alias(gap_col)
    )
    # Assume new data if either date is unknown: an unnecessary run is cheaper than a missed period.
    return gaps_df.withColumn("has_new", F.coalesce(F.col(gap_col) >= 1, F.lit(True)))


def _by_grain(monthly: Column, daily: Column) -> Column:
    return F.when(F.col("grain") == RESALE.grain, monthly).otherwise(daily)
