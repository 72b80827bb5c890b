"""Period filters for extracted records. Periods are still strings here, which allows predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.feeds import RATES, RESALE, Feed
from flatlake.operators.ordering import sort_in_ranges


def month_of(day: date) -> str:
    """Return the month of ``day`` as ``yyyy-MM``."""
    return RESALE.period_of(day)


def closed_months_after(watermark: str, latest_month: str, as_of: date) -> list[str]:
    """List the ``yyyy-MM`` months after ``watermark`` through ``latest_month``, excluding the month of ``as_of``."""
    start_index, end_index = (
        int(month[:4]) * 12 + int(month[5:]) for month in (watermark, latest_month)
    )
    months = (
        month_of(date(index // 12, index % 12 + 1, 1))
        for index in range(start_index, end_index)
    )
    return [month for month in months if month != month_of(as_of)]


def drop_open_month(sales: DataFrame, as_of: date) -> DataFrame:
    """Drop the month that is still incomplete on ``as_of``. Later, null and invalid months are kept."""
    return sales.filter(~F.col("month").eqNullSafe(month_of(as_of)))


def drop_future(records: DataFrame, feed: Feed, as_of: date) -> DataFrame:
    """Drop periods that start after ``as_of``. Null and invalid periods are kept."""
    return records.filter(
        F.coalesce(feed.record_period() <= feed.period_of(as_of), F.lit(True))
    )


def filter_months(sales: DataFrame, months: Iterable[str]) -> DataFrame:
    """Keep sales in the given ``yyyy-MM`` months."""
    return sales.filter(F.col("month").isin(list(months)))


def filter_date_range(rates: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Keep records with a valid date between ``start_date`` and ``end_date``, inclusive."""
    return rates.filter(
        F.col("end_of_day").between(start_date, end_date)
        & RATES.record_period().isNotNull()
    )


def select_increment(
    records: DataFrame, feed: Feed, watermark: str | None, as_of: date
) -> DataFrame:
    """Select the records for an incremental load on ``as_of``. ``watermark`` is the latest period already loaded.

    Without a watermark, the full history is selected. Otherwise, monthly feeds load the later months, while
    daily feeds also reload the watermark day, in case it was incomplete when first ingested.
    Monthly feeds always exclude the open month, or the watermark would advance past sales yet to arrive.
    """
    if watermark is not None:
        period = F.col(feed.period_field)
        should_load = period > watermark if feed.is_monthly else period >= watermark
        records = records.filter(should_load & feed.record_period().isNotNull())
    return drop_open_month(records, as_of) if feed.is_monthly else records


def batch_bounds(records: DataFrame, feed: Feed, by: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum valid period (``lo``, ``hi``) and the total row count (``n_rows``)."""
    grouped_periods = records.select(*by, feed.record_period().alias("period")).groupBy(
        *by
    )
    return grouped_periods.agg(*batch_bound_aggregates(F.col("period")))


def batch_bound_aggregates(period: Column) -> list[Column]:
    """Return the aggregate expressions used by ``batch_bounds``."""
    return [
        F.min(period).alias("lo"),
        F.max(period).alias("hi"),
        F.count("*").alias("n_rows"),
    ]


def latest_period(records: DataFrame, feed: Feed, by: Sequence[str] = ()) -> DataFrame:
    """Return the most recent valid period as ``latest``, or null if there is none."""
    return batch_bounds(records, feed, by).select(*by, F.col("hi").alias("latest"))


def order_by_period(records: DataFrame, feed: Feed) -> DataFrame:
    """Sort records by period, oldest first."""
    return sort_in_ranges(records, [feed.period_field])
