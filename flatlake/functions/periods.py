"""Months and days: strict parsing, calendar arithmetic and request filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
DAY_PATTERN = f"{MONTH_PATTERN}-[0-9]{{2}}"

# A month's sales are loaded at 12:00 on the 2nd of the following month.
LOAD_DELAY = "INTERVAL '1 12' DAY TO HOUR"


def is_month(text: Column) -> Column:
    """Check whether a string is a valid month in exactly ``yyyy-MM`` format. Null input returns null."""
    return text.rlike(rf"\A{MONTH_PATTERN}\z")


def parse_month(text: Column) -> Column:
    """Parse ``yyyy-MM`` as the first day of the month, without trimming. Invalid input returns null."""
    return F.when(is_month(text), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, without trimming. Invalid input returns null."""
    return F.when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def valid_month(text: Column) -> Column:
    """Return the string if it is a valid month, otherwise null. Valid period strings sort chronologically."""
    return F.when(is_month(text), text)


def valid_day(text: Column) -> Column:
    """Return the string if it is a valid day, otherwise null."""
    return F.when(parse_day(text).isNotNull(), text)


def valid_period(text: Column) -> Column:
    """Return the string if it is a valid month or day, otherwise null."""
    return F.coalesce(valid_month(text), valid_day(text))


def format_month(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column) -> Column:
    """Return the month index since year 0, so that consecutive months differ by one across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert an index from ``month_number`` to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        (month_index % 12 + 1).cast("int"),
        F.lit(1),
    )


def month_gap(latest: Column, mark: Column) -> Column:
    """Count calendar months from the date ``mark`` to the date ``latest``; negative if ``latest`` is earlier."""
    return month_number(latest) - month_number(mark)


def day_gap(latest: Column, mark: Column) -> Column:
    """Count calendar days from the date ``mark`` to the date ``latest``; negative if ``latest`` is earlier."""
    return F.datediff(latest, mark)


def missing_months(mark: Column, latest: Column) -> Column:
    """List the ``yyyy-MM`` months after the date ``mark`` through the date ``latest``; empty if there are none."""
    num_months = month_gap(latest, mark)
    months = F.transform(
        F.sequence(F.lit(1), num_months),
        lambda offset: format_month(F.add_months(mark, offset)),
    )
    return F.when(num_months >= 1, months).otherwise(F.array().cast("array<string>"))


def month_filter_json(months: Column) -> Column:
    """The request filter for an array of months, as in ``{"month":["2022-12","2023-01"]}``."""
    return F.to_json(F.struct(months.alias("month")))


def day_filter(start_date: Column, end_date: Column) -> Column:
    """Build the request filter for an inclusive date range."""
    return F.concat(start_date, F.lit(","), end_date)


def utc_timestamp_literal(utc_time: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(utc_time.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        utc_timestamp_literal(datetime(1970, 1, 1)),
    )


def load_time(month: Column) -> Column:
    """Return the scheduled load time for the month that starts on the date ``month``."""
    return F.add_months(month, 1).cast("timestamp_ntz") + F.expr(LOAD_DELAY)
