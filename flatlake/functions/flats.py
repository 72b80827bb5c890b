"""Parsing and validation of flat attributes that the source provides as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STOREY_RANGE_PATTERN = r"\A[0-9]{2} TO [0-9]{2}\z"
LEASE_PATTERN = r"(?i)\A *[0-9]{1,2}(?: years?(?: [0-9]{1,2} months?)?)? *\z"
FIRST_LEASE_YEAR = 1900
LEASE_YEARS = 99


def _storey_bounds(storey_range: Column) -> tuple[Column, Column]:
    return F.substring(storey_range, 1, 2), F.substring(storey_range, 7, 2)


def is_storey_range(storey_range: Column) -> Column:
    """Check whether a string has the format "07 TO 09", with the lower storey first."""
    low, high = _storey_bounds(storey_range)
    return storey_range.rlike(STOREY_RANGE_PATTERN) & (low <= high)


def mid_storey(storey_range: Column) -> Column:
    """Return the midpoint of a range such as "07 TO 09" (in either order), or null for any other format."""
    low, high = _storey_bounds(storey_range)
    return F.when(
        storey_range.rlike(STOREY_RANGE_PATTERN),
        (low.try_cast("int") + high.try_cast("int")) / 2,
    )


def lease_months_left(remaining_lease: Column) -> Column:
    """The months in "61", "61 years" or "61 years 04 months", ignoring case and outer spaces; else null."""
    # Pad with spaces so that the third token is empty when the months part is missing.
    padded = F.concat(F.trim(remaining_lease), F.lit("  "))
    years, months = (
        F.substring_index(F.substring_index(padded, " ", position), " ", -1)
        for position in (1, 3)
    )
    total_months = years.try_cast("int") * 12 + F.lpad(months, 2, "0").try_cast("int")
    return F.when(remaining_lease.rlike(LEASE_PATTERN), total_months)


def is_valid_lease_year(lease_year: Column, sale_year: Column) -> Column:
    """Check whether the lease start year is between ``FIRST_LEASE_YEAR`` and ``sale_year``, inclusive."""
    return lease_year.between(FIRST_LEASE_YEAR, sale_year)
