"""Validity filters and aggregates for sales metrics. Duplicate rows are kept because they may be separate sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from flatlake.functions.flats import is_valid_lease_year
from flatlake.functions.numbers import finite, is_positive
from flatlake.functions.periods import is_month


def is_month_before(sales: DataFrame, cutoff_date: date) -> Column:
    """Check whether a valid month starts before ``cutoff_date``. Allows predicate pushdown on string or date months."""
    if isinstance(sales.schema["month"].dataType, DateType):
        return F.col("month") < cutoff_date
    return F.col("month") <= (cutoff_date - timedelta(days=1)).isoformat()[:7]


def filter_valid_months(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid month, cast ``month`` to a date and add ``sale_year``."""
    month = F.col("month")
    has_valid_month = (
        month.isNotNull()
        if isinstance(sales.schema["month"].dataType, DateType)
        else is_month(month)
    )
    return (
        sales.filter(has_valid_month)
        .withColumn("month", month.try_cast("date"))
        .withColumn("sale_year", F.year(month))
    )


def filter_valid_prices(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid month and a finite, positive price."""
    price = F.col("resale_price").cast("double")
    return (
        filter_valid_months(sales)
        .withColumn("resale_price", price)
        .filter(is_positive(price))
    )


def filter_valid_areas(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid month and price and a finite, positive area, and add ``psm`` (price per square metre)."""
    area = F.col("floor_area_sqm").cast("double")
    psm = F.try_divide("resale_price", area)
    return (
        filter_valid_prices(sales)
        .filter(is_positive(area))
        .withColumns({"floor_area_sqm": area, "psm": psm})
    )


def filter_valid_leases(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid month, price and area and a plausible lease commencement year."""
    return filter_valid_areas(sales).filter(
        is_valid_lease_year(F.col("lease_commence_date"), F.col("sale_year"))
    )


def stored_price() -> Column:
    """Return the price at the table's 32-bit precision, or null if not finite. Zero and negative prices are kept."""
    return finite(F.col("resale_price").cast("float"))


def price_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and the min, mean and max stored price."""
    price = stored_price()
    return [
        F.count("*").alias("n_sales"),
        F.min(price).alias("min_price"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("max_price"),
    ]
