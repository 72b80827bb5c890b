"""Transformations from raw sales and rates extracts to curated table rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from flatlake.functions.numbers import finite, parse_number, parse_whole
from flatlake.functions.periods import parse_day, parse_month
from flatlake.schemas import (
    RATE_NUMERIC_COLUMNS,
    SALE_NUMERIC_COLUMNS,
    UNUSED_RATE_FIELDS,
)
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def curate_resale(raw: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Parse the month, classify the town and downcast numeric columns, without a shuffle.

    Sales have no primary key, so identical rows may be separate sales and are not deduplicated. Columns other
    than the eleven sale columns pass through unchanged.
    """
    return (
        parse_sale_numbers(raw)
        .withColumn("month", parse_month(F.col("month")))
        .transform(classify_maturity, taxonomy)
        .transform(classify_region, taxonomy)
        .transform(narrow_numerics, SALE_NUMERIC_COLUMNS)
    )


def curate_rates(raw: DataFrame) -> DataFrame:
    """Drop unused fields, incomplete records and duplicates, then parse the date and downcast numeric columns.

    The order matters: a null in an unused field does not drop the row, an invalid date is kept as null,
    and records that differ only beyond 32-bit precision are both kept. Extra columns, such as a dataset or
    batch path, pass through and become part of the deduplication key.
    """
    return (
        drop_columns(raw)
        .transform(read_rate_numbers)
        .transform(drop_incomplete)
        .transform(distinct_rows)
        .transform(type_rates)
    )


def type_rates(rates: DataFrame) -> DataFrame:
    """Cast rate columns to their storage types."""
    return narrow_numerics(
        rates.withColumn("end_of_day", parse_day(F.col("end_of_day"))),
        RATE_NUMERIC_COLUMNS,
    )


def parse_sale_numbers(sales: DataFrame) -> DataFrame:
    """Parse numeric sale columns that are still strings. Unparseable and non-finite values become null."""

    def parse_finite(text: Column) -> Column:
        return finite(parse_number(text))

    parsers = {
        "floor_area_sqm": parse_finite,
        "lease_commence_date": parse_whole,
        "resale_price": parse_finite,
    }
    return _parse_text_columns(sales, parsers)


def read_rate_numbers(rates: DataFrame) -> DataFrame:
    """Parse numeric rate columns that are still strings. Unparseable values become null."""
    return _parse_text_columns(rates, dict.fromkeys(RATE_NUMERIC_COLUMNS, parse_number))


def _parse_text_columns(
    rows: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    string_cols = [
        name for name, dtype in rows.dtypes if name in parsers and dtype == "string"
    ]
    return rows.withColumns({name: parsers[name](F.col(name)) for name in string_cols})


def classify_maturity(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add a ``maturity`` column derived from ``town``."""
    return sales.withColumn("maturity", taxonomy.maturity(F.col("town")))


def classify_region(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Add a ``region`` column derived from ``town``."""
    return sales.withColumn("region", taxonomy.region(F.col("town")))


def narrow_numerics(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Downcast the integer and double columns in ``columns`` (default: all) to 32 bits.

    Integers that overflow become null instead of wrapping around.
    """
    casts = {}
    for name in rows.columns if columns is None else columns:
        dtype = rows.schema[name].dataType
        if isinstance(dtype, IntegralType):
            casts[name] = F.col(name).try_cast("int")
        elif isinstance(dtype, DoubleType):
            casts[name] = F.col(name).cast("float")
    return rows.withColumns(casts)


def drop_columns(
    rows: DataFrame, columns: Iterable[str] = UNUSED_RATE_FIELDS
) -> DataFrame:
    """Drop ``columns`` (default: the unused rate fields). Missing columns are ignored."""
    return rows.drop(*columns)


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column. Empty strings are not treated as missing."""
    return rows.na.drop("any")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Rows for the same day are kept if any other value differs."""
    return rows.distinct()
