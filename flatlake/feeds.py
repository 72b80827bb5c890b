"""Feed definitions for monthly sales and daily rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.periods import valid_day, valid_month
from flatlake.schemas import RATE_FIELDS, SALE_COLUMNS, UNUSED_RATE_FIELDS


@dataclass(frozen=True)
class Feed:
    """Configuration for a source feed: its fields, period column and page size."""

    kind: str
    grain: str
    period_field: str
    fields: tuple[str, ...]
    page_size: int
    # Fields that are ingested when present in the source but are not required downstream.
    optional_fields: tuple[str, ...] = ()

    @property
    def is_monthly(self) -> bool:
        return self.grain == "month"

    def period_of(self, day: date) -> str:
        """Return the period that contains ``day``."""
        return day.isoformat()[:-3] if self.is_monthly else day.isoformat()

    def valid(self, period: Column) -> Column:
        """Return the period string if it is valid for this feed's grain, otherwise null."""
        return valid_month(period) if self.is_monthly else valid_day(period)

    def record_period(self) -> Column:
        """Return each record's period, or null if it is invalid."""
        return self.valid(F.col(self.period_field))

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate the schema and return ``df`` unchanged.

        Raise ``ValueError`` if a required column is missing or the period column is not a string, which
        would make every period invalid.
        """
        if dict(df.dtypes).get(self.period_field) != "string":
            raise ValueError(
                f"A {self.kind} source needs the text column {self.period_field}."
            )
        if missing_columns := set(self.fields) - {*self.optional_fields, *df.columns}:
            raise ValueError(
                f"A {self.kind} source needs the columns {', '.join(sorted(missing_columns))}."
            )
        return df

    def select_fields(self, df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
        """Validate the schema and select the ``fields`` present in ``df``, defaulting to the feed's fields."""
        return self.checked(df).select(
            *(name for name in fields or self.fields if name in df.columns)
        )


RESALE = Feed(
    kind="resale",
    grain="month",
    period_field="month",
    fields=SALE_COLUMNS,
    page_size=500,
)
RATES = Feed(
    kind="rates",
    grain="day",
    period_field="end_of_day",
    fields=RATE_FIELDS,
    page_size=100,
    optional_fields=UNUSED_RATE_FIELDS,
)
