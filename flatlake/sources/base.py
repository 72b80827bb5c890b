"""The source interface used by loads, and implementations that Spark can scan directly."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import Feed
from flatlake.operators.selection import latest_period, select_increment
from flatlake.sources.pages import RAW_RECORD_COLUMN


class Source(ABC):
    """Abstract source of records for a single dataset."""

    @abstractmethod
    def probe(self, feed: Feed, watermark: str) -> str | None:
        """Return the source's latest period, or None if unknown. May return ``watermark`` if nothing is newer."""

    @abstractmethod
    def extract(
        self, feed: Feed, watermark: str | None, latest: str | None, as_of: date
    ) -> DataFrame:
        """Return the raw records to load for a run on ``as_of``, including all source fields.

        Fields are returned either as columns or as a single map in ``RAW_RECORD_COLUMN`` alongside the period column.
        """


@dataclass(frozen=True)
class FrameSource(Source):
    """Source backed by a DataFrame in the format that ``extract`` returns. Numeric fields may be strings or typed."""

    records: DataFrame

    def probe(self, feed: Feed, watermark: str) -> str | None:
        # The filter is pushed down to the scan, so a run with no new data skips files for periods already loaded.
        new_records_df = self._checked(feed).filter(
            F.col(feed.period_field) > watermark
        )
        return latest_period(new_records_df, feed).first().latest or watermark

    def extract(
        self, feed: Feed, watermark: str | None, latest: str | None, as_of: date
    ) -> DataFrame:
        return select_increment(self._checked(feed), feed, watermark, as_of)

    def _checked(self, feed: Feed) -> DataFrame:
        return (
            self.records
            if RAW_RECORD_COLUMN in self.records.columns
            else feed.checked(self.records)
        )


@dataclass(frozen=True)
class ParquetSource(Source):
    """Source backed by Parquet files, which are opened lazily when a load runs."""

    spark: SparkSession
    path: str

    def probe(self, feed: Feed, watermark: str) -> str | None:
        return self._open().probe(feed, watermark)

    def extract(
        self, feed: Feed, watermark: str | None, latest: str | None, as_of: date
    ) -> DataFrame:
        return self._open().extract(feed, watermark, latest, as_of)

    def _open(self) -> FrameSource:
        return FrameSource(self.spark.read.parquet(self.path))
