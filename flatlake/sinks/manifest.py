"""The manifest of completed loads, used to determine a dataset's high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import Feed
from flatlake.frames import create_small_df
from flatlake.functions.periods import to_utc
from flatlake.schemas import MANIFEST_SCHEMA
from flatlake.storage import exists


class Manifest:
    """One entry per loaded batch, recorded after the table write so the high-water mark is never ahead of the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return all entries. A missing manifest is empty; a corrupt one fails rather than triggering a full reload."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], MANIFEST_SCHEMA)
        reader = self.spark.read.schema(MANIFEST_SCHEMA).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        entry_check = F.assert_true(
            F.col("path").isNotNull(),
            f"{self.path} holds rows that are not manifest entries",
        )
        return reader.parquet(self.path).filter(entry_check.isNull())

    def mark(self, feed: Feed) -> str | None:
        """Return the maximum valid period loaded, regardless of load order, or None before the first load."""
        if not exists(self.spark, self.path):
            return None
        return self.read().agg(F.max(feed.valid(F.col("hi")))).first()[0]

    def record(self, batches: DataFrame) -> None:
        """Append an entry with a UTC load timestamp for each ``dataset, lo, hi, path, n_rows`` row."""
        now = to_utc(F.current_timestamp())
        entries = batches.select(
            "dataset",
            "lo",
            "hi",
            "path",
            F.col("n_rows").cast("bigint"),
            now.alias("loaded_at"),
        )
        entries.write.mode("append").parquet(self.path)
