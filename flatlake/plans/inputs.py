"""Input table readers and filters shared by several plans."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import RATES, RESALE, Feed
from flatlake.functions.numbers import parse_whole
from flatlake.functions.periods import utc_timestamp_literal
from flatlake.operators.curation import curate_resale
from flatlake.sinks.batches import repartition_by_batch, write_raw_batches
from flatlake.sources.pages import union_pages
from flatlake.sources.tables import read_table, read_taxonomy
from flatlake.storage import create_scratch_folder

# Last date covered by the input tables. Its month is the open (incomplete) month.
TODAY = date(2023, 3, 20)

# Cutoff used to split the input in plans that demonstrate two runs.
NEW_YEAR = datetime(2023, 1, 1)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncurated sales."""
    return read_table(spark, data_dir, "resale_raw")


def read_curated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales and curate them using the town taxonomy in ``data_dir``."""
    return curate_resale(sales(spark, data_dir), read_taxonomy(spark, data_dir))


def sales_seen_at(source: DataFrame, time: datetime) -> DataFrame:
    """Return the sales published at or before ``time``."""
    return source.filter(F.col("published_at") <= utc_timestamp_literal(time))


def rates_seen_at(source: DataFrame, time: datetime) -> DataFrame:
    """Return the rate record versions published at or before ``time``."""
    return source.filter(
        parse_whole(F.col("timestamp")) <= int(time.replace(tzinfo=UTC).timestamp())
    )


def read_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the resale and rate pages, adding each feed's ``kind`` and ``page_size``."""
    return union_pages(
        read_table(spark, data_dir, table).withColumns(
            {"kind": F.lit(feed.kind), "page_size": F.lit(feed.page_size)}
        )
        for feed, table in ((RESALE, "resale_pages"), (RATES, "rate_pages"))
    )


def read_archived_documents(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read the archived raw documents for the given kind of feed."""
    return read_table(spark, data_dir, "raw_batches").filter(F.col("kind") == feed.kind)


def restore_documents(documents: DataFrame) -> str:
    """Restore archived documents to a new lake, each as one file in its batch, and return the lake's root path."""
    lake_root = create_scratch_folder(documents.sparkSession, "lake")
    write_raw_batches(
        repartition_by_batch(documents, "path"), documents.select("path"), lake_root
    )
    return lake_root
