"""Read input tables stored as ``<name>.parquet`` files or directories under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlake.frames import ensure_min_partitions
from flatlake.schemas import (
    DOCUMENT_SCHEMA,
    LISTING_SCHEMA,
    MANIFEST_SCHEMA,
    RATE_TYPES,
    SALE_TYPES,
    ddl,
)
from flatlake.storage import escape_glob
from flatlake.taxonomy import Taxonomy

_PULL_DDL = "page_id bigint, pull_id bigint, dataset string"
_RESPONSE_DDL = (
    "page_offset bigint, fetched_at timestamp_ntz, http_status int, body string"
)

TABLE_SCHEMAS = {
    "resale_raw": f"record_id bigint, {ddl(SALE_TYPES)}, published_at timestamp_ntz",
    "rates_raw": ddl(RATE_TYPES),
    "town_taxonomy": "town string, maturity string, region string",
    "snapshot_lines": "file_id bigint, taken_on date, line_no bigint, line string",
    "resale_pages": f"{_PULL_DDL}, asked_months array<string>, {_RESPONSE_DDL}",
    "rate_pages": f"{_PULL_DDL}, asked_from string, asked_to string, {_RESPONSE_DDL}",
    "raw_batches": f"{DOCUMENT_SCHEMA}, kind string",
    "lake_objects": LISTING_SCHEMA,
    "load_manifest": MANIFEST_SCHEMA,
    "feed_probes": "dataset string, grain string, probed_at timestamp_ntz, body string",
}

# Tables with one JSON document per row: cheap to scan but expensive to parse.
DOCUMENT_TABLES = ("resale_pages", "rate_pages", "raw_batches")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_partitions(df) if name in DOCUMENT_TABLES else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 2**36
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of bounded size."""
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def read_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Load the town taxonomy from a data directory."""
    return Taxonomy.from_frame(read_table(spark, data_dir, "town_taxonomy"))
