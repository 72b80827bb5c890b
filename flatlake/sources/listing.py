"""List the objects in a lake and group them into raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.frames import create_small_df
from flatlake.functions.paths import (
    dataset_from_path,
    lake_path_from_uri,
    mark_from_path,
    raw_batch_of,
    start_from_path,
)
from flatlake.functions.periods import to_utc
from flatlake.schemas import LISTING_SCHEMA
from flatlake.sources import mounted
from flatlake.storage import exists, mounted_folder, qualify_path


def list_objects(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """List the data files in a lake, or in one ``folder`` of it, using the ``lake_objects`` table schema.

    No files are opened. Empty and hidden files, including ``_SUCCESS`` markers, are excluded. A missing
    directory returns an empty DataFrame; any other failure raises.
    """
    listing_path = f"{root}/{folder}"
    if not exists(spark, listing_path):
        return create_small_df(spark, [], LISTING_SCHEMA)
    if mount := mounted_folder(spark, root):
        modified_at = to_utc(F.timestamp_millis("modified_millis")).alias(
            "modification_time"
        )
        return mounted.list_files(spark, mount, folder).select(
            "path", modified_at, "size_bytes"
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(listing_path)
    )
    return files_df.select(
        lake_path_from_uri(
            F.col("_metadata.file_path"), qualify_path(spark, root)
        ).alias("path"),
        to_utc(F.col("modificationTime")).alias("modification_time"),
        F.col("length").alias("size_bytes"),
    )


def build_raw_batch_catalogue(objects_df: DataFrame) -> DataFrame:
    """Return one row per raw batch in a listing, with its bounds, size and last update. Other objects are ignored."""
    batch_path = F.col("batch_path")
    return (
        objects_df.filter(F.col("path").contains("/raw/"))
        .groupBy(raw_batch_of(F.col("path")).alias("batch_path"))
        .agg(
            F.count("*").alias("n_objects"),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modification_time").alias("updated_at"),
        )
        .filter(batch_path.isNotNull())
        .select(
            batch_path,
            dataset_from_path(batch_path).alias("dataset"),
            start_from_path(batch_path).alias("lo"),
            mark_from_path(batch_path).alias("hi"),
            "n_objects",
            "size_bytes",
            "updated_at",
        )
    )


def list_batches(spark: SparkSession, root: str) -> DataFrame:
    """Return the catalogue of raw batches under ``root``."""
    return build_raw_batch_catalogue(list_objects(spark, root))


def get_latest_batch(catalogue: DataFrame) -> DataFrame:
    """Return each dataset's most recently updated batch as ``latest_path``, breaking ties by the greatest path."""
    return catalogue.groupBy("dataset").agg(
        F.max(F.struct("updated_at", "batch_path")).batch_path.alias("latest_path")
    )
