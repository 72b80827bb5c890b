"""Reconciliation of the lake's objects against the load manifest and the retention policy."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlake.functions.paths import (
    curated_path,
    dataset_from_path,
    mark_from_path,
    raw_batch_of,
    strip_success_marker,
)
from flatlake.functions.periods import utc_timestamp_literal, valid_period
from flatlake.sources.listing import get_latest_batch, build_raw_batch_catalogue

RETENTION = timedelta(days=30)


def compare_marks(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare the watermark in the path of each dataset's last-modified raw batch with its manifest watermark.

    They differ when a batch landed but failed to load, or when an older batch was modified again.
    """
    landed_df = get_latest_batch(build_raw_batch_catalogue(objects)).withColumn(
        "landed_mark", mark_from_path(F.col("latest_path"))
    )
    loaded_df = manifest.groupBy("dataset").agg(
        F.max(valid_period(F.col("hi"))).alias("loaded_mark")
    )
    return landed_df.join(loaded_df, "dataset", "full").withColumn(
        "agrees", F.equal_null("landed_mark", "loaded_mark")
    )


def find_pending_batches(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the raw batches missing from the manifest, with the ``next_step`` for each: transform or load.

    A curated batch is ready to load if it is a single object or a directory with a ``_SUCCESS`` marker.
    """
    loaded_df = manifest.select(F.col("path").alias("batch_path")).distinct()
    curated_df = (
        objects.filter(F.col("path").contains("/transformed/"))
        .select(
            strip_success_marker(F.col("path")).alias("curated_path"),
            F.lit("load").alias("next_step"),
        )
        .filter(F.col("curated_path").endswith(".parquet"))
        .distinct()
    )
    return (
        build_raw_batch_catalogue(objects)
        .join(loaded_df, "batch_path", "left_anti")
        .withColumn("curated_path", curated_path(F.col("batch_path")))
        .join(curated_df, "curated_path", "left")
        .select(
            "batch_path",
            "dataset",
            "curated_path",
            F.coalesce("next_step", F.lit("transform")).alias("next_step"),
        )
    )


def build_expiry_report(
    objects: DataFrame, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Summarize, per dataset, the objects that will have expired under ``retention`` by ``as_of``. Deletes nothing.

    ``mark_lost`` is true if all raw batches expire, so the watermark could no longer be derived from file names.
    """
    is_expired = F.col("modification_time") <= utc_timestamp_literal(as_of - retention)
    is_raw = raw_batch_of(F.col("path")).isNotNull()
    return objects.groupBy(dataset_from_path(F.col("path")).alias("dataset")).agg(
        F.count("*").alias("n_objects"),
        F.count_if(is_expired).alias("n_expired"),
        F.sum(F.when(is_expired, F.col("size_bytes")).otherwise(0)).alias(
            "bytes_expired"
        ),
        F.sum(F.when(is_expired, 0).otherwise(F.col("size_bytes"))).alias("bytes_kept"),
        F.coalesce(F.bool_and(F.when(is_raw, is_expired)), F.lit(False)).alias(
            "mark_lost"
        ),
    )
