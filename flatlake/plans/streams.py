"""Entry points that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlake.schemas import CURATED_SALE_TYPES, RATE_COLUMNS
from flatlake.sources.tables import read_taxonomy
from flatlake.storage import create_scratch_folder
from flatlake.streaming.ingest import RatesAppend, SalesIngest
from flatlake.streaming.job import StreamJob
from flatlake.streaming.loads import DatasetMarks, LoadDelays
from flatlake.streaming.summaries import PriceSummary, PublicationVolume, RecordPrices


def _run_stream_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(*job.open_inputs(data_dir))


def stream_resale_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming sales pages into the curated table, deduplicating refetched pages."""
    job = SalesIngest(
        spark, create_scratch_folder(spark, "stream"), read_taxonomy(spark, data_dir)
    )
    return _run_stream_job(job, data_dir).select("page_id", *CURATED_SALE_TYPES)


def stream_rates_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed rates to the table, deduplicating against earlier batches."""
    return _run_stream_job(
        RatesAppend(spark, create_scratch_folder(spark, "stream")), data_dir
    ).select("dataset", *RATE_COLUMNS)


def stream_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the price metrics per month, town and flat type as sales arrive, including late arrivals."""
    job = PriceSummary(
        spark, create_scratch_folder(spark, "stream"), read_taxonomy(spark, data_dir)
    )
    return _run_stream_job(job, data_dir)


def stream_publication_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and late sales published per region over sliding weekly windows."""
    job = PublicationVolume(
        spark, create_scratch_folder(spark, "stream"), read_taxonomy(spark, data_dir)
    )
    return _run_stream_job(job, data_dir)


def stream_record_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the sales that set a new highest price for their street and flat type."""
    return _run_stream_job(
        RecordPrices(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_dataset_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each dataset's high-water mark and loaded volume from the stream of manifest entries."""
    return _run_stream_job(
        DatasetMarks(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_landing_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the landed batch and manifest streams to identify batches that took over an hour to load."""
    return _run_stream_job(
        LoadDelays(spark, create_scratch_folder(spark, "stream")), data_dir
    )
