"""Lake monitoring reports: freshness, raw batches, coverage, retention and paginated extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flatlake.monitoring import coverage, freshness, lake
from flatlake.plans.inputs import read_all_pages
from flatlake.sources.listing import build_raw_batch_catalogue
from flatlake.sources.pulls import audit_pulls
from flatlake.sources.tables import read_table

NEXT_MONTHLY_RUN = datetime(2023, 4, 2, 12)


def _read_with_manifest(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, table), read_table(
        spark, data_dir, "load_manifest"
    )


def monthly_freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly dataset's source for months that have not been loaded yet."""
    return freshness.has_new_months(
        *_read_with_manifest(spark, data_dir, "feed_probes")
    )


def daily_freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily dataset's source for days that have not been loaded yet."""
    return freshness.has_new_days(*_read_with_manifest(spark, data_dir, "feed_probes"))


def extract_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each dataset's next extract: the full history, a list of months, a date range, or none."""
    return freshness.plan_requests(*_read_with_manifest(spark, data_dir, "feed_probes"))


def list_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw batches in the lake's object listing with their bounds, size and update time."""
    return build_raw_batch_catalogue(read_table(spark, data_dir, "lake_objects"))


def landed_mark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watermark of each dataset's last-updated raw batch with that of its completed loads."""
    return lake.compare_marks(*_read_with_manifest(spark, data_dir, "lake_objects"))


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw batches that landed but were never loaded, and the step to resume each from."""
    return lake.find_pending_batches(
        *_read_with_manifest(spark, data_dir, "lake_objects")
    )


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's contiguous ranges of loaded periods, with gaps and reloaded periods."""
    return coverage.find_contiguous_ranges(read_table(spark, data_dir, "load_manifest"))


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's rows per period with its dataset's baseline to detect truncated or duplicated extracts."""
    return coverage.classify_load_volumes(read_table(spark, data_dir, "load_manifest"))


def lake_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 30-day retention deletes before the next monthly run and which datasets lose file-name watermarks."""
    return lake.build_expiry_report(
        read_table(spark, data_dir, "lake_objects"), NEXT_MONTHLY_RUN
    )


def pull_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each paginated extract against its reported total, identifying missing and incomplete pages."""
    return audit_pulls(read_all_pages(spark, data_dir), ["kind", "pull_id"])
