"""Data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.plans.inputs import read_all_pages, sales
from flatlake.quality.deliveries import (
    build_cleaning_report,
    profile_schema_drift,
    reconcile_rates,
    reconcile_with_source,
    summarize_request_outcomes,
)
from flatlake.quality.narrowing import measure_narrowing_loss
from flatlake.quality.sales import (
    profile_columns,
    find_duplicate_sales,
    count_late_arrivals,
    count_lease_mismatches,
    diff_snapshots,
    find_unknown_towns,
)
from flatlake.quality.spellings import group_spelling_variants
from flatlake.quality.validation import quarantine_sales
from flatlake.schemas import RATE_NUMERIC_COLUMNS, SALE_NUMERIC_COLUMNS
from flatlake.sources.tables import read_table, read_taxonomy
from flatlake.storage import create_scratch_folder


def resale_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into accepted and quarantined records and return one row per rule violation."""
    path = f"{create_scratch_folder(spark, 'validation')}/sales"
    quarantined = quarantine_sales(
        sales(spark, data_dir), path, read_taxonomy(spark, data_dir)
    )
    return quarantined.select("record_id", F.explode("broken_rules").alias("rule"))


def resale_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column: missing values, distinct values, skew and maximum string length."""
    return profile_columns(sales(spark, data_dir))


def uncategorized_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns missing from the taxonomy, with their sales counts and the most likely known match."""
    return find_unknown_towns(sales(spark, data_dir), read_taxonomy(spark, data_dir))


def street_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group street spelling variants transitively, using the most frequent as the canonical name."""
    return group_spelling_variants(sales(spark, data_dir))


def resale_identical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of identical sales, which may be separate transactions or the result of a duplicate load."""
    return find_duplicate_sales(sales(spark, data_dir))


def resale_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's late-arriving sales, published after that month was loaded."""
    return count_late_arrivals(sales(spark, data_dir))


def resale_lease_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per month whose stated remaining lease differs by over two years from what the lease year implies."""
    return count_lease_mismatches(sales(spark, data_dir))


def resale_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales added, removed or changed between the oldest and latest snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "snapshot_lines"))


def resale_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source sales with the paginated extracts by month: missing, delivered once or duplicated."""
    return reconcile_with_source(
        sales(spark, data_dir), read_table(spark, data_dir, "resale_pages")
    )


def rates_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rates dataset with the source, reporting current, stale and missing days."""
    return reconcile_rates(
        read_table(spark, data_dir, "rates_raw"),
        read_table(spark, data_dir, "rate_pages"),
    )


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's timeouts, errors, malformed responses, and pages lost or recovered on retry."""
    return summarize_request_outcomes(
        read_all_pages(spark, data_dir), by=["kind", "dataset"]
    )


def rates_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's incomplete, duplicate and retained rate records, and days with conflicting values."""
    return build_cleaning_report(read_table(spark, data_dir, "rate_pages"))


def narrowing_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the loss from downcasting each numeric column in both sources to 32 bits."""
    sale_loss, rate_loss = (
        measure_narrowing_loss(read_table(spark, data_dir, table), columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, columns in (
            ("resale_raw", SALE_NUMERIC_COLUMNS),
            ("rates_raw", RATE_NUMERIC_COLUMNS),
        )
    )
    return sale_loss.unionByName(rate_loss)


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each source's fields, how often they are missing, and their observed JSON types."""
    return profile_schema_drift(read_all_pages(spark, data_dir), by=["kind"])
