"""Individual load steps, each applied to a full input table so that its effect can be inspected in isolation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.analytics import rates
from flatlake.feeds import RATES, RESALE
from flatlake.frames import cast_columns
from flatlake.functions import paths, periods
from flatlake.loads import incremental
from flatlake.monitoring import freshness
from flatlake.operators import curation, selection
from flatlake.plans import inputs
from flatlake.plans.inputs import NEW_YEAR, TODAY, read_curated_sales, sales
from flatlake.schemas import (
    CURATED_SALE_TYPES,
    RATE_COLUMNS,
    SALE_NUMERIC_COLUMNS,
    SALE_TYPES,
    UNCLEANED_TYPES,
)
from flatlake.sinks import rates_table, sales_table
from flatlake.sinks import batches as batch_sinks
from flatlake.sources import batches, listing, pages, snapshots
from flatlake.sources.tables import read_table, read_taxonomy
from flatlake.storage import cached, create_scratch_folder

SALES_MARK = "2022-10"


def _read_rate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each dataset's fetched rate records, with numeric columns parsed but not cleaned."""
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "rate_pages"), RATE_COLUMNS, ["dataset"]
    )
    return curation.read_rate_numbers(records)


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_manifest")


def _read_batch_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.build_raw_batch_catalogue(
        read_table(spark, data_dir, "lake_objects")
    )


def _months_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "feed_probes").filter(
        F.col("grain") == RESALE.grain
    )
    months = periods.missing_months(F.col("mark_date"), F.col("latest_date"))
    return freshness.get_source_positions(
        probes, _read_manifest(spark, data_dir)
    ).select("dataset", months.alias("months"))


def scan_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales from the latest snapshot's CSV files, with all columns as strings."""
    archive = read_table(spark, data_dir, "snapshot_lines")
    _, latest_date = snapshots.snapshot_dates(archive)
    return snapshots.restore_snapshot(
        archive, latest_date, create_scratch_folder(spark, "snapshot")
    ).sales


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each readable sales page into uncleaned records, keeping the total that the page reports."""
    readable_pages = pages.parse_readable_pages(
        read_table(spark, data_dir, "resale_pages"), ["_id", *RESALE.fields]
    )
    return cast_columns(
        pages.unnest_records(readable_pages, ["page_id", "total", "position"]),
        UNCLEANED_TYPES,
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales and rates page requests by column name."""
    return (
        inputs.read_all_pages(spark, data_dir)
        .drop("body")
        .withColumn("asked_months", F.array_join("asked_months", ","))
    )


def scan_split_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned rows of every landed sales and rates file, with all fields."""
    lake_dir = inputs.restore_documents(read_table(spark, data_dir, "raw_batches"))
    return batches.scan_split_json(
        spark, lake_dir, UNCLEANED_TYPES, whole_lake=True, whole_files=True
    )


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the raw batches and their bounds by listing the lake's files."""
    lake_dir = inputs.restore_documents(read_table(spark, data_dir, "raw_batches"))
    return listing.list_batches(spark, lake_dir).select(
        "batch_path", "dataset", "lo", "hi", "n_objects"
    )


def write_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales as split JSON and read them back."""
    path = f"{create_scratch_folder(spark, 'lake')}/sales.json"
    batch_sinks.write_raw_batch(sales(spark, data_dir).select(*SALE_TYPES), path)
    return batches.scan_split_json(spark, path, SALE_TYPES)


def write_curated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated rates of all datasets as a Parquet batch and read them back."""
    path = f"{create_scratch_folder(spark, 'lake')}/rates.parquet"
    batch_sinks.write_curated_batch(
        curation.curate_rates(_read_rate_records(spark, data_dir)), path
    )
    return batches.scan_parquet_batch(spark, path)


def scan_parquet_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales as a curated batch and read it back using its stored schema."""
    path = f"{create_scratch_folder(spark, 'lake')}/sales.parquet"
    batch_sinks.write_curated_batch(
        read_curated_sales(spark, data_dir).select(*CURATED_SALE_TYPES), path
    )
    return batches.scan_parquet_batch(spark, path)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rates fetched before 2023, then the rest. Keys are not checked, so a boundary day is duplicated."""
    path = f"{create_scratch_folder(spark, 'lake')}/table"
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "rate_pages"),
        RATE_COLUMNS,
        ["dataset", "fetched_at"],
    )
    is_before_cutoff = F.col("fetched_at") < periods.utc_timestamp_literal(NEW_YEAR)
    for is_in_batch in (is_before_cutoff, ~is_before_cutoff):
        rates_table.append_table(
            curation.curate_rates(records.filter(is_in_batch).drop("fetched_at")), path
        )
    return batches.scan_parquet_batch(spark, path)


def write_month_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated sales partitioned by month and return the row count of each partition."""
    table = sales_table.SalesTable(
        spark, f"{create_scratch_folder(spark, 'lake')}/table"
    )
    curated_sales = read_curated_sales(spark, data_dir).select(*CURATED_SALE_TYPES)
    sales_table.write_month_partitioned(
        curated_sales.hint("rebalance", "month"), table.path
    )
    return table.read().groupBy("month").agg(F.count("*").alias("n_rows"))


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated sales to month partitions clustered by town, flat model and flat type, and read them back."""
    table = sales_table.SalesTable(
        spark, f"{create_scratch_folder(spark, 'lake')}/table"
    )
    sales_table.write_clustered(
        read_curated_sales(spark, data_dir).select(*CURATED_SALE_TYPES), table.path
    )
    return table.read()


def drop_open_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the sales in the open month."""
    return selection.drop_open_month(sales(spark, data_dir), TODAY)


def filter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sales to the closed months after the high-water mark."""
    months = selection.closed_months_after(SALES_MARK, selection.month_of(TODAY), TODAY)
    return selection.filter_months(sales(spark, data_dir), months)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the fetched rate records to dates from 2017 through the last closed month."""
    return selection.filter_date_range(
        _read_rate_records(spark, data_dir), "2017-01-01", "2023-02-28"
    )


def select_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales for an incremental load with a high-water mark of 2022-10."""
    return selection.select_increment(sales(spark, data_dir), RESALE, SALES_MARK, TODAY)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the unused fields from the fetched rate records."""
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "rate_pages"), RATES.fields, ["dataset"]
    )
    return curation.read_rate_numbers(curation.drop_columns(records))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the fetched rate records that contain a null or NaN."""
    return curation.drop_incomplete(_read_rate_records(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fetched rate records within each dataset."""
    return curation.distinct_rows(_read_rate_records(spark, data_dir))


def classify_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale's town by maturity."""
    towns = sales(spark, data_dir).select("record_id", "town")
    return curation.classify_maturity(towns, read_taxonomy(spark, data_dir))


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale's town by region."""
    towns = sales(spark, data_dir).select("record_id", "town")
    return curation.classify_region(towns, read_taxonomy(spark, data_dir))


def narrow_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the numeric sale columns to 32-bit types."""
    return curation.narrow_numerics(
        sales(spark, data_dir).select("record_id", *SALE_NUMERIC_COLUMNS),
        SALE_NUMERIC_COLUMNS,
    )


def batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last valid month and the record count of each sales pull."""
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "resale_pages"), ["month"], ["pull_id"]
    )
    return selection.batch_bounds(records, RESALE, ["pull_id"])


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid date delivered for each rates dataset."""
    return selection.latest_period(
        _read_rate_records(spark, data_dir), RATES, ["dataset"]
    )


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated raw batch of each dataset."""
    return listing.get_latest_batch(_read_batch_catalogue(spark, data_dir))


def order_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the fetched rate records by date, ascending."""
    return selection.order_by_period(_read_rate_records(spark, data_dir), RATES)


def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's month into a date."""
    return sales(spark, data_dir).select(
        "record_id", periods.parse_month(F.col("month")).alias("month")
    )


def parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched rate record's day as both the raw string and the parsed date."""
    day = periods.parse_day(F.col("end_of_day"))
    return _read_rate_records(spark, data_dir).select(
        "dataset", "end_of_day", day.alias("day")
    )


def format_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month that was open when each sale was published."""
    open_month = periods.format_month(F.col("published_at").cast("date"))
    return sales(spark, data_dir).select("record_id", open_month.alias("open_month"))


def month_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of months between each manifest entry's bounds, or null unless both are months."""
    gap = periods.month_gap(
        periods.parse_month(F.col("hi")), periods.parse_month(F.col("lo"))
    )
    return _read_manifest(spark, data_dir).select("path", gap.alias("month_gap"))


def day_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each manifest entry's bounds, or null unless both are days."""
    gap = periods.day_gap(
        periods.parse_day(F.col("hi")), periods.parse_day(F.col("lo"))
    )
    return _read_manifest(spark, data_dir).select("path", gap.alias("day_gap"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months available at the source after each dataset's high-water mark."""
    return _months_to_fetch(spark, data_dir).select(
        "dataset", F.explode("months").alias("month")
    )


def month_filter_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request filter for each monthly dataset's missing months."""
    request_filter = periods.month_filter_json(F.col("months"))
    return _months_to_fetch(spark, data_dir).select(
        "dataset", request_filter.alias("request_filter")
    )


def batch_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest entry's path and the expected path derived from its bounds."""
    expected_path = paths.batch_path(F.col("dataset"), F.col("lo"), F.col("hi"))
    return _read_manifest(spark, data_dir).select(
        "path", expected_path.alias("batch_path")
    )


def curated_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated batch path for each manifest entry."""
    return _read_manifest(spark, data_dir).select(
        "path", paths.curated_path(F.col("path")).alias("curated_path")
    )


def mark_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the high-water mark from each lake object's path, or null if the object is not in a raw batch."""
    high_water_mark = paths.mark_from_path(paths.raw_batch_of(F.col("path")))
    return read_table(spark, data_dir, "lake_objects").select(
        "path", high_water_mark.alias("mark")
    )


def has_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly datasets for which the freshness check finds new data."""
    freshness_status = freshness.has_new_months(
        read_table(spark, data_dir, "feed_probes"), _read_manifest(spark, data_dir)
    )
    return freshness_status.filter("has_new").select("dataset", "mark", "latest")


def has_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily datasets for which the freshness check finds new data."""
    freshness_status = freshness.has_new_days(
        read_table(spark, data_dir, "feed_probes"), _read_manifest(spark, data_dir)
    )
    return freshness_status.filter("has_new").select("dataset", "mark", "latest")


def curate_resale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate each dataset's fetched sales from their raw string fields."""
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "resale_pages"), RESALE.fields, ["dataset"]
    )
    return curation.curate_resale(records, read_taxonomy(spark, data_dir))


def curate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the rate records from their raw string fields, treating each pull as one batch."""
    records = pages.extract_deduplicated_records(
        read_table(spark, data_dir, "rate_pages"), RATES.fields, ["pull_id"]
    )
    return curation.curate_rates(records)


def load_resale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full source once and return the sales table. Future-dated sales are deferred to a later load."""
    lake_dir = create_scratch_folder(spark, "lake")
    incremental.load_resale(
        spark, sales(spark, data_dir), lake_dir, TODAY, read_taxonomy(spark, data_dir)
    )
    return incremental.ResaleLoad(spark, lake_dir).table.read()


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed rate documents once and return the rates table. Future-dated records are deferred."""
    lake_dir = create_scratch_folder(spark, "lake")
    documents = batches.parse_documents(
        inputs.read_archived_documents(spark, data_dir, RATES)
    )
    with cached(batches.explode_document_rows(documents, RATES.fields)) as records:
        incremental.load_rates(spark, records, lake_dir, TODAY)
    return incremental.RatesLoad(spark, lake_dir).table.read()


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean rates since 2017 from the records delivered by the paginated sources."""
    return rates.compute_rate_trend(
        _read_rate_records(spark, data_dir), "month", first=date(2017, 1, 1)
    )
