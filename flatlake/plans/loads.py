"""Load jobs, each run against its own isolated lake."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.analytics.prices import price_summary
from flatlake.feeds import RATES, RESALE
from flatlake.frames import create_small_df
from flatlake.functions.periods import utc_timestamp_literal
from flatlake.loads import bulk, maintenance
from flatlake.loads.added_fields import AddedField
from flatlake.loads.audited import AuditedSalesLoad
from flatlake.loads.current_rates import CurrentRates
from flatlake.loads.incremental import (
    SKIPPED,
    DatasetLoad,
    LoadReport,
    RatesLoad,
    ResaleLoad,
)
from flatlake.loads.refresh import refresh
from flatlake.loads.takeover import take_over_rates
from flatlake.operators.curation import curate_rates
from flatlake.operators.skew import lookup_join
from flatlake.plans import inputs
from flatlake.plans.inputs import NEW_YEAR, TODAY
from flatlake.schemas import CURATED_RATE_TYPES, CURATED_SALE_TYPES, RATE_COLUMNS, ddl
from flatlake.sinks.sales_table import SalesTable
from flatlake.sources.batches import scan_curated_batches, scan_raw_batches
from flatlake.sources.pages import (
    VARIANT_MAP_SCHEMA,
    parse_deduplicated_pages,
    extract_deduplicated_records,
    extract_raw_records,
)
from flatlake.sources.snapshots import restore_snapshot, snapshot_dates
from flatlake.sources.tables import read_table, read_taxonomy
from flatlake.storage import cached, move, create_scratch_folder


def _run_load(load: DatasetLoad, records: DataFrame, day: date) -> LoadReport:
    """These plans read a fixed schema, and take the source as it is: a future-dated record is loaded at once."""
    return load.run(load.feed.select_fields(records), day, defer_future=False)


def resale_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate sales: parse the month, classify each town by maturity and region, and downcast numeric columns."""
    return inputs.read_curated_sales(spark, data_dir).drop("published_at")


def rates_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate rates: drop unused fields and incomplete records, deduplicate, parse the day and downcast numerics."""
    return curate_rates(read_table(spark, data_dir, "rates_raw"))


def resale_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest CSV snapshot into an empty lake and return the sales table."""
    lake = create_scratch_folder(spark, "lake")
    archive = read_table(spark, data_dir, "snapshot_lines")
    _, snapshot_date = snapshot_dates(archive)
    snapshot = restore_snapshot(
        archive, snapshot_date, create_scratch_folder(spark, "snapshot")
    )
    load = ResaleLoad(
        spark, lake, taxonomy=read_taxonomy(spark, data_dir), snapshot=snapshot
    )
    _run_load(load, snapshot.sales, snapshot_date or TODAY)
    return load.table.read()


def resale_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load closed months after the 2022-10 watermark from the paginated source and return the sales table."""
    watermark = "2022-10"
    load = ResaleLoad(
        spark,
        create_scratch_folder(spark, "lake"),
        taxonomy=read_taxonomy(spark, data_dir),
    )
    with cached(
        extract_deduplicated_records(
            read_table(spark, data_dir, "resale_pages"), RESALE.fields
        )
    ) as records:
        load.adopt(records.filter(RESALE.record_period() <= watermark), watermark)
        _run_load(load, records, date(2023, 3, 2))
    return load.table.read()


def resale_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales load twice, from the oldest snapshot and then from pages, and summarize the table's prices."""
    archive = read_table(spark, data_dir, "snapshot_lines")
    snapshot_date, _ = snapshot_dates(archive)
    snapshot = restore_snapshot(
        archive, snapshot_date, create_scratch_folder(spark, "snapshot")
    )
    lake = create_scratch_folder(spark, "lake")
    taxonomy = read_taxonomy(spark, data_dir)
    with cached(
        extract_deduplicated_records(
            read_table(spark, data_dir, "resale_pages"), RESALE.fields
        )
    ) as records:
        for run_no, run_day in enumerate([snapshot_date or TODAY, TODAY], start=1):
            load = ResaleLoad(
                spark, lake, run_no=run_no, taxonomy=taxonomy, snapshot=snapshot
            )
            _run_load(load, records, run_day)
    return price_summary(
        load.table.read(), ["month", "region", "maturity", "run_no"]
    ).drop("min_price", "max_price")


def rates_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rates from the paginated source into an empty lake and return the rates table."""
    load = RatesLoad(spark, create_scratch_folder(spark, "lake"))
    with cached(
        extract_deduplicated_records(
            read_table(spark, data_dir, "rate_pages"), RATES.fields
        )
    ) as records:
        _run_load(load, records, TODAY)
    return load.table.read()


def rates_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rates fetched before 2023, then resume from the watermark without duplicating the boundary day."""
    lake = create_scratch_folder(spark, "lake")
    initial_load, incremental_load = (
        RatesLoad(spark, lake, run_no=run_no) for run_no in (1, 2)
    )
    with cached(
        extract_deduplicated_records(
            read_table(spark, data_dir, "rate_pages"), RATES.fields, ["fetched_at"]
        )
    ) as records:
        _run_load(
            initial_load,
            records.filter(F.col("fetched_at") < utc_timestamp_literal(NEW_YEAR)),
            NEW_YEAR.date(),
        )
        _run_load(incremental_load, records, TODAY)
    return incremental_load.table.read()


def _run_on_schedule(
    load: DatasetLoad,
    read_source_as_of: Callable[[datetime], DataFrame],
    run_times: Sequence[datetime],
) -> Iterator[tuple[date, LoadReport, int, int]]:
    """Run the load at each scheduled time, yielding its date, report and table row counts before and after."""
    n_after = 0
    for run_time in run_times:
        report = _run_load(load, read_source_as_of(run_time), run_time.date())
        n_before = n_after
        n_after = load.table.read().count() if report.path else n_after
        yield run_time.date(), report, n_before, n_after


def resale_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly load on a schedule with a no-op run, a missed month and a year boundary; report each run."""
    run_times = [
        datetime(*day, 12)
        for day in [
            (2022, 11, 2),
            (2022, 11, 3),
            (2023, 1, 2),
            (2023, 2, 2),
            (2023, 3, 2),
        ]
    ]
    load = ResaleLoad(
        spark,
        create_scratch_folder(spark, "lake"),
        taxonomy=read_taxonomy(spark, data_dir),
    )
    runs = _run_on_schedule(
        load, partial(inputs.sales_seen_at, inputs.sales(spark, data_dir)), run_times
    )
    rows = [
        (
            day,
            run.action if run.path else SKIPPED,
            run.lo,
            run.hi,
            run.n_extracted,
            n_after,
        )
        for day, run, _, n_after in runs
    ]
    schema = "run_day date, action string, lo string, hi string, n_loaded bigint, n_table bigint"
    return create_small_df(spark, rows, schema)


def rates_scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load over a holiday week, backfilling initially incomplete days, and report each run."""
    run_times = [datetime(2022, 12, 30) + timedelta(days=days) for days in range(8)]
    load = RatesLoad(spark, create_scratch_folder(spark, "lake"))
    runs = _run_on_schedule(
        load,
        partial(inputs.rates_seen_at, read_table(spark, data_dir, "rates_raw")),
        run_times,
    )
    rows = [
        (day, run.action, run.mark, run.n_extracted, n_after - n_before, n_after)
        for day, run, n_before, n_after in runs
    ]
    schema = "run_day date, action string, mark string, n_extracted bigint, n_appended bigint, n_table bigint"
    return create_small_df(spark, rows, schema)


def resale_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a sales load interrupted between its table write and manifest commit, and return the table."""
    source = inputs.sales(spark, data_dir)
    create_load = partial(
        ResaleLoad,
        spark,
        create_scratch_folder(spark, "lake"),
        taxonomy=read_taxonomy(spark, data_dir),
    )
    first_run_at = datetime(2022, 11, 2, 12)
    interrupted_at = datetime(2023, 2, 2, 12)
    restarted_at = datetime(2023, 3, 2, 12)
    _run_load(
        create_load(), inputs.sales_seen_at(source, first_run_at), first_run_at.date()
    )
    create_load().write_table(
        inputs.sales_seen_at(source, interrupted_at),
        interrupted_at.date(),
        defer_future=False,
    )
    restarted_load = create_load()
    _run_load(
        restarted_load, inputs.sales_seen_at(source, restarted_at), restarted_at.date()
    )
    return restarted_load.table.read()


def rates_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a load that appended landed rates without recording them as loaded, and return the table."""
    lake = create_scratch_folder(spark, "lake")
    documents = inputs.read_archived_documents(spark, data_dir, RATES)
    bulk.LandedRatesLoad(spark, lake).write_table(
        documents.filter(F.col("landed_at") < utc_timestamp_literal(NEW_YEAR))
    )
    restarted_load = bulk.LandedRatesLoad(spark, lake)
    restarted_load.run(documents)
    return restarted_load.table.read().select("dataset", *RATE_COLUMNS)


def refresh_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both tables twice on the same day and report each call; the second is a no-op."""
    lake = create_scratch_folder(spark, "lake")
    taxonomy = read_taxonomy(spark, data_dir)
    sources = inputs.sales(spark, data_dir), read_table(spark, data_dir, "rates_raw")
    rows = [
        (
            call_no,
            report.dataset,
            report.action,
            report.mark,
            report.n_extracted,
            n_table,
        )
        for call_no in (1, 2)
        for report, n_table, _ in refresh(
            spark, *sources, lake, TODAY, taxonomy, defer_future=False
        )
    ]
    schema = "call_no int, dataset string, action string, mark string, n_extracted bigint, n_table bigint"
    return create_small_df(spark, rows, schema)


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each paginated sales extract as one raw batch, without cleaning, and list the batches."""
    return bulk.land_pulls(
        read_table(spark, data_dir, "resale_pages"),
        RESALE,
        create_scratch_folder(spark, "lake"),
    )


def resale_transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each raw sales batch into a curated Parquet batch and return the curated rows."""
    lake = inputs.restore_documents(
        inputs.read_archived_documents(spark, data_dir, RESALE)
    )
    raw_batches = scan_raw_batches(spark, lake, whole_files=True)
    bulk.transform_resale_batches(
        raw_batches, lake, f"{lake}/_rejected", read_taxonomy(spark, data_dir)
    )
    return scan_curated_batches(spark, lake, ddl(CURATED_SALE_TYPES))


def rates_transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each raw rates batch into a curated Parquet batch and return the curated rows."""
    lake = inputs.restore_documents(
        inputs.read_archived_documents(spark, data_dir, RATES)
    )
    bulk.transform_rate_batches(
        scan_raw_batches(spark, lake, whole_files=True), lake, f"{lake}/_rejected"
    )
    return scan_curated_batches(spark, lake, ddl(CURATED_RATE_TYPES))


def resale_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sales table using only the raw zone and report each month's source batch."""
    taxonomy = read_taxonomy(spark, data_dir)
    table = SalesTable(
        spark, f"{create_scratch_folder(spark, 'lake')}/table", {"dataset": "string"}
    )
    source_batches = maintenance.rebuild_from_raw(
        table, inputs.read_archived_documents(spark, data_dir, RESALE), taxonomy
    )
    monthly_counts = (
        table.read()
        .groupBy("dataset", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~taxonomy.knows(F.col("town"))).alias("n_uncategorized"),
        )
    )
    return monthly_counts.join(source_batches, ["dataset", "month"]).select(
        "dataset", "month", "source_path", "n_rows", "n_superseded", "n_uncategorized"
    )


def resale_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving sales into a table loaded on 2023-01-02, overwriting only the changed months."""
    source = inputs.sales(spark, data_dir)
    load = ResaleLoad(
        spark,
        create_scratch_folder(spark, "lake"),
        taxonomy=read_taxonomy(spark, data_dir),
    )
    initial_sales = inputs.sales_seen_at(source, datetime(2023, 1, 2, 12)).filter(
        RESALE.record_period() < "2023-01"
    )
    load.adopt(initial_sales, "2022-12")
    actions = maintenance.backfill_months(load, RESALE.select_fields(source), TODAY)
    summary = price_summary(load.table.read(), ["month"]).select(
        "month", F.col("n_sales").alias("n_after"), "mean_price"
    )
    return actions.join(summary, "month")


def resale_recover_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and backfill, recover the table and watermark using only the raw zone, resume, and summarize prices."""
    source = inputs.sales(spark, data_dir)
    taxonomy = read_taxonomy(spark, data_dir)
    month = RESALE.record_period()
    fetched_on = AddedField("fetched_on", "fetched_on", "date")
    original_load, recovery_load = (
        ResaleLoad(
            spark,
            create_scratch_folder(spark, "lake"),
            taxonomy=taxonomy,
            added_fields=[fetched_on],
        )
        for _ in range(2)
    )

    def get_sales_as_of(day: date) -> DataFrame:
        published_sales = inputs.sales_seen_at(
            source, datetime(day.year, day.month, day.day, 12)
        )
        return RESALE.select_fields(published_sales).withColumn(
            fetched_on.field, F.lit(day)
        )

    first_day = date(2022, 11, 2)
    backfill_day = date(2022, 12, 20)
    first_report = original_load.run(get_sales_as_of(first_day), first_day)
    maintenance.backfill_months(
        original_load,
        get_sales_as_of(backfill_day).filter(month <= first_report.mark),
        backfill_day,
    )
    if first_report.path is not None:
        move(spark, f"{original_load.folder}/raw", f"{recovery_load.folder}/raw")
    maintenance.recover_sales(recovery_load, backfill_day)
    for day in (TODAY, date(2023, 4, 2)):
        recovery_load.run(get_sales_as_of(day).filter(month.isNotNull()), day)
    return price_summary(
        recovery_load.table.read(), ["month", "region", "fetched_on"]
    ).drop("min_price", "max_price")


def resale_add_fields_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load paginated sales in two runs, then add source ID and estate code columns backfilled from the raw zone."""
    load = ResaleLoad(
        spark,
        create_scratch_folder(spark, "lake"),
        taxonomy=read_taxonomy(spark, data_dir),
    )
    pages = parse_deduplicated_pages(
        read_table(spark, data_dir, "resale_pages"), VARIANT_MAP_SCHEMA
    )
    with cached(
        extract_raw_records(pages, RESALE).filter(RESALE.record_period().isNotNull())
    ) as records:
        for day in (date(2022, 11, 2), date(2023, 3, 2)):
            load.run(records, day)
    fields = [
        AddedField("_id", "source_id", "bigint"),
        AddedField("estate_code", "estate_code", "string"),
    ]
    return maintenance.add_fields(load, fields).read()


def resale_audit_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each dataset's months from complete extracts, stopping its watermark before the first gap."""
    lake = create_scratch_folder(spark, "lake")
    sales_folder = create_scratch_folder(spark, "sales")
    load = AuditedSalesLoad(spark, lake, sales_folder, read_taxonomy(spark, data_dir))
    load.run(read_table(spark, data_dir, "resale_pages"), TODAY)
    return load.report()


def rates_lake_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rates datasets from raw files without a manifest, infer watermarks from file names, and catch up."""
    archived = inputs.read_archived_documents(spark, data_dir, RATES)
    lake = inputs.restore_documents(archived)
    # Restored files have new timestamps, so take the original landing times from the archive.
    landing_times = archived.select("path", "dataset", "landed_at")
    documents = lookup_join(
        scan_raw_batches(spark, lake, whole_files=True),
        landing_times,
        ["path"],
        spread_by="body",
    )
    return take_over_rates(
        documents,
        read_table(spark, data_dir, "rates_raw"),
        lake,
        create_scratch_folder(spark, "rates"),
    )


def resale_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales in three batches, compact the table and report its clustering layout."""
    table = SalesTable(spark, f"{create_scratch_folder(spark, 'lake')}/table")
    curated = inputs.read_curated_sales(spark, data_dir)
    since_2021, since_2022 = (
        F.col("published_at") >= utc_timestamp_literal(datetime(year, 1, 1))
        for year in (2021, 2022)
    )
    for is_in_batch in (~since_2021, since_2021 & ~since_2022, since_2022):
        table.append(curated.filter(is_in_batch))
    table.compact()
    return maintenance.cluster_layout(table)


def rates_upsert_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rate pages in two batches into a table with one current row per dataset and day."""
    table = CurrentRates(spark, create_scratch_folder(spark, "rates"))
    pages = read_table(spark, data_dir, "rate_pages")
    is_in_first_batch = F.col("fetched_at") < utc_timestamp_literal(NEW_YEAR)
    table.merge(pages.filter(is_in_first_batch))
    table.merge(pages.filter(~is_in_first_batch))
    return table.read()
