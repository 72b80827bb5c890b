"""Load flat resales and overnight rates into a lake, maintain its tables, and run reports."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from urllib.parse import urldefrag

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.analytics.prices import price_summary
from flatlake.analytics.rates import compute_rate_trend
from flatlake.analytics.views import build_monthly_view
from flatlake.feeds import RATES, RESALE
from flatlake.loads.added_fields import AddedField
from flatlake.loads.incremental import DatasetLoad, RatesLoad, ResaleLoad
from flatlake.loads.maintenance import (
    add_fields,
    backfill_months,
    backfill_rates,
    recover_rates,
    recover_sales,
)
from flatlake.loads.refresh import refresh
from flatlake.monitoring.lake import compare_marks
from flatlake.plans import catalogue
from flatlake.session import create_session
from flatlake.sources.base import ParquetSource, Source
from flatlake.sources.listing import list_objects
from flatlake.sources.remote import PageClient, RemoteSource
from flatlake.sources.snapshots import Snapshot, scan_csv_snapshot
from flatlake.sources.tables import read_taxonomy
from flatlake.storage import exists
from flatlake.streaming.ingest import RatesAppend, SalesIngest
from flatlake.streaming.loads import DatasetMarks, LoadDelays
from flatlake.streaming.summaries import PriceSummary, PublicationVolume, RecordPrices
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# A command returns the exit status; None means success.
Command = Callable[[SparkSession, argparse.Namespace], int | None]

SOURCE_HELP = "a Parquet path, or a paged service as http(s)://<endpoint>#<resource id>"
OUTPUT_HELP = "a new folder for the whole result, as Parquet"

# Results can be arbitrarily large, so only a preview is printed. Use --output to write the full result.
PREVIEW_ROWS = 100

STREAM_JOBS = {
    "resale_ingest": SalesIngest,
    "rates_append": RatesAppend,
    "price_summary": PriceSummary,
    "publication_volume": PublicationVolume,
    "record_prices": RecordPrices,
    "dataset_marks": DatasetMarks,
    "landing_to_load": LoadDelays,
}
JOBS_WITH_TAXONOMY = (SalesIngest, PriceSummary, PublicationVolume)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command is None:
        _print_plans()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatlake").setLevel(logging.INFO)
    return options.command(create_session(options.local), options) or 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatlake", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, without spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    lake_args, dataset_args, kind_args, taxonomy_args, as_of_args, extract_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    filter_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    filter_args.add_argument(
        "--where",
        default="true",
        help="an SQL condition on the sales, as in \"town = 'BEDOK'\"",
    )
    output_args.add_argument("--output", help=OUTPUT_HELP)
    lake_args.add_argument("--lake", required=True, help="the lake's root folder")
    dataset_args.add_argument(
        "--dataset", help="the dataset's folder in the lake (default: resale or rates)"
    )
    kind_args.add_argument("kind", choices=[RESALE.kind, RATES.kind])
    taxonomy_args.add_argument(
        "--taxonomy",
        help="Parquet rules of town, maturity and region (default: built in)",
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    extract_args.add_argument(
        "--snapshot", help="CSV files of the whole sales history, read by a first load"
    )
    extract_args.add_argument(
        "--load-future",
        action="store_true",
        help="let future-dated records move the mark",
    )
    extract_args.add_argument(
        "--max-parallel", type=int, help="the most simultaneous requests to a service"
    )

    refresh_parser = add_command(
        "refresh", _refresh, lake_args, taxonomy_args, as_of_args, extract_args
    )
    refresh_parser.add_argument("--resale", required=True, help=SOURCE_HELP)
    refresh_parser.add_argument("--rates", required=True, help=SOURCE_HELP)
    add_command(
        "load",
        _load,
        kind_args,
        lake_args,
        dataset_args,
        taxonomy_args,
        as_of_args,
        extract_args,
    ).add_argument("source", help=SOURCE_HELP)
    add_command(
        "backfill",
        _backfill,
        kind_args,
        lake_args,
        dataset_args,
        taxonomy_args,
        as_of_args,
    ).add_argument("source", help="all records, as Parquet")
    add_command(
        "rebuild",
        _rebuild,
        kind_args,
        lake_args,
        dataset_args,
        taxonomy_args,
        as_of_args,
    )
    add_field_parser = add_command(
        "add-field", _add_field, lake_args, dataset_args, taxonomy_args
    )
    add_field_parser.add_argument("field", help="the field's name at the source")
    add_field_parser.add_argument(
        "--column", help="its name in the table (default: the same)"
    )
    add_field_parser.add_argument(
        "--type", default="string", help="its Spark type (default: string)"
    )
    add_command("compact", _compact, lake_args, dataset_args).add_argument(
        "--months", nargs="+", type=_parse_month, help="default: all"
    )
    add_command("status", _show_status, kind_args, lake_args, dataset_args)
    add_command("publish", _publish, kind_args, lake_args, dataset_args).add_argument(
        "name", help="the table's name in the catalog"
    )
    prices_parser = add_command(
        "prices", _show_prices, lake_args, dataset_args, filter_args, output_args
    )
    prices_parser.add_argument(
        "--by", nargs="*", default=["month"], metavar="COLUMN", help="default: month"
    )
    trend_parser = add_command(
        "trend", _show_trend, lake_args, dataset_args, output_args
    )
    trend_parser.add_argument("--by", choices=["day", "month"], default="month")
    trend_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        help="the first day (default: from the start)",
    )
    trend_parser.add_argument(
        "--last", type=date.fromisoformat, help="the last day (default: to the end)"
    )
    view_parser = add_command("view", _show_view, lake_args, filter_args, output_args)
    view_parser.add_argument(
        "--by", default="region", metavar="COLUMN", help="default: region"
    )
    view_parser.add_argument(
        "--first", type=_parse_month, help="the first month (default: from the start)"
    )
    view_parser.add_argument(
        "--last", type=_parse_month, help="the last month (default: to the end)"
    )
    stream_parser = add_command("stream", _stream, taxonomy_args, output_args)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of the input tables, where files arrive",
    )
    stream_parser.add_argument(
        "--folder",
        required=True,
        help="the job's own folder, for its checkpoint and result",
    )
    stream_parser.add_argument(
        "--every",
        help="the pause between micro-batches, as in '1 minute' (default: catch up and end)",
    )
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "plan",
        choices=catalogue.get_all_plans(),
        metavar="PLAN",
        help="a name that 'list' prints",
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    subparsers.add_parser(
        "list", help="List the ready-made jobs and reports."
    ).set_defaults(command=None)
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally load both tables. Attempts both loads and exits with an error if either fails."""
    sources = (
        _create_source(spark, uri, options) for uri in (options.resale, options.rates)
    )
    taxonomy = _load_taxonomy(spark, options)
    snapshot = _load_snapshot(spark, options)
    results = refresh(
        spark,
        *sources,
        options.lake,
        options.as_of,
        taxonomy,
        snapshot,
        not options.load_future,
    )
    for result in results:
        print(json.dumps(asdict(result.report) | {"n_table": result.n_table}))
    return int(any(result.error is not None for result in results))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load one dataset's table."""
    if options.kind == RESALE.kind:
        taxonomy = _load_taxonomy(spark, options)
        snapshot = _load_snapshot(spark, options)
        load = ResaleLoad(
            spark, options.lake, options.dataset, taxonomy=taxonomy, snapshot=snapshot
        )
    else:
        load = RatesLoad(spark, options.lake, options.dataset)
    report = load.run(
        _create_source(spark, options.source, options),
        options.as_of,
        not options.load_future,
    )
    print(json.dumps(asdict(report)))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill late data behind the high-water mark: reload months with new sales, or append revised rates."""
    source_df = spark.read.parquet(options.source)
    if options.kind == RESALE.kind:
        report_df = backfill_months(
            _create_resale_load(spark, options), source_df, options.as_of
        )
        _show_all(report_df.filter("action <> 'kept'").orderBy("month"))
    else:
        backfill_rates(
            RatesLoad(spark, options.lake, options.dataset), source_df, options.as_of
        )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a table and its manifest from the raw zone so that incremental loads can resume."""
    if options.kind == RESALE.kind:
        _show_all(
            recover_sales(_create_resale_load(spark, options), options.as_of).orderBy(
                "month"
            )
        )
    else:
        recover_rates(RatesLoad(spark, options.lake, options.dataset), options.as_of)


def _add_field(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a source field to the sales table and backfill its full history without refetching."""
    add_fields(
        _create_resale_load(spark, options),
        [AddedField(options.field, options.column or options.field, options.type)],
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact monthly partitions of the sales table into a few clustered files."""
    ResaleLoad(spark, options.lake, options.dataset).table.compact(options.months)


def _show_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare a dataset's latest raw batch with the high-water mark of its completed loads."""
    load = _open(spark, options)
    compare_marks(
        list_objects(spark, load.lake, f"{load.dataset}/raw"), load.manifest.read()
    ).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register or refresh a dataset's table in the catalog for SQL clients and dashboards."""
    _open(spark, options).table.register(options.name)


def _show_prices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the count and the minimum, mean and maximum price of loaded sales, grouped by any columns."""
    sales_df = (
        ResaleLoad(spark, options.lake, options.dataset)
        .table.read()
        .filter(options.where)
    )
    summary_df = price_summary(sales_df, options.by)
    _output_result(
        summary_df.orderBy(*options.by) if options.by else summary_df, options
    )


def _show_trend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show daily or monthly averages of the loaded rates."""
    rates_df = RatesLoad(spark, options.lake, options.dataset).table.read()
    trend_df = compute_rate_trend(rates_df, options.by, options.first, options.last)
    _output_result(trend_df.orderBy(trend_df.columns[0]), options)


def _show_view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show monthly sale prices grouped by one column and joined with each month's rates."""
    view_df = build_monthly_view(
        spark,
        options.lake,
        options.by,
        options.first,
        options.last,
        F.expr(options.where),
    )
    _output_result(view_df.orderBy("month", "group_value"), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a streaming job or resume from its checkpoint. A taxonomy in --data-dir overrides the built-in one."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = {}
    if job_class in JOBS_WITH_TAXONOMY:
        use_data_dir_taxonomy = not options.taxonomy and exists(
            spark, f"{options.data_dir}/town_taxonomy.parquet"
        )
        job_kwargs["taxonomy"] = (
            read_taxonomy(spark, options.data_dir)
            if use_data_dir_taxonomy
            else _load_taxonomy(spark, options)
        )
    job = job_class(spark, options.folder, **job_kwargs)
    job.start(
        *job.open_inputs(options.data_dir), every=options.every
    ).awaitTermination()
    _output_result(job.read(), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined job or report on a directory of input tables."""
    _output_result(
        catalogue.get_all_plans()[options.plan](spark, options.data_dir), options
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        result_df.show(PREVIEW_ROWS)
    else:
        result_df.write.parquet(options.output)


def _show_all(report_df: DataFrame) -> None:
    """Print every row of a report that has one row per month."""
    report_df.show(report_df.count(), truncate=False)


def _print_plans() -> None:
    for topic in catalogue.TOPICS:
        print(f"{catalogue.topic_name(topic)}: {topic.__doc__}")
        for name, plan in catalogue.get_topic_plans(topic).items():
            print(f"  {name:30} {plan.__doc__}")


def _open(spark: SparkSession, options: argparse.Namespace) -> DatasetLoad:
    load_class = ResaleLoad if options.kind == RESALE.kind else RatesLoad
    return load_class(spark, options.lake, options.dataset)


def _create_resale_load(spark: SparkSession, options: argparse.Namespace) -> ResaleLoad:
    return ResaleLoad(
        spark, options.lake, options.dataset, taxonomy=_load_taxonomy(spark, options)
    )


def _create_source(
    spark: SparkSession, uri: str, options: argparse.Namespace
) -> Source:
    if not uri.startswith(("http://", "https://")):
        return ParquetSource(spark, uri)
    endpoint, resource_id = urldefrag(uri)
    if not resource_id:
        raise SystemExit(
            f"Name the resource after a '#', as in {endpoint}#<resource id>."
        )
    return RemoteSource(
        spark, endpoint, resource_id, PageClient(max_parallel=options.max_parallel)
    )


def _load_snapshot(spark: SparkSession, options: argparse.Namespace) -> Snapshot | None:
    return scan_csv_snapshot(spark, options.snapshot) if options.snapshot else None


def _load_taxonomy(spark: SparkSession, options: argparse.Namespace) -> Taxonomy:
    return (
        Taxonomy.from_frame(spark.read.parquet(options.taxonomy))
        if options.taxonomy
        else DEFAULT_TAXONOMY
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
