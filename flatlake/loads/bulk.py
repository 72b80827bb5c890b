"""Bulk load steps for many datasets and batches. Each step is one Spark job rather than one job per batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import Feed
from flatlake.frames import with_expensive_column
from flatlake.functions.paths import (
    batch_path,
    curated_path,
    mark_from_path,
    start_from_path,
)
from flatlake.functions.periods import to_utc
from flatlake.operators.curation import curate_rates, curate_resale
from flatlake.operators.ordering import top_n_per_group
from flatlake.operators.skew import ROWS_PER_PIECE, lookup_join
from flatlake.schemas import RATE_COLUMNS, SALE_COLUMNS
from flatlake.sinks.batches import (
    repartition_by_batch,
    write_curated_batches,
    write_raw_batches,
)
from flatlake.sinks.manifest import Manifest
from flatlake.sinks.rates_table import RatesTable
from flatlake.sources.batches import (
    count_document_rows,
    explode_document_rows,
    parse_documents,
    get_rejected_records,
)
from flatlake.sources.pages import (
    VARIANT_MAP_SCHEMA,
    parse_deduplicated_pages,
    field_text,
)
from flatlake.storage import cached, materialize
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

PULL_KEYS = ("dataset", "pull_id")


def land_pulls(pages: DataFrame, feed: Feed, lake: str) -> DataFrame:
    """Land each pull uncleaned as one raw batch, named after its minimum and maximum valid period.

    A batch's columns are the union of its records' fields. Each page becomes one document, so a large pull is
    never collected on one node. If several pulls map to the same name, only the latest is landed.
    Returns the ``path, pull_id, lo, hi, n_rows, column_names`` of the landed batches.
    """
    batches, _ = land_pages(
        parse_deduplicated_pages(pages, VARIANT_MAP_SCHEMA), feed, lake
    )
    return batches.select(
        "path",
        "pull_id",
        "lo",
        "hi",
        "n_rows",
        F.array_join("columns", ",").alias("column_names"),
    )


def land_pages(
    parsed_pages: DataFrame, feed: Feed, lake: str
) -> tuple[DataFrame, DataFrame]:
    """Land pages parsed with ``VARIANT_MAP_SCHEMA``. Return the batches and documents (``dataset, path, body``)."""
    parsed_pages = materialize(
        parsed_pages.select(*PULL_KEYS, "page_offset", "records")
    ).filter(F.size("records") > 0)
    batches = materialize(_describe_pulls(parsed_pages, feed))

    pages_per_salt = max(ROWS_PER_PIECE // feed.page_size, 1)
    batch_pages = lookup_join(
        parsed_pages,
        batches,
        PULL_KEYS,
        spread_by="page_offset",
        rows_per_piece=pages_per_salt,
    )
    data = F.transform(
        "records",
        lambda record: F.transform(
            "columns", lambda name: F.try_element_at(record, name)
        ),
    )
    body = F.to_json(F.struct("columns", data.alias("data")))
    # Serialize before sampling and shuffling: a page is several times smaller as JSON text than as variants.
    documents = materialize(
        batch_pages.select("dataset", "path", "page_offset", body.alias("body"))
    )
    write_raw_batches(
        repartition_by_batch(documents, "path", "page_offset"),
        batches.select("path"),
        lake,
    )
    return batches, documents.drop("page_offset")


def _describe_pulls(parsed_pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the period bounds, row count, columns and path of each pull to land."""
    raw_periods = F.transform(
        "records", lambda record: field_text(record, feed.period_field)
    )
    periods = F.transform(
        F.array_distinct(raw_periods), lambda period: feed.valid(period)
    )
    field_names = F.array_distinct(
        F.flatten(F.transform(F.array_compact("records"), F.map_keys))
    )
    page_stats = with_expensive_column(parsed_pages, "periods", periods).select(
        *PULL_KEYS,
        F.array_min("periods").alias("lo"),
        F.array_max("periods").alias("hi"),
        F.size("records").alias("n_rows"),
        field_names.alias("names"),
    )
    pulls = (
        page_stats.select("*", F.posexplode_outer("names").alias("index", "name"))
        .groupBy(*PULL_KEYS)
        .agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.sum(F.when(F.col("index") > 0, 0).otherwise(F.col("n_rows"))).alias(
                "n_rows"
            ),
            F.sort_array(F.collect_set("name")).alias("columns"),
        )
        .filter(F.col("lo").isNotNull())
        .withColumn("path", batch_path(F.col("dataset"), F.col("lo"), F.col("hi")))
    )
    return top_n_per_group(pulls, 1, "_rank", ["path"], [F.desc("pull_id")]).drop(
        "_rank"
    )


def transform_resale_batches(
    documents: DataFrame,
    lake: str,
    rejected_path: str,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> None:
    """Write a curated batch for each ``path`` in the sales documents, and quarantine malformed input."""
    _transform(
        documents,
        SALE_COLUMNS,
        partial(curate_resale, taxonomy=taxonomy),
        lake,
        rejected_path,
    )


def transform_rate_batches(documents: DataFrame, lake: str, rejected_path: str) -> None:
    """Write a curated batch for each ``path`` in the rates documents, and quarantine malformed input.

    Deduplication is per batch, so a boundary day appears in both of its batches.
    """

    def curate(rates: DataFrame) -> DataFrame:
        return repartition_by_batch(curate_rates(rates), "curated_path", "end_of_day")

    _transform(documents, RATE_COLUMNS, curate, lake, rejected_path)


def _transform(
    documents: DataFrame,
    fields: Sequence[str],
    curate: Callable[[DataFrame], DataFrame],
    lake: str,
    rejected_path: str,
) -> None:
    parsed = parse_documents(documents.select("path", "body"))
    # Caching would build in-memory blocks of thousands of documents; materializing writes them row by row.
    parsed = materialize(
        parsed.withColumn("body", F.when(~F.col("readable"), F.col("body")))
    )
    quarantine_rejects(parsed, rejected_path)
    parsed_with_paths = parsed.withColumn("curated_path", curated_path(F.col("path")))
    rows = explode_document_rows(parsed_with_paths, fields, ["curated_path"])
    write_curated_batches(curate(rows), parsed_with_paths.select("curated_path"), lake)


def quarantine_rejects(parsed: DataFrame, rejected_path: str) -> None:
    """Append malformed documents and rows to the rejected records table."""
    rejected = get_rejected_records(parsed).withColumn(
        "rejected_at", to_utc(F.current_timestamp())
    )
    rejected.hint("rebalance").write.mode("append").parquet(rejected_path)


class LandedRatesLoad:
    """Loads the landed rates batches of all datasets into one table with a ``dataset`` column."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = RatesTable(spark, f"{folder}/table", {"dataset": "string"})
        self.manifest = Manifest(spark, f"{folder}/manifest")

    def run(self, documents: DataFrame) -> None:
        """Load the batches missing from the manifest, then record them in it."""
        entries = self.write_table(documents)
        if not entries.isEmpty():
            self.manifest.record(entries)

    def write_table(self, documents: DataFrame) -> DataFrame:
        """Append new rows from pending batches and return their uncommitted manifest entries.

        A batch with a malformed document gets no entry: the watermark must not advance past days that were not loaded.
        """
        pending = documents.join(
            self.manifest.read().select("path").distinct(), "path", "left_anti"
        )
        with cached(
            parse_documents(pending.select("dataset", "path", "body")).drop("body")
        ) as parsed:
            entries = materialize(
                parsed.groupBy("dataset", "path").agg(
                    F.bool_and("readable").alias("readable"),
                    F.sum(F.when(F.col("readable"), count_document_rows())).alias(
                        "n_rows"
                    ),
                )
            )
            if not entries.filter(F.col("n_rows") > 0).isEmpty():
                self.table.append_new(
                    curate_rates(
                        explode_document_rows(parsed, RATE_COLUMNS, ["dataset"])
                    ),
                    ["dataset"],
                )
        path = F.col("path")
        return entries.filter("readable").withColumns(
            {"lo": start_from_path(path), "hi": mark_from_path(path)}
        )
