"""Bulk load of sales pages across all datasets, publishing only pulls that pass completeness checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlake.feeds import RESALE
from flatlake.functions.periods import format_month, month_gap, parse_month
from flatlake.loads.bulk import PULL_KEYS, land_pages, transform_resale_batches
from flatlake.operators.curation import curate_resale
from flatlake.operators.skew import lookup_join
from flatlake.schemas import SALE_COLUMNS
from flatlake.sinks.keyed_table import KeyedTable
from flatlake.sinks.sales_table import SalesTable, in_months
from flatlake.sources.batches import explode_document_rows, parse_documents
from flatlake.sources.pages import (
    VARIANT_MAP_SCHEMA,
    parse_deduplicated_pages,
    field_text,
)
from flatlake.storage import exists, materialize, spooled
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

DATASET_MONTH_KEYS = ["dataset", "month"]


class AuditedSalesLoad:
    """Publishes, for each dataset and month, the records of the latest valid pull that requested it.

    A pull is valid if its record count and distinct id count both match the total on its first page. Batches go to
    each dataset's zones in the ``lake``. The shared table, watermarks and quarantined pages go to ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        folder: str,
        taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    ):
        self.spark = spark
        self.lake = lake
        self.folder = folder
        self.taxonomy = taxonomy
        self.table = SalesTable(spark, f"{folder}/table", {"dataset": "string"})
        self.marks = KeyedTable(
            spark, f"{folder}/marks", "dataset string, mark string", ["dataset"]
        )
        self.months = KeyedTable(
            spark,
            f"{folder}/months",
            "dataset string, month date, pull_id bigint",
            DATASET_MONTH_KEYS,
        )

    def run(self, pages: DataFrame, as_of: date) -> None:
        """Idempotently load the months closed on ``as_of``. ``pages`` must include every page of its pulls."""
        parsed_pages = materialize(
            parse_deduplicated_pages(pages, VARIANT_MAP_SCHEMA).select(
                *PULL_KEYS, "page_offset", "total", "records"
            )
        )
        pulls = materialize(_validate_pulls(pages, parsed_pages))
        self._quarantine(pages, pulls.filter(F.col("reason").isNotNull()))

        stored_months = self.months.read()
        previous_pulls = stored_months.select(
            *DATASET_MONTH_KEYS, F.struct("pull_id").alias("old")
        )
        is_newer = F.col("old").isNull() | (F.struct("pull_id") > F.col("old"))
        latest_pulls = _select_latest_valid_pulls(pages, pulls, as_of)
        changed_months = materialize(
            latest_pulls.join(previous_pulls, DATASET_MONTH_KEYS, "left")
            .filter(is_newer)
            .drop("old")
        )
        if not changed_months.isEmpty():
            self._publish(
                parsed_pages, changed_months.filter(F.col("pull_id").isNotNull())
            )
            # Upsert the months last, so that the next run retries everything if this one fails earlier.
            self.marks.replace(
                _marks(
                    stored_months.join(
                        changed_months, DATASET_MONTH_KEYS, "left_anti"
                    ).unionByName(changed_months)
                )
            )
            self.months.upsert(changed_months)

    def report(self) -> DataFrame:
        """Return the ``pull_id`` (null: refetch), ``n_published`` and watermark per requested dataset and month."""
        counts = (
            self.table.read()
            .groupBy(*DATASET_MONTH_KEYS)
            .agg(F.count("*").alias("n_published"))
        )
        months = (
            self.months.read()
            .join(counts, DATASET_MONTH_KEYS, "left")
            .fillna({"n_published": 0})
        )
        return months.join(self.marks.read(), "dataset")

    def _quarantine(self, pages: DataFrame, invalid_pulls: DataFrame) -> None:
        path = f"{self.folder}/quarantined"
        rejected_pages = lookup_join(
            pages, invalid_pulls, PULL_KEYS, spread_by="page_id"
        )
        if exists(self.spark, path):
            rejected_pages = rejected_pages.join(
                self.spark.read.parquet(path).select("page_id"), "page_id", "left_anti"
            )
        if not rejected_pages.isEmpty():
            rejected_pages.write.mode("append").parquet(path)

    def _publish(self, parsed_pages: DataFrame, selected_pulls: DataFrame) -> None:
        months_by_pull = selected_pulls.groupBy(*PULL_KEYS).agg(
            F.collect_list(format_month(F.col("month"))).alias("won")
        )
        records = F.filter(
            "records",
            lambda record: F.array_contains("won", field_text(record, "month")),
        )
        pages = lookup_join(
            parsed_pages, months_by_pull, PULL_KEYS, spread_by="page_offset"
        ).withColumn("records", records)
        _, documents = land_pages(pages, RESALE, self.lake)
        transform_resale_batches(
            documents, self.lake, f"{self.folder}/rejected", self.taxonomy
        )
        sales = explode_document_rows(
            parse_documents(documents), SALE_COLUMNS, ["dataset"]
        )
        # Spool the rows because clustering scans its input twice, the first time to sample it.
        with spooled(curate_resale(sales, self.taxonomy)) as curated:
            months = [
                row.month for row in selected_pulls.select("month").distinct().collect()
            ]
            self.table.remove(
                selected_pulls.select(*DATASET_MONTH_KEYS), in_months(months)
            )
            self.table.append(curated)


def _validate_pulls(pages: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Return every pull with the ``reason`` it failed validation, or null if it is valid."""
    ids = parsed_pages.select(
        *PULL_KEYS,
        F.explode(
            F.transform("records", lambda record: field_text(record, "_id"))
        ).alias("id"),
    )
    counts = ids.groupBy(*PULL_KEYS).agg(
        F.count("*").alias("n_records"), F.count_distinct("id").alias("n_ids")
    )
    totals = parsed_pages.filter(F.col("page_offset") == 0).select(*PULL_KEYS, "total")
    reason = (
        F.when(F.col("total").isNull(), "no_total")
        .when(F.coalesce("n_records", F.lit(0)) != F.col("total"), "wrong_count")
        .when(
            F.coalesce("n_ids", F.lit(0)) != F.col("total"), "missing_or_repeated_ids"
        )
    )
    pulls = (
        pages.select(*PULL_KEYS)
        .distinct()
        .join(totals, list(PULL_KEYS), "left")
        .join(counts, list(PULL_KEYS), "left")
    )
    return pulls.select(*PULL_KEYS, reason.alias("reason"))


def _select_latest_valid_pulls(
    pages: DataFrame, pulls: DataFrame, as_of: date
) -> DataFrame:
    """Return the highest valid ``pull_id`` per dataset and requested closed month, or null if there is none."""
    return (
        pages.select(*PULL_KEYS, F.explode("asked_months").alias("month"))
        .withColumn("month", parse_month(F.col("month")))
        .filter(F.col("month") < as_of.replace(day=1))
        .distinct()
        .join(pulls, list(PULL_KEYS))
        .groupBy(*DATASET_MONTH_KEYS)
        .agg(F.max(F.when(F.col("reason").isNull(), F.col("pull_id"))).alias("pull_id"))
    )


def _marks(months: DataFrame) -> DataFrame:
    """Return each dataset's watermark: the last month up to which every calendar month has a valid pull.

    Window partitions stay small because they hold one row per month.
    """
    running_window = Window.partitionBy("dataset").orderBy("month")
    is_contiguous = (
        F.count("pull_id").over(running_window)
        == month_gap(F.col("month"), F.min("month").over(running_window)) + 1
    )
    covered_months = months.withColumn("month", F.when(is_contiguous, F.col("month")))
    return covered_months.groupBy("dataset").agg(
        format_month(F.max("month")).alias("mark")
    )
