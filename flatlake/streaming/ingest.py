"""Streaming ingestion into the sales and rates tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import RATES
from flatlake.functions.periods import parse_month
from flatlake.operators.curation import (
    curate_resale,
    drop_incomplete,
    read_rate_numbers,
    type_rates,
)
from flatlake.schemas import RATE_COLUMNS, SALE_COLUMNS
from flatlake.sinks.keyed_table import KeyedTable, bucket_of
from flatlake.sinks.rates_table import RatesTable
from flatlake.sinks.sales_table import SalesTable, in_months
from flatlake.sources.batches import explode_document_rows, parse_documents
from flatlake.sources.pages import (
    PAGE_KEYS,
    get_latest_attempts,
    parse_pages,
    unnest_records,
)
from flatlake.storage import cached, exists, touch
from flatlake.streaming.job import StreamJob
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Each partition holds one month of data from this many consecutive pages, about half a million sales.
PAGES_PER_GROUP = 1024


class SalesIngest(StreamJob):
    """Curates incoming pages into the sales table. A page's latest attempt replaces rows from earlier attempts.

    An index tracks each page's stored attempt and the months it was written to. New pages are appended without
    scanning the table. Months are sub-partitioned by page group, and only partitions containing rows from a
    superseded page are read and rewritten. Unreadable pages are written to ``rejected``.
    """

    inputs = ("resale_pages",)

    def __init__(
        self, spark: SparkSession, folder: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY
    ):
        super().__init__(spark, folder)
        self.taxonomy = taxonomy
        lineage_columns = {"page_id": "bigint", "page_group": "bigint"}
        self.table = SalesTable(
            spark,
            f"{self.folder}/table",
            lineage_columns,
            sub_partitions=["page_group"],
        )
        schema = (
            "pull_id bigint, page_offset bigint, page_id bigint, months array<date>"
        )
        self._index = KeyedTable(
            spark,
            f"{self.folder}/stored_pages",
            schema,
            PAGE_KEYS,
            bucket=bucket_of("pull_id"),
        )

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        parsed_df = parse_pages(pages_df, SALE_COLUMNS)
        return parsed_df.withColumn(
            "body", F.when(F.col("records").isNull(), F.col("body"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_readable = F.col("records").isNotNull()
        start_marker_path = f"{self.folder}/begun/{batch_id}"
        is_replay = exists(self.spark, start_marker_path)
        touch(self.spark, start_marker_path)
        with cached(batch_df):
            rejected_df = batch_df.filter(~is_readable).drop("records", "total")
            rejected_df.write.mode("overwrite").parquet(
                f"{self.folder}/rejected/batch_id={batch_id}"
            )
            with cached(
                self._newer_than_stored(batch_df.filter(is_readable))
            ) as accepted_df:
                self._remove_earlier_rows(accepted_df, is_replay)
                sales_df = unnest_records(accepted_df, ["page_id", _page_group()])
                self.table.append(curate_resale(sales_df, self.taxonomy))
                self._index.upsert(accepted_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("page_group")

    def _newer_than_stored(self, pages_df: DataFrame) -> DataFrame:
        stored_df = self._index.read_near(pages_df).select(
            *PAGE_KEYS, F.struct("page_id", "months").alias("stored")
        )
        return (
            get_latest_attempts(pages_df.select(*PAGE_KEYS, "page_id", "records"))
            .join(stored_df, list(PAGE_KEYS), "left")
            .filter(
                F.col("stored").isNull() | (F.col("page_id") > F.col("stored.page_id"))
            )
            .withColumn(
                "months",
                F.array_distinct(
                    F.transform(F.array_distinct("records.month"), parse_month)
                ),
            )
        )

    def _remove_earlier_rows(self, accepted_df: DataFrame, is_replay: bool) -> None:
        """Delete rows from superseded attempts and rows appended by an interrupted run of this micro-batch."""
        stale_df = accepted_df.filter(F.col("stored").isNotNull()).select("stored.*")
        if is_replay:
            stale_df = stale_df.unionByName(accepted_df.select("page_id", "months"))
        if (
            partitions := stale_df.select(F.explode("months"), _page_group())
            .distinct()
            .collect()
        ):
            months, page_groups = map(set, zip(*partitions, strict=True))
            self.table.remove(
                stale_df.select("page_id"),
                in_months(months) & F.col("page_group").isin(page_groups),
            )


def _page_group() -> Column:
    return F.expr(f"page_id div {PAGES_PER_GROUP}").alias("page_group")


class RatesAppend(StreamJob):
    """Appends records from landed rates documents, skipping those already ingested.

    Records are deduplicated against the target table, so no separate state accumulates.
    """

    inputs = ("raw_batches",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = RatesTable(spark, f"{self.folder}/table", {"dataset": "string"})

    def prepare(self, documents_df: DataFrame) -> DataFrame:
        parsed_df = parse_documents(documents_df.filter(F.col("kind") == RATES.kind))
        records_df = explode_document_rows(parsed_df, RATE_COLUMNS, ["dataset"])
        return type_rates(drop_incomplete(read_rate_numbers(records_df)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_new(batch_df.distinct(), scope=["dataset"])

    def read(self) -> DataFrame:
        return self.table.read()
