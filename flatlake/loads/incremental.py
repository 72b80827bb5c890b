"""Incremental load of one dataset: check for new data, extract, land, curate, store, update the manifest.

Each dataset has its own folder in the lake::

    <dataset>/raw/<lo>_<hi>.json               the raw extract
    <dataset>/transformed/<lo>_<hi>.parquet    the curated batch
    <dataset>/table                            the serving table
    <dataset>/manifest                         completed loads, which determine the watermark
    <dataset>/fields                           source fields that were added to the sales table
    <dataset>/rejected/<day>                   malformed snapshot lines

The table and manifest writes do not share a transaction. The table is written first and idempotently,
so the next run recovers from a failure at any step.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from flatlake.feeds import RATES, RESALE, Feed
from flatlake.frames import create_small_df
from flatlake.functions.paths import batch_path, curated_path
from flatlake.loads.added_fields import (
    ADDED_FIELD_SCHEMA,
    AddedField,
    fields_to_read,
    with_added_columns,
)
from flatlake.operators.curation import curate_rates, curate_resale
from flatlake.operators.selection import (
    batch_bound_aggregates,
    closed_months_after,
    drop_future,
    drop_open_month,
    order_by_period,
)
from flatlake.sinks.batches import (
    write_curated_batch,
    write_raw_batch,
    write_raw_records,
)
from flatlake.sinks.manifest import Manifest
from flatlake.sinks.rates_table import RatesTable
from flatlake.sinks.sales_table import SalesTable
from flatlake.sinks.staging import Staging, safe_name
from flatlake.sources.base import FrameSource, Source
from flatlake.sources.batches import scan_parquet_batch, scan_split_json
from flatlake.sources.pages import RAW_RECORD_COLUMN
from flatlake.sources.snapshots import Snapshot
from flatlake.storage import exists
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

logger = logging.getLogger(__name__)

FULL = "full"
INCREMENTAL = "incremental"
SKIPPED = "skipped"
FAILED = "failed"


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a run. ``mark`` is the resulting watermark; ``path`` is the raw batch, if one was landed."""

    dataset: str
    action: str
    mark: str | None = None
    lo: str | None = None
    hi: str | None = None
    path: str | None = None
    n_extracted: int = 0


class DatasetLoad(ABC):
    """One run of a dataset's load. All state from earlier runs is read from the lake.

    If ``run_no`` is set, the table has an extra column identifying the run that wrote each row.
    """

    feed: ClassVar[Feed]
    table: SalesTable | RatesTable

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        dataset: str | None = None,
        run_no: int | None = None,
    ):
        self.spark = spark
        self.lake = lake.rstrip("/")
        self.dataset = dataset or self.feed.kind
        if self.dataset != safe_name(self.dataset):
            raise ValueError(
                f"A dataset's name must be a plain folder name, not {self.dataset}."
            )
        self.folder = f"{self.lake}/{self.dataset}"
        self.manifest = Manifest(spark, f"{self.folder}/manifest")
        self._labels = {} if run_no is None else {"run_no": F.lit(run_no)}

    def run(
        self, source: Source | DataFrame, as_of: date, defer_future: bool = True
    ) -> LoadReport:
        """Bring the table up to date. Nothing is written if there is no new data.

        Records dated after ``as_of`` are deferred to a later run. If ``defer_future`` is false they are loaded and
        advance the watermark past future periods, which can then only be loaded by a backfill.
        """
        report = self.write_table(source, as_of, defer_future)
        self.record(report)
        logger.info("%s", report)
        if report.mark is not None and report.mark > self.feed.period_of(as_of):
            logger.warning(
                "A future-dated record holds the mark of %s at %s.",
                self.dataset,
                report.mark,
            )
        return report

    def write_table(
        self, source: Source | DataFrame, as_of: date, defer_future: bool = True
    ) -> LoadReport:
        """Run the load without writing its manifest entry."""
        if isinstance(source, DataFrame):
            source = FrameSource(source)
        watermark = self.manifest.mark(self.feed)
        current_period = self.feed.period_of(as_of)
        if watermark is None:
            extract = self._history(source, as_of)
        else:
            # If the source's latest record has no valid period, extract everything up to the current period.
            source_period = source.probe(self.feed, watermark) or current_period
            latest_period = (
                min(source_period, current_period) if defer_future else source_period
            )
            if not self._has_new(watermark, latest_period, as_of):
                return LoadReport(self.dataset, SKIPPED, watermark)
            extract = source.extract(self.feed, watermark, latest_period, as_of)
        return self._load(
            drop_future(extract, self.feed, as_of) if defer_future else extract,
            watermark,
        )

    def reload(self, records: DataFrame) -> None:
        """Backfill whole months of sales, or any rates, regardless of the watermark.

        The records are landed and recorded like any batch, so a rebuild includes them. The batch gets a unique name
        because an existing batch with the same bounds may contain periods that these records do not.
        """
        self.record(
            self._load(
                self.feed.checked(records),
                None,
                label=f"backfill-{uuid.uuid4().hex[:12]}",
            )
        )

    def record(self, report: LoadReport) -> None:
        """Record a run's batch in the manifest, advancing the watermark."""
        if report.path is not None:
            entry = (
                report.dataset,
                report.lo,
                report.hi,
                report.path,
                report.n_extracted,
            )
            schema = "dataset string, lo string, hi string, path string, n_rows bigint"
            self.manifest.record(create_small_df(self.spark, [entry], schema))

    def adopt(self, records: DataFrame, watermark: str) -> None:
        """Bootstrap the dataset from externally extracted records that are complete up to ``watermark``."""
        self._store(
            self._curate(self.feed.select_fields(records, self._fields())).withColumns(
                self._labels
            ),
            None,
        )
        n_rows = self.table.read().count()
        self.record(
            LoadReport(
                self.dataset,
                FULL,
                watermark,
                hi=watermark,
                path=f"{self.dataset}/table",
                n_extracted=n_rows,
            )
        )

    def _history(self, source: Source, as_of: date) -> DataFrame:
        """Extract the full history for the initial load."""
        return source.extract(self.feed, None, None, as_of)

    def _load(
        self, extract: DataFrame, watermark: str | None, label: str | None = None
    ) -> LoadReport:
        batch = self._land(extract, label)
        if batch is None:
            return LoadReport(
                self.dataset, FULL if watermark is None else SKIPPED, watermark
            )

        # The raw batch keeps every source field. Downstream steps read only the known fields, using the source types.
        source_types = dict(extract.dtypes)
        field_types = {
            name: source_types.get(name, "string") for name in self._fields()
        }
        cleaned = self._curate(
            scan_split_json(self.spark, f"{self.lake}/{batch.raw}", field_types)
        )
        output_path = f"{self.lake}/{batch.curated}"
        write_curated_batch(cleaned, output_path)
        self._store(
            scan_parquet_batch(self.spark, output_path, cleaned.schema).withColumns(
                self._labels
            ),
            watermark,
        )
        action = FULL if watermark is None else INCREMENTAL
        return LoadReport(
            self.dataset, action, batch.hi, batch.lo, batch.hi, batch.raw, batch.n_rows
        )

    def _land(self, extract: DataFrame, label: str | None) -> Row | None:
        """Write an extract in one pass and name it after the observed period bounds. Empty extracts are not landed."""
        bounds = Observation()
        observed = self._arrange(extract).observe(
            bounds, *batch_bound_aggregates(self.feed.record_period())
        )
        with Staging(self.spark, self.lake) as staging:
            if RAW_RECORD_COLUMN in extract.columns:
                write_raw_records(
                    observed, RAW_RECORD_COLUMN, f"{staging.path}/extract"
                )
            else:
                write_raw_batch(observed, f"{staging.path}/extract")
            if not bounds.get["n_rows"]:
                return None
            path = batch_path(F.lit(self.dataset), F.col("lo"), F.col("hi"), label)
            batch_stats = create_small_df(
                self.spark,
                [tuple(bounds.get.values())],
                "lo string, hi string, n_rows bigint",
            )
            (batch,) = batch_stats.withColumns(
                {"raw": path, "curated": curated_path(path)}
            ).collect()
            staging.publish("extract", batch.raw)
        return batch

    def _fields(self) -> Sequence[str]:
        """Return the fields to read from a raw batch."""
        return self.feed.fields

    def _arrange(self, extract: DataFrame) -> DataFrame:
        """Return the extract in the order in which it should be written."""
        return extract

    @abstractmethod
    def _has_new(self, watermark: str, latest_period: str, as_of: date) -> bool:
        """Return whether a source with data up to ``latest_period`` has anything new to extract."""

    @abstractmethod
    def _curate(self, raw: DataFrame) -> DataFrame:
        """Transform a raw batch into curated rows."""

    @abstractmethod
    def _store(self, curated: DataFrame, watermark: str | None) -> None:
        """Write a curated batch to the table. Implementations must be idempotent."""


class ResaleLoad(DatasetLoad):
    """The monthly sales load. A run with no watermark reads ``snapshot``, if given, instead of the source.

    The table includes ``added_fields`` as well as any fields previously recorded for the dataset.
    """

    feed = RESALE

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        dataset: str | None = None,
        run_no: int | None = None,
        taxonomy: Taxonomy = DEFAULT_TAXONOMY,
        snapshot: Snapshot | None = None,
        added_fields: Sequence[AddedField] = (),
    ):
        super().__init__(spark, lake, dataset, run_no)
        self.taxonomy = taxonomy
        self.snapshot = snapshot
        self._given_fields = added_fields

    @cached_property
    def added_fields(self) -> list[AddedField]:
        path = f"{self.folder}/fields"
        reader = self.spark.read.schema(ADDED_FIELD_SCHEMA)
        recorded_fields = (
            sorted(reader.parquet(path).collect()) if exists(self.spark, path) else []
        )
        return list(
            dict.fromkeys(
                AddedField(*field) for field in [*self._given_fields, *recorded_fields]
            )
        )

    @cached_property
    def table(self) -> SalesTable:
        extra_columns = dict.fromkeys(self._labels, "int") | {
            field.column: field.type for field in self.added_fields
        }
        return SalesTable(self.spark, f"{self.folder}/table", extra_columns)

    def _fields(self) -> Sequence[str]:
        return fields_to_read(self.added_fields)

    def _history(self, source: Source, as_of: date) -> DataFrame:
        if self.snapshot is None:
            return super()._history(source, as_of)
        self.snapshot.rejected.write.mode("overwrite").parquet(
            f"{self.folder}/rejected/{as_of}"
        )
        return drop_open_month(self.snapshot.sales, as_of)

    def _has_new(self, watermark: str, latest_period: str, as_of: date) -> bool:
        return bool(closed_months_after(watermark, latest_period, as_of))

    def _curate(self, raw: DataFrame) -> DataFrame:
        return curate_resale(with_added_columns(raw, self.added_fields), self.taxonomy)

    def _store(self, curated: DataFrame, watermark: str | None) -> None:
        # Sales have no key to deduplicate on, but a batch always holds whole months, so overwrite by month.
        self.table.replace_months(curated)


class RatesLoad(DatasetLoad):
    """The daily rates load."""

    feed = RATES

    def __init__(
        self,
        spark: SparkSession,
        lake: str,
        dataset: str | None = None,
        run_no: int | None = None,
    ):
        super().__init__(spark, lake, dataset, run_no)
        self.table = RatesTable(
            spark, f"{self.folder}/table", dict.fromkeys(self._labels, "int")
        )

    def _arrange(self, extract: DataFrame) -> DataFrame:
        return order_by_period(extract, self.feed)

    def _has_new(self, watermark: str, latest_period: str, as_of: date) -> bool:
        return latest_period > watermark

    def _curate(self, raw: DataFrame) -> DataFrame:
        return curate_rates(raw)

    def _store(self, curated: DataFrame, watermark: str | None) -> None:
        self.table.append_new(
            curated, since=None if watermark is None else date.fromisoformat(watermark)
        )


def load_resale(
    spark: SparkSession,
    source: Source | DataFrame,
    lake: str,
    as_of: date,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    snapshot: Snapshot | None = None,
    defer_future: bool = True,
) -> LoadReport:
    """Load the closed months missing from the lake's ``resale`` dataset on ``as_of``."""
    return ResaleLoad(spark, lake, taxonomy=taxonomy, snapshot=snapshot).run(
        source, as_of, defer_future
    )


def load_rates(
    spark: SparkSession,
    source: Source | DataFrame,
    lake: str,
    as_of: date,
    defer_future: bool = True,
) -> LoadReport:
    """Load the days missing from the lake's ``rates`` dataset on ``as_of``."""
    return RatesLoad(spark, lake).run(source, as_of, defer_future)
