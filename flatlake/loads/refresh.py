"""Scheduler entry point that refreshes the sales and rates tables."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flatlake.loads.incremental import (
    FAILED,
    DatasetLoad,
    LoadReport,
    RatesLoad,
    ResaleLoad,
)
from flatlake.sources.base import Source
from flatlake.sources.snapshots import Snapshot
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

logger = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """A dataset's load report, with the table's resulting row count on success or the error on failure."""

    report: LoadReport
    n_table: int | None = None
    error: Exception | None = None


def refresh(
    spark: SparkSession,
    resale_source: Source | DataFrame,
    rates_source: Source | DataFrame,
    lake: str,
    as_of: date,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    snapshot: Snapshot | None = None,
    defer_future: bool = True,
) -> list[RefreshResult]:
    """Run both loads concurrently. A failure in one is reported in its result and does not stop the other."""

    @inheritable_thread_target(spark)
    def run_load(load: DatasetLoad, source: Source | DataFrame) -> RefreshResult:
        try:
            return RefreshResult(
                load.run(source, as_of, defer_future), load.table.read().count()
            )
        except Exception as error:
            logger.exception("The load of %s failed.", load.dataset)
            return RefreshResult(LoadReport(load.dataset, FAILED), error=error)

    loads = [
        ResaleLoad(spark, lake, taxonomy=taxonomy, snapshot=snapshot),
        RatesLoad(spark, lake),
    ]
    with ThreadPoolExecutor(len(loads)) as pool:
        return list(pool.map(run_load, loads, [resale_source, rates_source]))
