"""Intermediate tables on shared storage, and skew-tolerant joins against them."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from flatlake.operators.skew import HotKeys
from flatlake.storage import OwnedFolder, create_scratch_folder, get_shared_folder

# Spark conf overrides that apply only while a table is being written.
STEP_SETTINGS = {
    # Shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, and is processed in small slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """A temporary folder for a job's intermediate tables, removed when the ``with`` block exits.

    Storing a table truncates its lineage, so losing an executor only reruns tasks of the current step.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = OwnedFolder(spark, get_shared_folder(spark), label)
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet. The result is readable until the workspace closes."""
        return _write_and_read(df, f"{self._folder.path}/{next(self._numbers)}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to Parquet. The result is readable until the application ends."""
    return _write_and_read(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    original_settings = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        _apply_spark_conf(spark, STEP_SETTINGS)
        df.write.parquet(path)
    finally:
        _apply_spark_conf(spark, original_settings)
    return spark.read.schema(df.schema).parquet(path)


def _apply_spark_conf(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized ``lookup_df`` with few rows per key. Null keys never match.

    The lookup table grows with the corpus, so both sides are shuffled. Hot keys are salted by ``spread_by``.
    ``count`` optionally names a lookup column of per-key row counts, which avoids scanning ``df`` for hot keys.
    """
    hot_keys = (
        HotKeys(df, keys) if count is None else HotKeys(lookup_df, keys, count=count)
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    return (
        hot_keys.split(df, spread_by)
        .join(hot_keys.repeat(lookup_df), [*keys, "_piece"], how)
        .drop("_piece")
    )
