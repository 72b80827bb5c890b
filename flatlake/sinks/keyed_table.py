"""Upserts on plain Parquet, for tables that have one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatlake.frames import null_safe_join, create_small_df
from flatlake.operators.ordering import top_n_per_group
from flatlake.storage import (
    SUCCESS_MARKER_OPTIONS,
    OwnedFolder,
    list_child_names,
    exists,
)

FULL, CHANGES = "full", "changes"

# Part of the storage layout: a table must be read with the same bucket count it was written with.
N_BUCKETS = 64


def bucket_of(*columns: str | Column) -> Column:
    """Return the hash bucket for ``columns``, so that rows with the same lookup key share a bucket."""
    return F.pmod(F.hash(*columns), F.lit(N_BUCKETS))


class KeyedTable:
    """A merge-on-read table stored as versioned directories: a full snapshot followed by change sets.

    Concurrent writers are not supported. An upsert writes only the changes and never modifies existing files. A
    version is committed once it has a ``_SUCCESS`` marker, so an interrupted write has no effect. After
    ``max_changes`` upserts, the table is compacted into a new snapshot to keep reads cheap. Directories written
    by this instance are deleted two snapshots later, which gives in-flight readers time to finish.

    If a ``bucket`` expression is given, snapshots are partitioned by it so that lookups can prune buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        bucket: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_changes = max_changes
        self.bucket = bucket
        self.columns = StructType.fromDDL(schema).names
        self._written: list[OwnedFolder] = []
        self._superseded: list[OwnedFolder] = []

    def read(self) -> DataFrame:
        """Return the current row for each key. Null is treated as a regular key value."""
        return self._current(self._live_folders())

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows in the buckets of ``lookup_df``, which only needs the columns used by ``bucket``."""
        buckets = [
            bucket for (bucket,) in lookup_df.select(self.bucket).distinct().collect()
        ]
        return self._current(self._live_folders(), buckets)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df.select(*self.columns), _next_version(self._live_folders()), FULL)

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``df``, which must have unique keys, and delete the keys in ``removed`` that are not in ``df``."""
        folders = self._live_folders()
        version = _next_version(folders)
        if not folders:
            self._write(df.select(*self.columns), version, FULL)
            return
        changes_df = df.select(*self.columns, F.lit(False).alias("_removed"))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(version).cast("bigint"))
        folders.append(self._write(changes_df, version, CHANGES))
        if len(folders) > self.max_changes:
            self._write(self._current(folders), version + 1, FULL)

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the change sets committed after it, oldest first."""
        active_folders = []
        for name in reversed(list_child_names(self.spark, self.path)):
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                active_folders.insert(0, name)
                if name.split("-")[1] == FULL:
                    break
        return active_folders

    def _current(
        self, folders: list[str], buckets: list[int] | None = None
    ) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        snapshot_path, *change_paths = (f"{self.path}/{name}" for name in folders)
        snapshot_df = self.spark.read.schema(f"{self.schema}, _bucket int").parquet(
            snapshot_path
        )
        if buckets is not None:
            # A snapshot written without buckets has a null _bucket and is read in full.
            snapshot_df = snapshot_df.filter(
                F.col("_bucket").isin(buckets) | F.col("_bucket").isNull()
            )
        snapshot_df = snapshot_df.drop("_bucket")
        if not change_paths:
            return snapshot_df
        changes_df = self.spark.read.schema(
            f"{self.schema}, _removed boolean, _version bigint"
        ).parquet(*change_paths)
        latest_df = top_n_per_group(
            changes_df, 1, "_rank", self.keys, [F.desc("_version"), "_removed"]
        )
        unchanged_df = null_safe_join(snapshot_df, changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(
            latest_df.filter(~F.col("_removed")).select(*self.columns)
        )

    def _write(self, df: DataFrame, version: int, version_type: str) -> str:
        folder = OwnedFolder(self.spark, self.path, f"{version:012d}-{version_type}")
        writer = df.write
        if version_type == FULL and self.bucket is not None:
            writer = (
                df.withColumn("_bucket", self.bucket)
                .hint("rebalance", "_bucket")
                .write.partitionBy("_bucket")
            )
        writer.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(folder.path)
        if version_type == FULL:
            for expired_folder in self._superseded:
                expired_folder.remove()
            self._superseded, self._written = self._written, []
        self._written.append(folder)
        return folder.name


def _next_version(folders: list[str]) -> int:
    return int(folders[-1].split("-")[0]) + 1 if folders else 0
