"""The sales table: plain Parquet, partitioned by month and clustered within each month."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.frames import create_small_df
from flatlake.operators.ordering import sort_in_ranges
from flatlake.schemas import CLUSTER_COLUMNS, CURATED_SALE_TYPES, ddl
from flatlake.storage import (
    SUCCESS_MARKER_OPTIONS,
    OwnedFolder,
    list_child_names,
    exists,
    partition_writer,
    touch,
)

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker file written next to a rewrite's staged copy once it has been applied to the table.
APPLIED_MARKER = "_APPLIED"


def write_month_partitioned(
    df: DataFrame, path: str, replace: bool = False, below: Sequence[str] = ()
) -> None:
    """Append to each ``month`` partition in ``df``, or overwrite it if ``replace``. Nulls get their own partition.

    If ``below`` lists sub-partition columns, only the sub-partitions present in ``df`` are overwritten.
    """
    partition_writer(df, path, ["month", *below], replace).parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    replace: bool = False,
    columns: Sequence[str] = CLUSTER_COLUMNS,
    below: Sequence[str] = (),
) -> None:
    """Write month partitions whose files are sorted by ``columns`` and cover non-overlapping ranges.

    Parquet statistics then let a filtered read skip most of a month. Large months are written by multiple tasks.
    """
    write_month_partitioned(
        sort_in_ranges(df, ["month", *below, *columns]), path, replace, below
    )


def in_months(months: Collection[date | None]) -> Column:
    """Build a partition filter for ``months``, where None selects the null partition."""
    month_filter = F.col("month").isin([month for month in months if month is not None])
    return month_filter | F.col("month").isNull() if None in months else month_filter


class SalesTable:
    """Curated sales table with optional ``extra_columns`` (name to type). Concurrent writers are not supported.

    Appends and overwrites take their input from outside the table, so they can simply be rerun. Compaction and
    deletes rewrite partitions from the table's own rows. Those rows are first staged next to the table, and the
    next write completes any interrupted rewrite from the staged copy.

    ``sub_partitions`` are integer extra columns that further partition each month, so small deletes rewrite less
    data. Sub-partitioned tables are intended for appends: an overwrite only affects the sub-partitions it writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: Mapping[str, str] | None = None,
        sub_partitions: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.types = CURATED_SALE_TYPES | dict(extra_columns or {})
        self.sub_partitions = list(sub_partitions)
        self._rewrites = f"{self.path}.rewrites"

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], ddl(self.types))
        return (
            self.spark.read.schema(ddl(self.types))
            .parquet(self.path)
            .select(*self.types)
        )

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name`` and discover its current partitions."""
        partitions = ", ".join(["month", *self.sub_partitions])
        definition = f"({ddl(self.types)}) USING parquet PARTITIONED BY ({partitions}) LOCATION :path"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}",
            {"name": name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(name)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys, creating the table if it does not exist."""
        self._write(df, replace=False)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, leaving all other partitions untouched."""
        self._write(df, replace=True)

    def compact(self, months: Collection[date | None] | None = None) -> None:
        """Compact ``months`` (default: all) into fewer, clustered files without changing the data."""
        self.recover()
        df = self.read() if months is None else self.read().filter(in_months(months))
        self._rewrite(df.withColumn("_kept", F.lit(True)))

    def remove(self, deletes_df: DataFrame, partition_filter: Column) -> None:
        """Delete the rows that satisfy ``partition_filter`` and match a row of ``deletes_df`` on all of its columns.

        Only partitions that contain a matching row are rewritten.
        """
        self.recover()
        flags_df = deletes_df.distinct().withColumn("_kept", F.lit(False))
        df = (
            self.read()
            .filter(partition_filter)
            .join(flags_df, deletes_df.columns, "left")
            .fillna({"_kept": True})
        )
        affected_paths = [
            row.folder
            for row in df.filter(~F.col("_kept"))
            .select(self._folder())
            .distinct()
            .collect()
        ]
        if affected_paths:
            self._rewrite(df.filter(self._folder().isin(affected_paths)))

    def recover(self) -> None:
        """Complete interrupted rewrites that were fully staged. Partially staged ones never modified the table."""
        for name in list_child_names(self.spark, self._rewrites):
            path = f"{self._rewrites}/{name}"
            contents = list_child_names(self.spark, path)
            if (
                contents
                and APPLIED_MARKER not in contents
                and exists(self.spark, f"{path}/{contents[0]}/_SUCCESS")
            ):
                self._apply(path, contents[0])

    def _write(self, df: DataFrame, replace: bool) -> None:
        self.recover()
        write_clustered(
            df.select(*self.types), self.path, replace, below=self.sub_partitions
        )

    def _folder(self) -> Column:
        """Return each row's partition path relative to the table root, aliased as ``folder``."""
        values = {
            name: F.col(name).cast("string") for name in ("month", *self.sub_partitions)
        }
        parts = (
            F.concat(F.lit(f"{name}="), F.ifnull(value, F.lit(NULL_PARTITION)))
            for name, value in values.items()
        )
        return F.concat_ws("/", *parts).alias("folder")

    def _rewrite(self, df: DataFrame) -> None:
        rewrite_folder = OwnedFolder(self.spark, self._rewrites, "rewrite")
        staged_copy = OwnedFolder(self.spark, rewrite_folder.path, "copy")
        df.write.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
            staged_copy.path
        )
        self._apply(rewrite_folder.path, staged_copy.name)
        # Delete the staged copy before the marker, or recovery could reapply a partially deleted copy.
        staged_copy.remove()
        rewrite_folder.remove()

    def _apply(self, rewrite_path: str, copy_name: str) -> None:
        df = self.spark.read.schema(ddl(self.types | {"_kept": "boolean"})).parquet(
            f"{rewrite_path}/{copy_name}"
        )
        retained_df = df.filter("_kept").drop("_kept")
        write_clustered(retained_df, self.path, replace=True, below=self.sub_partitions)
        # Dynamic partition overwrite skips partitions with no remaining rows, so overwrite those explicitly.
        partitions_df = df.groupBy(self._folder()).agg(F.bool_or("_kept").alias("any"))
        empty_df = retained_df.drop("month", *self.sub_partitions).limit(0)
        for empty_partition in partitions_df.filter(~F.col("any")).collect():
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{empty_partition.folder}"
            )
        touch(self.spark, f"{rewrite_path}/{APPLIED_MARKER}")
