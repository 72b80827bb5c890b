"""The rates table, stored as append-only plain Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatlake.frames import all_of, any_of, null_safe_join, create_small_df
from flatlake.schemas import CURATED_RATE_TYPES, ddl
from flatlake.storage import exists, materialize

MAX_FILTER_SCOPES = 100


def append_table(df: DataFrame, path: str) -> None:
    """Append rows without checking for duplicate keys, creating the table if it does not exist."""
    df.write.mode("append").parquet(path)


class RatesTable:
    """Curated rates table with optional ``extra_columns`` (name to type). Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.types = CURATED_RATE_TYPES | dict(extra_columns or {})

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not exists(self.spark, self.path):
            return create_small_df(self.spark, [], ddl(self.types))
        return self.spark.read.schema(ddl(self.types)).parquet(self.path)

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name`` and refresh its file listing."""
        definition = f"({ddl(self.types)}) USING parquet LOCATION :path"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}",
            {"name": name, "path": self.path},
        )
        self.spark.catalog.refreshTable(name)

    def append_new(
        self, df: DataFrame, scope: Sequence[str] = (), since: date | None = None
    ) -> None:
        """Append only the rows that are not already in the table, making the write idempotent.

        Rows are matched on the rate columns and ``scope`` using null-safe equality, and only the relevant date range
        of the table is read. If the earliest date in ``df`` is known, pass it as ``since`` to avoid an extra pass.
        """
        if exists(self.spark, self.path):
            if since is None:
                df = materialize(df)
                existing_df = self.read_near(df, scope)
            else:
                existing_df = self.read().filter(
                    (F.col("end_of_day") >= since) | F.col("end_of_day").isNull()
                )
            df = null_safe_join(
                df, existing_df, [*scope, *CURATED_RATE_TYPES], "left_anti"
            )
        # Sorting keeps min/max statistics tight, which enables data skipping on later reads.
        append_table(
            df.select(*self.types).sortWithinPartitions(*scope, "end_of_day"), self.path
        )

    def read_near(self, lookup_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Read the rows matching the ``scope`` values and date ranges of ``lookup_df``, using predicate pushdown.

        Date ranges are computed per scope, so one old record does not pull in the history of every scope. Above
        ``MAX_FILTER_SCOPES`` scopes, a single overall date range is used instead.
        """
        day = F.col("end_of_day")
        bounds = [
            F.min(day).alias("_first"),
            F.max(day).alias("_last"),
            F.bool_or(day.isNull()).alias("_undated"),
        ]
        date_ranges = (
            lookup_df.groupBy(*scope)
            .agg(*bounds)
            .limit(MAX_FILTER_SCOPES + 1)
            .collect()
        )
        if len(date_ranges) > MAX_FILTER_SCOPES:
            return self.read_near(lookup_df)

        def build_range_filter(row: Row) -> Column:
            date_filter = day.between(row["_first"], row["_last"]) | (
                day.isNull() & F.lit(row["_undated"])
            )
            return all_of(
                [*(F.col(name).eqNullSafe(row[name]) for name in scope), date_filter]
            )

        return self.read().filter(
            any_of([F.lit(False), *map(build_range_filter, date_ranges)])
        )
