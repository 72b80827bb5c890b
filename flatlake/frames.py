"""Small DataFrame helpers shared by all jobs."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatlake.functions.numbers import parse_number


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as run reports. Uses Arrow so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def with_expensive_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated once per row.

    Spark inlines a regular column's expression into every filter on it, but does not inline a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types in ``column_types``. Values that cannot be cast become null."""

    def cast_column(column: Column, data_type: str) -> Column:
        return (
            parse_number(column)
            if data_type == "double"
            else column.try_cast(data_type)
        )

    columns_to_cast = [
        name for name in df.columns if column_types.get(name, "string") != "string"
    ]
    return df.withColumns(
        {name: cast_column(F.col(name), column_types[name]) for name in columns_to_cast}
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if there are too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that uses all cores and allots at most ``max_partition_size`` to each partition."""
    return max(
        math.ceil(total_size / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a ``_hash`` column to prepend to ``keys``. Grouping is unchanged, but sorts compare a number first."""
    return F.xxhash64(*keys).alias("_hash")


def window_by(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, with a leading hash for faster sorting."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Join keys come from ``df``, so right and full joins are unsupported.

    If set, ``num_partitions`` overrides the session's shuffle partition count for both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A join with a look-up cannot be of type {how}.")
    join_columns = [key_hash(keys), F.struct(*keys).alias("_key")]
    left_df, right_df = df.select("*", *join_columns), lookup_df.select(
        "*", *join_columns
    ).drop(*keys)
    if num_partitions is not None:
        left_df, right_df = (
            side.repartition(num_partitions, "_hash", "_key")
            for side in (left_df, right_df)
        )
    return left_df.join(right_df, ["_hash", "_key"], how).drop("_hash", "_key")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all ``columns`` are non-null, in a form that supports predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in columns)
