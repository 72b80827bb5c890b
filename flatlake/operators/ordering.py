"""Skew-safe sorting, row numbering and running totals that avoid processing a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.frames import window_by
from flatlake.operators.skew import HotKeys
from flatlake.storage import materialize


def sort_in_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort by ``columns`` into balanced range partitions, even when the sort key is skewed.

    The input partition ID breaks ties. This also spreads out duplicate rows and, unlike a random salt,
    sends a row to the same partition when a task is retried.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*columns)
    )


def with_preceding_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add ``output_column``: ``value`` aggregated over the group's preceding rows, or null for its first row.

    ``agg_func`` must be associative, like ``F.sum`` or ``F.max``. Rows are split into balanced range
    partitions, each with its own window. A group that continues from earlier partitions is seeded with
    one carry-in row containing their aggregate.
    """
    ranged = df.withColumn("_value", value).repartitionByRange(*keys, *order_by)
    # Range boundaries are sampled, so both passes below must read the same materialized copy.
    partitioned = materialize(ranged.withColumn("_slice", F.spark_partition_id()))

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(carry_window), "_carried": F.lit(True)}
        )
        .filter(F.col("_value").isNotNull())
    )
    preceding_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_column, agg_func("_value").over(preceding_window))
        .filter(F.col("_carried").isNull())
        .drop("_value", "_slice", "_carried")
    )


def with_position(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    size: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based position in its group. If ``size`` is given, a row occupies that many positions."""
    increment = F.lit(1).cast("bigint") if size is None else size
    return with_preceding_aggregate(
        df, output_column, F.sum, increment, keys, order_by
    ).withColumn(output_column, F.coalesce(output_column, F.lit(0)) + 1)


def with_preceding_max(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    step_column: str,
    spread_by: str,
) -> DataFrame:
    """Add ``output_column``: the group's maximum ``value`` over earlier integer steps, or null if there is none.

    Rows are shuffled once. Hot keys are salted, and each salt bucket gets one carry-in row per step
    containing that step's maximum.
    """

    def preceding_max(partition_keys: Sequence[str]) -> Column:
        return F.max(output_column).over(
            window_by(partition_keys)
            .orderBy(step_column)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    df = df.withColumn(output_column, value)
    hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return df.withColumn(output_column, preceding_max(keys))
    carry_rows = (
        hot_keys.only(df)
        .groupBy(*keys, step_column)
        .agg(F.max(output_column).alias(output_column), F.lit(True).alias("_carried"))
    )
    return (
        hot_keys.split(df, spread_by)
        .unionByName(hot_keys.repeat(carry_rows), allowMissingColumns=True)
        .withColumn(output_column, preceding_max([*keys, "_piece"]))
        .filter(F.col("_carried").isNull())
        .drop("_piece", "_carried")
    )


def top_n_per_group(
    df: DataFrame,
    count: int,
    rank_column: str,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a small rank limit before the shuffle, so each task sends at most ``count`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= count)
