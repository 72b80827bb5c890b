"""Split rows into contiguous, size-balanced shards using global prefix sums. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.workspace import Workspace, materialize


def text_size_bytes(text_col: str | Column = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator byte."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str], size_col: Column
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, assigned in ``order_by`` order.

    The cumulative size is split into ``n_shards`` equal ranges, and each row is assigned by its midpoint. A shard's
    size therefore differs from the mean by at most the largest row, and a row larger than a shard can leave one
    empty. Each task processes a single range partition and needs only the totals of the preceding partitions.

    Nulls sort first, ties are broken by size, and each duplicate row gets its own slot. A null or negative size
    counts as 0. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved. Empty input
    returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("key"),
        F.greatest(size_col.cast("bigint"), F.lit(0)).alias("size"),
        # Lets range partitioning split rows with equal keys across partitions.
        F.spark_partition_id().alias("origin"),
    )
    with Workspace(df.sparkSession, "shards") as workspace:
        # Range bounds are sampled, so the totals and running sums must read the same materialized copy.
        repartitioned_df = sized_df.repartitionByRange("key", "size", "origin")
        materialized_df = workspace.store(
            repartitioned_df.withColumn("part", F.spark_partition_id())
        )
        cumulative_window = (
            Window.partitionBy("part")
            .orderBy("key", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end_offset = F.col("bytes_before") + F.sum("size").over(cumulative_window)
        doubled_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20, 0)")
        shard = F.call_function(
            "div", doubled_midpoint * n_shards, 2 * F.greatest("all_bytes", F.lit(1))
        )
        assignments_df = materialize(
            materialized_df.join(F.broadcast(_offsets(materialized_df)), "part").select(
                "row",
                F.least(shard, F.lit(n_shards - 1)).cast("int").alias("shard"),
                (F.col("rows_before") + F.count("*").over(cumulative_window)).alias(
                    "position"
                ),
            ),
            "shards",
        )
    shard_starts_df = assignments_df.groupBy("shard").agg(
        F.min("position").alias("first")
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("first"))
    )
    return (
        assignments_df.join(F.broadcast(shard_starts_df), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return each range partition's byte and row offsets, along with the total bytes across all partitions."""
    cumulative_window = Window.orderBy("part")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    return totals_df.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(unbounded_window).alias("all_bytes"),
    )
