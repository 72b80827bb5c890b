"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead builds a
histogram per group to locate the narrow bucket containing each target rank, and sorts only those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatlake.frames import any_of, null_safe_join, key_hash, window_by
from flatlake.operators.skew import apply_by_group_size

# Each bucket has a relative width of 0.07%, and about two million buckets cover all positive doubles.
BUCKETS_PER_DOUBLING = 1024

# Rolling histograms are replicated once per step in the window, so they use fewer buckets, each 1% wide.
ROLLING_BUCKETS_PER_DOUBLING = 64

# Upper bound on abs(log2(abs(x))) for any finite, non-zero double x.
MAX_EXPONENT = 1075

MEDIAN = {"median": 0.5}


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    count_column: str = "n_sales",
) -> DataFrame:
    """Return one row per group, with its value count and a column for each quantile named in ``fractions``.

    For n sorted values, quantile p is linearly interpolated at position 1 + p * (n - 1).
    Values must not be null. Null keys are grouped like any other key.
    """
    value_counts = _count_bucketed_values(
        rows.withColumn("value", value.cast("double")), keys, BUCKETS_PER_DOUBLING
    )
    target_buckets = _find_target_buckets(
        value_counts.groupBy(*keys, "bucket").agg(F.sum("count").alias("count")),
        keys,
        fractions,
    )
    candidates = null_safe_join(value_counts, target_buckets, [*keys, "bucket"])
    return _extract_quantiles(candidates, keys, fractions).withColumnRenamed(
        "total", count_column
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Return ``n_sales`` and the median per group, averaging the two middle values when the count is even."""
    return exact_quantiles(rows, keys, value, {output_column: 0.5})


def rolling_median(
    rows: DataFrame, keys: Sequence[str], step: Column, value: Column, span: int
) -> DataFrame:
    """Compute the ``median`` over the trailing ``span`` steps for each group and integer ``step`` that has rows.

    ``n_step`` is the step's row count and ``n_span`` is the window's. Histograms would not reduce the size
    of a small group, so its windows are sorted directly.
    """
    medians = apply_by_group_size(
        rows.select(*keys, step.alias("step"), value.cast("double").alias("value")),
        keys,
        small=partial(_sorted_rolling_medians, keys=keys, span=span),
        large=partial(_histogram_rolling_medians, keys=keys, span=span),
    )
    return medians.withColumnRenamed("total", "n_span")


def _sorted_rolling_medians(
    rows: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    trailing_window = window_by(keys).orderBy("step").rangeBetween(1 - span, 0)
    middle_values = (
        F.get("ordered", rank.cast("int")) for rank in _bounding_ranks(0.5)
    )
    return (
        rows.groupBy(key_hash([*keys, "step"]), *keys, "step")
        .agg(F.count("*").alias("n_step"), F.collect_list("value").alias("values"))
        .withColumn(
            "ordered",
            F.sort_array(F.flatten(F.collect_list("values").over(trailing_window))),
        )
        .withColumn("total", F.size("ordered").cast("bigint"))
        .select(
            *keys,
            "step",
            "n_step",
            "total",
            _interpolate(0.5, *middle_values).alias("median"),
        )
    )


def _histogram_rolling_medians(
    rows: DataFrame, keys: Sequence[str], span: int
) -> DataFrame:
    """Compute rolling medians by replicating histograms per window and joining only the median buckets' values."""
    value_counts = _count_bucketed_values(
        rows.withColumnRenamed("step", "source"),
        [*keys, "source"],
        ROLLING_BUCKETS_PER_DOUBLING,
    )
    source_step = F.col("source")
    step = F.col("step")
    bucket_keys = [*keys, "source", "bucket"]
    histograms = (
        value_counts.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("count"))
        .withColumn("step", F.explode(F.sequence(source_step, source_step + span - 1)))
        .groupBy(*keys, "step", "bucket")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(source_step == step, F.col("count"))).alias("n_step"),
        )
        .withColumn("n_step", F.sum("n_step").over(Window.partitionBy(*keys, "step")))
        .filter(F.col("n_step").isNotNull())
    )
    target_buckets = _find_target_buckets(histograms, [*keys, "step"], MEDIAN)
    source_buckets = target_buckets.withColumn(
        "source", F.explode(F.sequence(step - span + 1, step))
    )
    return _extract_quantiles(
        null_safe_join(value_counts, source_buckets, bucket_keys),
        [*keys, "step", "n_step"],
        MEDIAN,
    )


def _count_bucketed_values(
    rows: DataFrame, keys: Sequence[str], buckets_per_doubling: int
) -> DataFrame:
    """Return each group's distinct values with their ``count`` and an order-preserving, log-scale ``bucket``."""
    value = F.col("value")
    exponent = F.least(F.log2(F.abs(value)), F.lit(MAX_EXPONENT))
    magnitude = F.floor((exponent + MAX_EXPONENT) * buckets_per_doubling)
    bucket = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    return rows.groupBy(*keys, "value").count().withColumn("bucket", bucket)


def _find_target_buckets(
    histograms: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Return buckets containing a target rank, with the group ``total`` and the number of values ``below`` each."""
    bucket_window = window_by(keys).orderBy("bucket")
    total = F.sum("count").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_target = any_of(
        _contains_rank(rank)
        for fraction in fractions.values()
        for rank in _bounding_ranks(fraction)
    )
    return (
        histograms.withColumns({"below": _count_before(bucket_window), "total": total})
        .filter(is_target)
        .drop("count")
    )


def _extract_quantiles(
    candidates: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Sort the values in each target bucket and interpolate the quantiles."""

    def quantile(fraction: float) -> Column:
        return _interpolate(
            fraction,
            *(
                F.max(F.when(_contains_rank(rank), F.col("value")))
                for rank in _bounding_ranks(fraction)
            ),
        )

    value_window = window_by([*keys, "bucket"]).orderBy("value")
    return (
        candidates.withColumn("below", F.col("below") + _count_before(value_window))
        .groupBy(*keys, "total")
        .agg(*(quantile(fraction).alias(name) for name, fraction in fractions.items()))
    )


def _count_before(window: WindowSpec) -> Column:
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in the row's rank range, ``[below, below + count)``."""
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))


def _quantile_position(fraction: float) -> Column:
    return fraction * (F.col("total") - 1)


def _bounding_ranks(fraction: float) -> tuple[Column, Column]:
    """Return the 0-based ranks of the two values that bound a quantile."""
    position = _quantile_position(fraction)
    return F.floor(position), F.ceil(position)


def _interpolate(fraction: float, lower: Column, upper: Column) -> Column:
    weight = _quantile_position(fraction) % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
