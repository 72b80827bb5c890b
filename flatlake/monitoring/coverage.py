"""Per-dataset period coverage and load volume checks, based on the load manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.functions.periods import (
    format_month,
    month_from_number,
    month_number,
    parse_day,
    parse_month,
)
from flatlake.operators.quantiles import exact_median
from flatlake.operators.skew import lookup_join
from flatlake.storage import materialize


def find_contiguous_ranges(manifest: DataFrame) -> DataFrame:
    """Return each contiguous range of loaded periods with its batch count, reloaded period count and preceding gap.

    Uses a sweep line over batch boundaries. Batches are never exploded into individual periods, and each
    dataset's window partition holds at most one row per calendar period.
    """
    sweep_window = Window.partitionBy("dataset", "grain").orderBy("point")
    cumulative_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    point, depth = F.col("point"), F.col("depth")
    is_range_start = depth == F.col("change")
    return (
        _aggregate_boundary_events(
            _with_period_indices(manifest)
            .select("dataset", "grain", "first", "last")
            .distinct()
        )
        .withColumns(
            {
                "depth": F.sum("change").over(cumulative_window),
                "until_next": F.lead("point").over(sweep_window) - point,
                "since_last": point - F.lag("point").over(sweep_window),
            }
        )
        .withColumn("run", F.count_if(is_range_start).over(cumulative_window))
        .groupBy("dataset", "grain", "run")
        .agg(
            _format_period(F.min(point)).alias("first_period"),
            _format_period(F.max(point) - 1).alias("last_period"),
            F.sum("n_starting").alias("n_batches"),
            F.sum(F.when(depth >= 2, F.col("until_next")).otherwise(0)).alias(
                "n_reloaded"
            ),
            F.max(F.when(is_range_start, F.col("since_last"))).alias("gap_before"),
        )
        .drop("run")
    )


def classify_load_volumes(manifest: DataFrame, factor: float = 2.0) -> DataFrame:
    """Classify each load as low, usual or high by comparing its rows per period with the dataset's median.

    A load is flagged if it is more than ``factor`` times below or above the median. Low volume suggests a
    truncated extract, and high volume a duplicated one.
    """
    feed_keys = ["dataset", "grain"]
    volume = F.col("rows_per_period")
    median = F.col("usual_rows_per_period")
    loads_df = materialize(
        _with_period_indices(manifest.filter(F.col("n_rows") >= 0))
        .withColumn(
            "rows_per_period",
            F.try_divide("n_rows", F.col("last") - F.col("first") + 1),
        )
        .select(*feed_keys, "path", "n_rows", "rows_per_period")
        .distinct()
    )
    status = (
        F.when(volume > factor * median, "high")
        .when(factor * volume < median, "low")
        .otherwise("usual")
    )
    joined_df = lookup_join(
        loads_df,
        exact_median(loads_df, feed_keys, volume, "usual_rows_per_period"),
        feed_keys,
        spread_by="path",
    )
    return joined_df.select(
        "dataset", "path", "n_rows", volume, median, status.alias("verdict")
    )


def _with_period_indices(manifest: DataFrame) -> DataFrame:
    """Add ``grain`` and the ``first`` and ``last`` period indices, dropping entries with invalid bounds."""
    is_monthly = parse_month(F.col("lo")).isNotNull()

    def to_index(period: Column) -> Column:
        return F.when(is_monthly, month_number(parse_month(period))).otherwise(
            F.unix_date(parse_day(period))
        )

    grain = F.when(is_monthly, "month").otherwise("day")
    indexed_df = manifest.withColumns(
        {"grain": grain, "first": to_index(F.col("lo")), "last": to_index(F.col("hi"))}
    )
    return indexed_df.filter(F.col("first") <= F.col("last"))


def _aggregate_boundary_events(batches: DataFrame) -> DataFrame:
    """Return the number of batches starting at each boundary point and the net change in overlap depth."""
    start_event = F.struct(F.col("first").alias("point"), F.lit(1).alias("change"))
    end_event = F.struct((F.col("last") + 1).alias("point"), F.lit(-1).alias("change"))
    return (
        batches.select("dataset", "grain", F.inline(F.array(start_event, end_event)))
        .groupBy("dataset", "grain", "point")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_starting"),
        )
    )


def _format_period(period_index: Column) -> Column:
    formatted_month = F.when(
        F.col("grain") == "month", format_month(month_from_number(period_index))
    )
    return formatted_month.otherwise(F.date_from_unix_date(period_index).cast("string"))
