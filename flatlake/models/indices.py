"""Least-squares models with monthly fixed effects. Spark aggregates the sales into sparse normal equations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_areas
from flatlake.frames import all_not_null, key_hash, create_small_df, window_by
from flatlake.functions.periods import month_from_number, month_number
from flatlake.models.month_equations import MatVec, build_gram_matvec, solve
from flatlake.schemas import BLOCK_KEYS, COMPARABLE_FLAT_KEYS
from flatlake.storage import materialize


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Fit a monthly price index to the log price changes between consecutive sales of comparable flats.

    Pairing only comparable flats controls for changes in the sales mix. The index is 100 in the base month
    (the earliest paired month) and covers the months connected to it by a chain of pairs.
    """

    def build_cell(month_col: str, sign: int) -> Column:
        weight = sign * F.sqrt("n")
        target = sign * F.col("change")
        return F.struct(
            F.col(month_col).alias("number"),
            weight.alias("weight"),
            "n",
            target.alias("target"),
        )

    history_window = window_by(COMPARABLE_FLAT_KEYS).orderBy("later")
    log_price_change = F.col("level") - F.lag("level").over(history_window)
    pairs_df = materialize(
        filter_valid_areas(sales)
        .filter(all_not_null(COMPARABLE_FLAT_KEYS))
        .groupBy(*COMPARABLE_FLAT_KEYS, month_number(F.col("month")).alias("later"))
        .agg(F.avg(F.log("resale_price")).alias("level"))
        .select(
            "later",
            F.lag("later").over(history_window).alias("earlier"),
            log_price_change.alias("change"),
        )
        .filter(F.col("earlier").isNotNull())
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("n"), F.sum("change").alias("change"))
        .select(
            F.array(build_cell("earlier", -1), build_cell("later", 1)).alias("cells")
        )
    )
    months, n_cells, n_pairs, rhs = _sum_by_month(pairs_df, F.col("n"), F.col("target"))
    matvec = build_gram_matvec(pairs_df, months, n_cells.sum())
    is_base = np.arange(len(months)) == 0
    is_connected = _find_connected_months(is_base, matvec)
    is_free = is_connected & ~is_base
    month_effects = solve(
        lambda vector: is_free * matvec(vector), n_pairs, is_free * rhs
    )
    rows = zip(
        *(
            values[is_connected].tolist()
            for values in (months, n_pairs, 100 * np.exp(month_effects))
        ),
        strict=True,
    )
    index_df = create_small_df(
        sales.sparkSession, rows, "month int, n_pairs bigint, price_index double"
    )
    return index_df.withColumn("month", month_from_number(F.col("month")))


def _find_connected_months(start_mask: np.ndarray, matvec: MatVec) -> np.ndarray:
    """Return a mask of the months reachable from ``start_mask`` through sale pairs.

    Uses breadth-first search: the matrix-vector product is negative for months adjacent to the frontier.
    """
    visited = frontier = start_mask
    while frontier.any():
        frontier = (matvec(frontier * 1.0) < 0) & ~visited
        visited = visited | frontier
    return visited


def block_premiums(sales: DataFrame, shrinkage: float = 5.0) -> DataFrame:
    """Estimate each block's time-invariant premium over the market, jointly with monthly fixed effects.

    Minimizes the squared error in log price per square metre plus a ridge penalty of ``shrinkage`` times the
    squared block effects, which shrinks blocks with few sales towards no premium. Given the month effects,
    each block effect has a closed form; substituting it leaves a linear system in the month effects only.
    """
    regularized_count = F.col("n_sales") + shrinkage
    n = F.col("n")
    blocks_df = materialize(
        filter_valid_areas(sales)
        .filter(all_not_null(BLOCK_KEYS))
        .groupBy(*BLOCK_KEYS, month_number(F.col("month")).alias("number"))
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log("resale_price") - F.log("floor_area_sqm")).alias("total"),
        )
        .groupBy(key_hash(BLOCK_KEYS), *BLOCK_KEYS)
        .agg(
            F.sum("n").alias("n_sales"),
            F.sum("total").alias("block_total"),
            F.collect_list(F.struct("number", "n", "total")).alias("cells"),
        )
        .withColumn(
            "cells",
            F.transform(
                "cells",
                lambda cell: cell.withField(
                    "weight", cell.n / F.sqrt(regularized_count)
                ),
            ),
        )
    )
    months, n_cells, n_sales, gram_diagonal, rhs = _sum_by_month(
        blocks_df,
        n,
        n * n / regularized_count,
        F.col("total") - n * F.col("block_total") / regularized_count,
    )
    matvec = build_gram_matvec(blocks_df, months, n_cells.sum())
    month_effects = solve(
        lambda vector: n_sales * vector - matvec(vector), n_sales - gram_diagonal, rhs
    )

    first_month = int(months[0]) if len(months) else 0
    effect_lookup = F.lit(
        np.bincount(months - first_month, month_effects, 1).astype(float)
    )
    explained = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell.n * effect_lookup[cell.number - first_month],
    )
    return blocks_df.select(
        *BLOCK_KEYS,
        "n_sales",
        F.exp((F.col("block_total") - explained) / regularized_count).alias(
            "premium_ratio"
        ),
    )


def _sum_by_month(df: DataFrame, *values: Column) -> list[np.ndarray]:
    """Aggregate ``cells`` by month into arrays of ascending month numbers, cell counts and sums of ``values``."""
    monthly_df = (
        df.select("*", F.inline("cells"))
        .groupBy("number")
        .agg(F.count("*"), *map(F.sum, values))
    )
    return [
        column.to_numpy() for column in monthly_df.toArrow().sort_by("number").columns
    ]
