"""Per-town regression of price on floor area, storey, lease year and time."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flatlake.analytics.sales import filter_valid_leases
from flatlake.frames import create_small_df
from flatlake.functions.flats import mid_storey
from flatlake.functions.periods import month_number
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# The intercept is the log price of a flat with lease year BASE_LEASE_YEAR, sold in January of BASE_YEAR.
BASE_LEASE_YEAR, BASE_YEAR = 1990, 2017

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-10

FIT_SCHEMA = (
    "town string, n_sales bigint, intercept double, "
    "b_area double, b_storey double, b_lease double, b_time double, r_squared double"
)


def fit_town_prices(
    sales: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, min_sales: int = 30
) -> DataFrame:
    """Fit a least-squares model of log price for each known town with at least ``min_sales`` valid sales.

    The fit is null if the solution is not unique or the price is constant. A single aggregation computes all
    means and covariances, leaving the driver at most one 4x4 system per town in the taxonomy.
    """
    variables = {
        "area": F.log("floor_area_sqm"),
        "storey": mid_storey(F.col("storey_range")),
        "lease": F.col("lease_commence_date") - BASE_LEASE_YEAR,
        "time": (month_number(F.col("month")) - 12 * BASE_YEAR) / 12,
        "price": F.log("resale_price"),
    }
    moments_df = (
        filter_valid_leases(sales)
        .filter(taxonomy.knows(F.col("town")))
        .select(
            "town",
            *(expr.cast("double").alias(name) for name, expr in variables.items()),
        )
        .filter(F.col("storey").isNotNull())
        .groupBy("town")
        .agg(
            F.count("*").alias("n_sales"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(
                *(
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(variables, 2)
                )
            ).alias("covariances"),
            F.array(*(F.min(name) < F.max(name) for name in variables)).alias("varies"),
        )
        .filter(F.col("n_sales") >= min_sales)
    )
    fits = [
        (row.town, row.n_sales, *_solve_least_squares(row))
        for row in moments_df.collect()
    ]
    return create_small_df(sales.sparkSession, fits, FIT_SCHEMA)


def _solve_least_squares(moments: Row) -> list[float | None]:
    """Return the intercept, slopes and R-squared for one town. The target (log price) is the last variable."""
    n_vars = len(moments.means)
    null_fit = [None] * (n_vars + 1)
    if not all(moments.varies):
        return null_fit
    covariance = np.zeros((n_vars, n_vars))
    covariance[np.triu_indices(n_vars)] = moments.covariances
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddev, stddev)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < COLLINEARITY_TOLERANCE:
        return null_fit
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * stddev[-1] / stddev[:-1]
    return [
        float(moments.means[-1] - slopes @ moments.means[:-1]),
        *slopes.tolist(),
        float(standardized_slopes @ target_corr),
    ]
