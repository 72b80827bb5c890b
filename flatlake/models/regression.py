"""Fixed-effects linear regression, fitted in a single pass and applied as a column expression.

Each group has its own intercept, which is eliminated by demeaning within the group. Least squares then needs
only one small scatter matrix, regardless of the number of rows and groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import sum_of

# A small per-row ridge penalty ensures that a constant feature gets a slope of 0.
RIDGE_PENALTY = 1e-6


def fit_linear(
    df: DataFrame, target: Column, features: Sequence[Column], group_cols: Sequence[str]
) -> Column | None:
    """Regress ``target`` on finite ``features`` and return the prediction expression, or None if ``df`` is empty.

    The expression applies to any DataFrame with the same columns. Differences between the groups defined by
    ``group_cols`` do not bias the slopes. They remain in the residuals, whose overall mean is 0.
    """
    variables = [
        variable.cast("double").alias(f"x{index}")
        for index, variable in enumerate([*features, target])
    ]
    n_vars = len(variables)
    index_pairs = list(combinations_with_replacement(range(n_vars), 2))
    agg_exprs = [
        "count(*)",
        *(f"sum(x{index})" for index in range(n_vars)),
        *(
            f"sum(x{row} * x{column}) - sum(x{row}) * avg(x{column})"
            for row, column in index_pairs
        ),
    ]
    agg_cols = [F.expr(expr).alias(f"m{index}") for index, expr in enumerate(agg_exprs)]
    group_stats_df = (
        df.select(*group_cols, *variables).groupBy(*group_cols).agg(*agg_cols)
    )
    n_rows, *sums = group_stats_df.agg(
        *(F.sum(f"m{index}") for index in range(len(agg_exprs)))
    ).first()
    if not n_rows:
        return None
    means = np.array(sums[:n_vars]) / n_rows
    scatter = np.zeros((n_vars, n_vars))
    row, column = np.transpose(index_pairs)
    scatter[row, column] = scatter[column, row] = sums[n_vars:]
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * n_rows * np.eye(n_vars - 1),
        scatter[:-1, -1],
    )
    terms = (
        feature * float(slope) for feature, slope in zip(features, slopes, strict=True)
    )
    return sum_of(terms) + float(means[-1] - slopes @ means[:-1])
