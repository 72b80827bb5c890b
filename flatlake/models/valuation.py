"""Flat valuation from past sales: a regression on numeric features, plus flat type, flat model and location effects.

Every town, flat type, flat model and block in the training data has its own effect. Effects are kept in DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.analytics.sales import (
    filter_valid_months,
    is_month_before,
    filter_valid_prices,
)
from flatlake.frames import all_not_null
from flatlake.functions.flats import is_valid_lease_year, mid_storey
from flatlake.functions.numbers import MAX_LOG, clamp
from flatlake.functions.periods import month_gap
from flatlake.models.regression import fit_linear
from flatlake.operators.skew import lookup_join, salted_join
from flatlake.schemas import BLOCK_KEYS
from flatlake.storage import materialize

# Categorical features, in the order they are fitted to the residuals. Flat type is crossed with has_area because
# it is the only proxy for size when the area is missing.
FEATURES = (("flat_type", "has_area"), ("town",), ("flat_model",))
FEATURE_COLUMNS = [name for feature in FEATURES for name in feature]

# Areas outside this range (square metres) are typos or were entered in square feet.
VALID_AREA_RANGE = (15, 400)

# Numeric features are centred on a typical flat, so missing values can reasonably be imputed as zero.
TYPICAL_AREA = 95
TYPICAL_STOREY = 8
TYPICAL_LEASE_AGE = 25

# The recent trend is fitted over this many years and extrapolated for at most one year.
RECENT_YEARS = 1.5

# Log residuals are clipped to this magnitude to limit the impact of a mistyped price on its block's premium.
MAX_RESIDUAL = 0.35

# Weight of the zero-premium prior, in sales. A block with this many sales has its premium shrunk by half.
PRIOR_SALES = 1.0

# Prior weight for categorical effects. Rare categories are mostly misspellings, so they need stronger shrinkage.
PRIOR_FEATURE_SALES = 5.0


@dataclass(frozen=True)
class ValuationModel:
    """A fitted model: a ``log_price`` regression expression, categorical ``effects`` and block ``premiums``."""

    log_price: Column
    effects: Mapping[tuple[str, ...], DataFrame]
    premiums: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, cutoff: date) -> ValuationModel | None:
        """Train on sales with a valid price in the months before ``cutoff``. Return None if there are none."""
        train_df = filter_valid_prices(
            sales.filter(is_month_before(sales, cutoff))
        ).withColumn("has_area", _has_valid_area())
        target = F.log("resale_price")
        log_price = fit_linear(train_df, target, _numbers(cutoff), FEATURE_COLUMNS)
        if log_price is None:
            return None
        effects = _fit_effects(train_df.withColumn("residual", target - log_price))
        residual = clamp(target - F.col("log_price"), -MAX_RESIDUAL, MAX_RESIDUAL)
        blocks = _with_effects(
            train_df.filter(all_not_null(BLOCK_KEYS)), log_price, effects
        ).groupBy(*BLOCK_KEYS)
        return cls(
            log_price,
            effects,
            blocks.agg(
                (F.sum(residual) / (F.count("*") + PRIOR_SALES)).alias("premium")
            ),
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Return ``predicted_price`` for each sale with a valid month.

        Any other value may be missing. The actual price is not read.
        """
        scored_df = _with_effects(
            filter_valid_months(sales).withColumn("has_area", _has_valid_area()),
            self.log_price,
            self.effects,
        )
        joined_df = salted_join(
            scored_df, self.premiums, BLOCK_KEYS, spread_by="record_id", how="left"
        )
        log_price = clamp(
            F.col("log_price") + F.coalesce("premium", F.lit(0.0)), -MAX_LOG, MAX_LOG
        )
        return joined_df.select("record_id", F.exp(log_price).alias("predicted_price"))


def value_later_sales(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on sales before ``cutoff`` and predict prices from ``cutoff`` on. Return no rows without training data."""
    model = ValuationModel.fit(sales, cutoff)
    if model is None:
        return sales.select(
            "record_id", F.lit(None).cast("double").alias("predicted_price")
        ).filter(F.lit(False))
    return model.predict(sales.filter(~is_month_before(sales, cutoff)))


def _fit_effects(train_df: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Fit categorical effects sequentially, each as the shrunken mean ``residual`` net of the previous effects."""
    combinations_df = materialize(
        train_df.groupBy(*FEATURE_COLUMNS).agg(
            F.count("*").alias("n"), F.avg("residual").alias("residual")
        )
    )
    residual_sum = F.sum(F.col("n") * (F.col("residual") - F.col("log_price")))
    effects = {}
    for feature in FEATURES:
        grouped = _with_effects(combinations_df, F.lit(0.0), effects).groupBy(*feature)
        effects[feature] = materialize(
            grouped.agg(
                (residual_sum / (F.sum("n") + PRIOR_FEATURE_SALES)).alias("effect")
            )
        )
    return effects


def _with_effects(
    df: DataFrame, baseline: Column, effects: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Add ``log_price`` as ``baseline`` plus the row's categorical effects. Unseen categories contribute 0."""
    df = df.withColumn("log_price", baseline)
    for feature, effect_df in effects.items():
        joined_df = lookup_join(
            df, effect_df, feature, F.spark_partition_id(), how="left"
        )
        df = joined_df.withColumn(
            "log_price", F.col("log_price") + F.coalesce("effect", F.lit(0.0))
        ).drop("effect")
    return df


def _has_valid_area() -> Column:
    return F.coalesce(F.col("floor_area_sqm").between(*VALID_AREA_RANGE), F.lit(False))


def _numbers(cutoff: date) -> list[Column]:
    """Build the numeric features: area, storey, lease age and a piecewise linear time trend with two knots.

    The trend is anchored at ``cutoff``, the first month excluded from training.
    """
    lease_year = F.col("lease_commence_date")
    sale_year = F.col("sale_year")
    age = (
        F.when(
            is_valid_lease_year(lease_year, sale_year),
            clamp(sale_year - lease_year, 0, 99) - TYPICAL_LEASE_AGE,
        )
        / 10
    )
    years = clamp(month_gap(F.col("month"), F.lit(cutoff)) / 12, -30, 1)
    flat_features = [
        F.when(_has_valid_area(), F.log(F.col("floor_area_sqm") / TYPICAL_AREA)),
        (mid_storey(F.col("storey_range")) - TYPICAL_STOREY) / 10,
        age,
        F.pow(age, 2),
    ]
    trend_features = [
        years,
        F.greatest(years, F.lit(-2 * RECENT_YEARS)),
        F.greatest(years, F.lit(-RECENT_YEARS)),
    ]
    return [
        *(F.coalesce(feature, F.lit(0.0)) for feature in flat_features),
        *trend_features,
    ]
