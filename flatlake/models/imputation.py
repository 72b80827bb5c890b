"""Impute missing flat models in sales records.

Flats of the same type in a block nearly always share a model, and each model has typical floor areas and
construction years. The classifier therefore takes a majority vote in the most specific group seen in training.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import all_not_null
from flatlake.functions.periods import utc_timestamp_literal
from flatlake.operators.skew import lookup_join, salted_join
from flatlake.schemas import BLOCK_KEYS
from flatlake.storage import materialize


def _build_fallback_keys() -> dict[str, Column]:
    """Return the grouping key for each fallback level, from most to least specific."""
    lease_year_bucket = F.floor(F.col("lease_commence_date") / 5)
    return {
        "same_block": F.when(
            all_not_null(BLOCK_KEYS), F.xxhash64(*BLOCK_KEYS, "flat_type")
        ),
        "same_size": F.xxhash64(
            "flat_type", F.floor("floor_area_sqm"), lease_year_bucket
        ),
        "same_era": F.xxhash64("flat_type", lease_year_bucket),
    }


def predict_flat_models(training: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a ``predicted_model`` for each row of ``sales``, chosen from the upper-cased models in ``training``.

    ``is_missing`` flags sales whose own flat model is null. The result is empty if there are no labelled rows.
    """
    fallback_keys = _build_fallback_keys()
    labelled = training.filter(F.col("flat_model").isNotNull()).withColumns(
        fallback_keys | {"label": F.upper("flat_model")}
    )
    block_votes = labelled.filter(F.col("same_block").isNotNull()).withColumn(
        "count", F.lit(1)
    )
    fallback_votes = materialize(
        labelled.groupBy("same_size", "same_era", "label").count()
    )
    global_mode = _select_majority_labels(fallback_votes, [], "label").first().label

    # Only the block lookup grows with the data, so it is the only join that shuffles the sales.
    predictions = sales.withColumns(fallback_keys).select(
        "record_id", F.col("flat_model").isNull().alias("is_missing"), *fallback_keys
    )
    predictions = salted_join(
        predictions,
        _select_majority_labels(block_votes, ["same_block"], "by_block"),
        ["same_block"],
        "record_id",
        "left",
    )
    for join_key, output_col in (("same_size", "by_size"), ("same_era", "by_era")):
        predictions = lookup_join(
            predictions,
            _select_majority_labels(fallback_votes, [join_key], output_col),
            [join_key],
            "record_id",
            "left",
        )
    label = F.coalesce("by_block", "by_size", "by_era", F.lit(global_mode))
    return predictions.select(
        "record_id", "is_missing", label.alias("predicted_model")
    ).filter(F.lit(global_mode is not None))


def _select_majority_labels(
    votes: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the most frequent label in each group. Ties go to the alphabetically last label."""
    totals = votes.groupBy(*keys, "label").agg(F.sum("count").alias("count"))
    return totals.groupBy(*keys).agg(
        F.max(F.struct("count", "label")).label.alias(output_col)
    )


def impute_flat_models(sales: DataFrame, holdout_start: datetime) -> DataFrame:
    """Predict missing flat models, plus those of all sales published since ``holdout_start`` to measure accuracy."""
    is_training = F.col("flat_model").isNotNull() & (
        F.col("published_at") < utc_timestamp_literal(holdout_start)
    )
    return predict_flat_models(sales.filter(is_training), sales.filter(~is_training))
