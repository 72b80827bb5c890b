"""Overflow and precision loss from downcasting numeric columns to 32-bit types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flatlake.functions.numbers import finite

FLOAT32_MAX = 3.4028234663852886e38


def measure_narrowing_loss(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's finite, overflowing and changed value counts and maximum absolute error in one pass."""

    def build_loss_metrics(name: str) -> Column:
        if isinstance(df.schema[name].dataType, IntegralType):
            value = F.col(name)
            narrowed = value.try_cast("int")
        else:
            value = finite(F.col(name))
            narrowed = F.when(F.abs(value) <= FLOAT32_MAX, value.cast("float"))
        abs_error = F.abs(value.cast("double") - narrowed.cast("double"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            (F.count(value) - F.count(narrowed)).alias("n_overflow"),
            F.count_if(abs_error > 0).alias("n_changed"),
            F.coalesce(F.max(abs_error), F.lit(0.0)).alias("max_abs_error"),
        )

    return df.agg(F.array(*map(build_loss_metrics, columns)).alias("measures")).select(
        F.inline("measures")
    )
