"""User-defined views over the tables in a loaded data lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlake.analytics.prices import price_summary
from flatlake.analytics.rates import TREND_MEASURES
from flatlake.feeds import RATES, RESALE
from flatlake.sinks.rates_table import RatesTable
from flatlake.sinks.sales_table import SalesTable


def build_monthly_view(
    spark: SparkSession,
    lake_path: str,
    group_col: str,
    first: date | None = None,
    last: date | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Aggregate the sales matching ``where`` by month and ``group_col``, and join each month's mean rates.

    Reads only the partitions for the months from ``first`` to ``last`` and writes nothing. The output columns are
    ``month``, ``group_value``, ``n_sales``, ``mean_price`` and the mean rates (null for months without rate data).
    """
    sales = (
        SalesTable(spark, f"{lake_path}/{RESALE.kind}/table")
        .read()
        .filter(F.col("month").isNotNull())
    )
    rates = RatesTable(spark, f"{lake_path}/{RATES.kind}/table").read()
    if first is not None:
        first = first.replace(day=1)
        sales = sales.filter(F.col("month") >= first)
        rates = rates.filter(F.col("end_of_day") >= first)
    if last is not None:
        sales = sales.filter(F.col("month") <= last)
        rates = rates.filter(F.col("end_of_day") <= F.last_day(F.lit(last)))
    monthly_prices = price_summary(
        sales.withColumn("group_value", F.col(group_col).cast("string")),
        ["month", "group_value"],
        where,
    )
    mean_exprs = [
        F.avg(rate_col).alias(name) for name, rate_col in TREND_MEASURES.items()
    ]
    # Safe to broadcast: there is only one row per calendar month.
    monthly_rates = F.broadcast(
        rates.groupBy(F.trunc("end_of_day", "month").alias("month")).agg(*mean_exprs)
    )
    return monthly_prices.drop("min_price", "max_price").join(
        monthly_rates, "month", "left"
    )
