"""Home loans priced off the three-month rate, and correlations between that rate and flat sales.

Rates are first aggregated to one row per calendar month. The supported date range spans at most 120,000 months,
so the result is safe to window in a single partition and to broadcast. Loan calculations never shuffle the sales.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlake.analytics.rates import clean_rates
from flatlake.analytics.sales import filter_valid_months, filter_valid_prices
from flatlake.analytics.trends import compute_monthly_town_psm
from flatlake.frames import create_small_df
from flatlake.taxonomy import DEFAULT_TAXONOMY, Taxonomy


@dataclass(frozen=True)
class LoanTerms:
    """Terms of a floating-rate home loan. ``margin`` is added to the three-month rate, in percent per year."""

    share_of_price: float = 0.75
    n_payments: int = 300
    margin: float = 1.0
    lowest_monthly_rate: float = 0.0001
    payments_per_reset: int = 3


def _amortized_payment(
    balance: Column, monthly_rate: Column, remaining_payments: Column
) -> Column:
    return balance * monthly_rate / (1 - F.pow(1 + monthly_rate, -remaining_payments))


def _get_monthly_loan_rates(
    rates: DataFrame, terms: LoanTerms, last_month: Column
) -> DataFrame:
    """Return each month's loan rate through ``last_month``, as of the latest valid day before it, however old."""
    rate_periods = (
        clean_rates(rates)
        .groupBy("end_of_day")
        .agg((F.avg("comp_3m_sora") + terms.margin).alias("annual_rate"))
        .groupBy(F.add_months(F.trunc("end_of_day", "month"), 1).alias("since"))
        .agg(
            F.max("end_of_day").alias("rate_day"),
            F.max_by("annual_rate", "end_of_day").alias("annual_rate"),
        )
        .withColumn(
            "until", F.add_months(F.lead("since").over(Window.orderBy("since")), -1)
        )
        .withColumn("until", F.least("until", last_month))
    )
    return rate_periods.filter(F.col("since") <= F.col("until")).select(
        F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        ),
        "rate_day",
        "annual_rate",
        F.greatest(F.col("annual_rate") / 1200, F.lit(terms.lowest_monthly_rate)).alias(
            "monthly_rate"
        ),
    )


def compute_first_instalments(
    sales: DataFrame, rates: DataFrame, terms: LoanTerms = LoanTerms()
) -> DataFrame:
    """Compute each sale's monthly payment at the latest rate before its month, or null if there is no earlier rate."""
    last_month = filter_valid_months(sales.select("month")).agg(F.max("month")).scalar()
    principal = terms.share_of_price * F.col("resale_price")
    instalment = _amortized_payment(
        principal, F.col("monthly_rate"), F.lit(terms.n_payments)
    )
    return (
        filter_valid_prices(sales)
        .join(
            F.broadcast(_get_monthly_loan_rates(rates, terms, last_month)),
            "month",
            "left",
        )
        .select("record_id", "rate_day", "annual_rate", instalment.alias("instalment"))
    )


def compute_loan_balances(
    sales: DataFrame, rates: DataFrame, last_month: date, terms: LoanTerms = LoanTerms()
) -> DataFrame:
    """Amortize each loan from its sale month through ``last_month``, resetting the rate and payment per ``terms``.

    All amounts are proportional to the principal, so a one-dollar loan is amortized once per start month
    and the result is scaled for each sale.
    """

    def apply_payment(loan: Column, index: Column) -> Column:
        is_reset = index % terms.payments_per_reset == 0
        rate = F.col("rates")[index - index % terms.payments_per_reset]
        new_payment = _amortized_payment(loan.balance, rate, terms.n_payments - index)
        payment = F.when(is_reset, new_payment).otherwise(loan.last_payment)
        interest = loan.balance * rate
        balance = F.when(
            index + 1 < terms.n_payments, loan.balance + interest - payment
        ).otherwise(0.0)
        return _loan_state(payment, loan.interest_paid + interest, balance)

    loan_term_window = Window.orderBy("month").rowsBetween(0, terms.n_payments - 1)
    payment_indices = F.sequence(F.lit(0), F.size("rates") - 1)
    unit_loans = (
        _get_monthly_loan_rates(rates, terms, F.lit(last_month))
        .withColumn("rates", F.collect_list("monthly_rate").over(loan_term_window))
        .select(
            "month",
            F.size("rates").alias("n_payments"),
            F.aggregate(
                payment_indices,
                _loan_state(F.lit(0.0), F.lit(0.0), F.lit(1.0)),
                apply_payment,
            ).alias("loan"),
        )
    )
    principal = terms.share_of_price * F.col("resale_price")
    scaled_amounts = [
        (principal * F.col("loan")[name]).alias(name)
        for name in ("last_payment", "interest_paid", "balance")
    ]
    return (
        filter_valid_prices(sales)
        .join(F.broadcast(unit_loans), "month")
        .select("record_id", "n_payments", *scaled_amounts)
    )


def _loan_state(last_payment: Column, interest_paid: Column, balance: Column) -> Column:
    return F.struct(
        last_payment.alias("last_payment"),
        interest_paid.alias("interest_paid"),
        balance.alias("balance"),
    )


def compute_rate_correlations(
    sales: DataFrame,
    rates: DataFrame,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    max_lag: int = 12,
) -> DataFrame:
    """Correlate monthly price and sales volume with the lagged three-month rate, for each known town and lag."""

    def has_variance(col_name: str) -> Column:
        # Use a relative tolerance: means of identical values can differ due to floating-point error.
        return F.max(col_name) - F.min(col_name) > 1e-12 * F.max(F.abs(col_name))

    def correlate_with_rate(col_name: str) -> Column:
        pearson = F.try_divide(
            F.covar_pop("rate", col_name), F.stddev_pop("rate") * F.stddev_pop(col_name)
        )
        return F.when(
            (F.count("*") >= 3) & has_variance("rate") & has_variance(col_name), pearson
        )

    lagged_rates = (
        clean_rates(rates)
        .groupBy(F.trunc("end_of_day", "month").alias("month"))
        .agg(F.avg("comp_3m_sora").alias("rate"))
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("month", F.add_months("month", "lag_months"))
    )
    correlations = (
        compute_monthly_town_psm(sales.filter(taxonomy.knows(F.col("town"))))
        .join(lagged_rates, "month")
        .groupBy("town", "lag_months")
        .agg(
            F.count("*").alias("n_months"),
            correlate_with_rate("mean_psm").alias("price_corr"),
            correlate_with_rate("n_sales").alias("volume_corr"),
        )
    )
    town_lag_pairs = [
        (town, lag) for town in taxonomy.towns for lag in range(max_lag + 1)
    ]
    grid = create_small_df(
        sales.sparkSession, town_lag_pairs, "town string, lag_months int"
    )
    return grid.join(correlations, ["town", "lag_months"], "left").fillna(
        {"n_months": 0}
    )
