"""Tests for sales and rates curation and incremental record selection."""

from __future__ import annotations

from collections import Counter
from datetime import date
from math import nan

import pytest

from flatlake.feeds import RATES, RESALE
from flatlake.frames import create_small_df
from flatlake.operators.curation import curate_rates, curate_resale, narrow_numerics
from flatlake.operators.selection import (
    batch_bounds,
    closed_months_after,
    order_by_period,
    select_increment,
)
from flatlake.schemas import CURATED_RATE_TYPES, CURATED_SALE_TYPES, SALE_COLUMNS
from flatlake.sources.tables import read_table
from flatlake.taxonomy import TOWN_RULES, Taxonomy
from tests.support.compare import count_row_occurrences, count_column_values
from tests.support.rows import create_input_df, rate, sale, create_sales_df

UNCATEGORIZED = ("Uncategorized", "Uncategorized")
DAY = date(2022, 7, 4)


def test_curate_resale_preserves_all_rows_and_matches_towns_exactly(spark):
    cases = [
        ("2022-06", "BEDOK", date(2022, 6, 1), "Mature", "East"),
        ("2022-06", "BEDOK", date(2022, 6, 1), "Mature", "East"),
        ("2022-07", "TENGAH", date(2022, 7, 1), "Non-Mature", "West"),
        ("2022-12", "KALLANG/WHAMPOA", date(2022, 12, 1), "Mature", "Central"),
        ("2023-01", "bedok", date(2023, 1, 1), *UNCATEGORIZED),
        ("2023-01", "BEDOK ", date(2023, 1, 1), *UNCATEGORIZED),
        ("2023-01", None, date(2023, 1, 1), *UNCATEGORIZED),
        ("2022-13", "YISHUN", None, "Non-Mature", "North"),
    ]
    raw_df = create_sales_df(
        spark, [sale(month, town=town) for month, town, *_ in cases]
    ).select(*SALE_COLUMNS)
    curated_df = curate_resale(raw_df)
    assert curated_df.dtypes == list(CURATED_SALE_TYPES.items())
    assert count_row_occurrences(
        curated_df, "town", "month", "maturity", "region"
    ) == Counter(case[1:] for case in cases)


def test_first_matching_town_rule_takes_precedence(spark):
    taxonomy = Taxonomy([("BEDOK", "Young", "South"), ("BEDOK", "Mature", "East")])
    curated_df = curate_resale(
        create_sales_df(spark, [sale(), sale(town="YISHUN")]), taxonomy
    )
    assert set(count_row_occurrences(curated_df, "maturity", "region")) == {
        ("Young", "South"),
        UNCATEGORIZED,
    }


def test_built_in_town_rules_match_sample_data(spark, sample_dir):
    assert set(
        count_row_occurrences(read_table(spark, sample_dir, "town_taxonomy"))
    ) == set(TOWN_RULES)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        pytest.param([{}], [(DAY, 1.5)], id="nulls in unused fields"),
        pytest.param(
            [{"comp_6m_sora": None}, {"sora": nan}, {"end_of_day": None}],
            [],
            id="incomplete",
        ),
        pytest.param(
            [{"timestamp": "1"}, {"timestamp": "2"}], [(DAY, 1.5)], id="copies"
        ),
        pytest.param([{}, {"sora": 1.75}], [(DAY, 1.5), (DAY, 1.75)], id="versions"),
        pytest.param(
            [{"sora": 1.00000001}, {"sora": 1.00000002}],
            [(DAY, 1.0)] * 2,
            id="equal when narrowed",
        ),
        pytest.param(
            [{"end_of_day": "junk"}, {"end_of_day": ""}],
            [(None, 1.5)] * 2,
            id="invalid days",
        ),
    ],
)
def test_curate_rates_filters_and_deduplicates_before_casting(spark, changes, expected):
    curated_df = curate_rates(
        create_input_df(
            spark, "rates_raw", [rate(str(DAY)) | overrides for overrides in changes]
        )
    )
    assert curated_df.dtypes == list(CURATED_RATE_TYPES.items())
    assert count_row_occurrences(curated_df, "end_of_day", "sora") == Counter(expected)


def test_narrow_numerics_returns_null_on_overflow_and_preserves_other_types(spark):
    df = create_small_df(
        spark,
        [(2**31, 1234567.89, [2**40])],
        "whole bigint, fraction double, list array<bigint>",
    )
    assert tuple(narrow_numerics(df).first()) == (None, 1234567.875, [2**40])


@pytest.mark.parametrize(
    ("mark", "expected"),
    [
        (None, [None, "unknown", "2022-11", "2022-12", "2023-02"]),
        ("2022-11", ["2022-12", "2023-02"]),
    ],
)
def test_monthly_increment_excludes_current_month(spark, mark, expected):
    sales_df = create_sales_df(
        spark, map(sale, [None, "unknown", "2022-11", "2022-12", "2023-01", "2023-02"])
    )
    assert count_column_values(
        select_increment(sales_df, RESALE, mark, date(2023, 1, 2)), "month"
    ) == Counter(expected)


def test_daily_increment_includes_watermark_day(spark):
    rates_df = create_input_df(
        spark,
        "rates_raw",
        map(rate, ["2023-01-03", "junk", "2022-12-30", "2022-12-29"]),
    )
    increment_df = order_by_period(
        select_increment(rates_df, RATES, "2022-12-30", date(2023, 1, 4)), RATES
    )
    assert [row.end_of_day for row in increment_df.collect()] == [
        "2022-12-30",
        "2023-01-03",
    ]
    assert tuple(batch_bounds(rates_df, RATES).first()) == (
        "2022-12-29",
        "2023-01-03",
        4,
    )


def test_closed_months_span_year_boundaries():
    assert closed_months_after("2022-11", "2023-02", date(2023, 2, 2)) == [
        "2022-12",
        "2023-01",
    ]
    assert len(closed_months_after("2021-03", "2022-05", date(2022, 6, 2))) == 14
    assert closed_months_after("2022-08", "2022-07", date(2022, 9, 2)) == []
