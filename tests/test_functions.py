"""Tests for column expressions on well-formed and malformed input."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from flatlake.frames import create_small_df
from flatlake.functions import flats, numbers, paths, periods
from flatlake.functions.documents import parse_json_object


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Return a helper that asserts an expression maps each input to its expected value, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    session.conf.set("spark.sql.session.timeZone", "Asia/Singapore")

    def assert_expression(expression, expected, *dtypes):
        inputs = [case if isinstance(case, tuple) else (case,) for case in expected]
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes or ["string"])
        )
        df = create_small_df(session, inputs, schema)
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert {
            case: result for case, (result,) in zip(expected, results, strict=True)
        } == expected

    return assert_expression


def test_parse_month_requires_exact_format(check):
    invalid = [
        None,
        "",
        "2021-13",
        "2021-00",
        "0000-01",
        "2022-1",
        " 2022-01",
        "2022-01\n",
        "2022-01-01",
        "２０２２-01",
    ]
    check(periods.parse_month, {"2022-07": date(2022, 7, 1)} | dict.fromkeys(invalid))


def test_parse_day_requires_exact_format_and_valid_date(check):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2022-04-31",
        "2022-07",
        "2022-7-04",
        "2022-07-04 ",
        "2022-07-04T10:00",
    ]
    check(periods.parse_day, {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid))


def test_month_and_day_gaps_span_year_boundaries(check):
    january = date(2023, 1, 1)
    december = date(2022, 12, 1)
    check(
        periods.month_gap,
        {(january, december): 1, (december, january): -1, (january, None): None},
        "date",
        "date",
    )
    check(periods.day_gap, {(date(2023, 1, 3), date(2022, 12, 30)): 4}, "date", "date")


def test_missing_months_returns_months_after_watermark(check):
    cases = {
        (date(2022, 11, 1), date(2023, 1, 1)): '{"month":["2022-12","2023-01"]}',
        (date(2022, 7, 1), date(2022, 7, 1)): '{"month":[]}',
        (date(2022, 8, 1), date(2022, 7, 1)): '{"month":[]}',
        (None, date(2022, 7, 1)): '{"month":[]}',
    }
    check(
        lambda watermark, latest: periods.month_filter_json(
            periods.missing_months(watermark, latest)
        ),
        cases,
        "date",
        "date",
    )


def test_timestamps_are_independent_of_session_time_zone(check):
    check(periods.load_time, {date(2022, 12, 1): datetime(2023, 1, 2, 12)}, "date")
    check(
        lambda seconds: periods.to_utc(F.timestamp_seconds(seconds)),
        {1672531200: datetime(2023, 1, 1)},
        "bigint",
    )


def test_path_functions_preserve_dataset_name(check):
    raw_path = "raw_json.json/raw/2022-01_2022-02.json"
    cases = {
        ("raw_json.json", "2022-01", "2022-02"): raw_path,
        ("a", None, None): "a/raw/undated.json",
    }
    check(paths.batch_path, cases, "string", "string", "string")
    check(
        paths.curated_path,
        {raw_path: "raw_json.json/transformed/2022-01_2022-02.parquet"},
    )
    check(paths.curated_path, {"raw/raw/a_b.json": "raw/transformed/a_b.parquet"})
    check(paths.start_from_path, {raw_path: "2022-01"})
    check(paths.mark_from_path, {raw_path: "2022-02"})


def test_raw_batch_path_requires_valid_bounds_of_same_granularity(check):
    batch_path = "a/raw/2022-01-01_2022-02-28.json"
    invalid = [
        f"{batch_path}.bak",
        f"x/{batch_path}",
        batch_path.replace("28", "30"),
        "a/raw/2022-01_2022-02-01.json",
        batch_path.upper(),
    ]
    check(
        paths.raw_batch_of,
        {batch_path: batch_path, f"{batch_path}/part-0": batch_path}
        | dict.fromkeys(invalid),
    )


def test_parses_numbers_from_strings(check):
    invalid = [None, "", "410,000", "28D", "1f", "0x1p3", "n/a", '"1.5"']
    check(
        numbers.parse_number,
        {"1.5": 1.5, "1e3": 1000.0, '"-Infinity"': -inf} | dict.fromkeys(invalid),
    )
    check(lambda text: F.isnan(numbers.parse_number(text)), {"NaN": True})
    check(
        numbers.parse_whole,
        {"1979": 1979, "1979.0": 1979, "1979.5": None, "9" * 19: None, "NaN": None},
    )
    check(numbers.finite, {0.0: 0.0, nan: None, inf: None, -inf: None}, "double")


def test_parses_leases_and_storeys_from_free_text(check):
    leases = {
        "61": 732,
        " 61 YEARS ": 732,
        "61 years 04 months": 736,
        "1 year 1 month": 13,
    }
    check(
        flats.lease_months_left,
        leases | dict.fromkeys([None, "", "tbc", "100 years", "61 years 4"]),
    )
    check(
        flats.is_storey_range,
        {"07 TO 09": True, "09 TO 07": False, "07-09": False, "07 TO 09\n": False},
    )
    check(flats.mid_storey, {"07 TO 09": 8.0, "10 TO 07": 8.5, "GROUND": None})


def test_parse_json_object_requires_single_well_formed_object(check):
    invalid = [
        None,
        "",
        "null",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]}',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
    ]
    check(
        lambda text: parse_json_object(text, "a string").a,
        {' {"b": [], "a": 1}\n': "1"} | dict.fromkeys(invalid),
    )
