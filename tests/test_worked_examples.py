"""Tests that compare reports on small synthetic edge-case inputs with hand-calculated values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import inf, nan
from typing import NamedTuple

import pyarrow as pa
import pytest

from flatlake.plans import monitoring, prices, quality, rates
from flatlake.plans.catalogue import get_all_plans, get_topic_plans, load_sql_statements
from tests.support.compare import assert_same_result
from tests.support.rows import (
    DEFAULT_TIMESTAMP,
    make_document,
    assign_sale_ids,
    make_page,
    make_page_body,
    rate,
    sale,
    to_split_json,
    write_tables,
)

JUNE = date(2022, 6, 1)
SECOND = timedelta(seconds=1)


class PlanExample(NamedTuple):
    """A plan's input ``tables`` and expected ``rows`` after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def sales(*rows: dict) -> dict:
    return {"resale_raw": assign_sale_ids(rows)}


def at_psm(psm: float, month: str = "2022-06", **changes) -> dict:
    """Build a sale record with the given price per square metre."""
    area = changes.pop("floor_area_sqm", 100.0)
    return sale(month, floor_area_sqm=area, resale_price=psm * area, **changes)


def make_rate_tables(*records: dict) -> dict:
    return {"rate_pages": [make_page(1, records)]}


def probe(dataset: str, latest: str) -> dict:
    grain, field = (
        ("month", "month") if len(latest) == len("yyyy-MM") else ("day", "end_of_day")
    )
    return {
        "dataset": dataset,
        "grain": grain,
        "probed_at": datetime(2023, 2, 2),
        "body": make_page_body([{field: latest}]),
    }


def make_load_record(dataset: str, lo: str, hi: str, n_rows: int = 1) -> dict:
    path = f"{dataset}/raw/{lo}_{hi}.json"
    return {
        "dataset": dataset,
        "lo": lo,
        "hi": hi,
        "path": path,
        "n_rows": n_rows,
        "loaded_at": DEFAULT_TIMESTAMP,
    }


def make_file_metadata(
    path: str, modification_time: datetime = DEFAULT_TIMESTAMP, size: int = 10
) -> dict:
    return {"path": path, "modification_time": modification_time, "size_bytes": size}


def snapshot(file_id: int, taken_on: date, *lease_years: str) -> list[dict]:
    lines = [
        ",".join(sale()),
        *(
            ",".join(map(str, sale(lease_commence_date=year).values()))
            for year in lease_years
        ),
    ]
    return [
        {"file_id": file_id, "taken_on": taken_on, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


MONITORING_EXAMPLES = {
    "monthly_freshness_gate": PlanExample(
        {
            "feed_probes": [
                probe("a", "2023-01"),
                probe("b", "2022-12"),
                probe("c", "2021-12"),
                probe("d", "2023-13"),
            ],
            "load_manifest": [
                make_load_record(name, "2022-01", hi)
                for name in "abcd"
                for hi in ("2022-12", "2022-03", "junk")
            ],
        },
        "dataset month_gap has_new",
        [("a", 1, True), ("b", 0, False), ("c", -12, False), ("d", None, True)],
    ),
    "daily_freshness_gate": PlanExample(
        {
            "feed_probes": [
                probe("a", "2020-03-01"),
                probe("b", "2020-02-28"),
                probe("new", "2020-03-01"),
            ],
            "load_manifest": [
                make_load_record(name, "2020-01-01", hi)
                for name in "ab"
                for hi in ("2020-02-28", "2020-02-30")
            ],
        },
        "dataset day_gap has_new",
        [("a", 2, True), ("b", 0, False), ("new", None, True)],
    ),
    "extract_request_plan": PlanExample(
        {
            "feed_probes": list(
                map(
                    probe,
                    "abcde",
                    ["2023-02", "2023-02", "2023-01-02", "2023-00", "2023-02"],
                )
            ),
            "load_manifest": [
                make_load_record(name, hi, hi)
                for name, hi in {
                    "a": "2022-11",
                    "b": "2023-01",
                    "c": "2022-12-31",
                    "d": "2022-11",
                }.items()
            ],
        },
        "dataset action n_periods request_filter",
        [
            ("a", "incremental", 2, '{"month":["2022-12","2023-01"]}'),
            ("b", "skip", None, None),
            ("c", "incremental", 3, "2022-12-31,2023-01-02"),
            ("d", "probe_failed", None, None),
            ("e", "full", None, None),
        ],
    ),
    "list_raw_batches": PlanExample(
        {
            "lake_objects": [
                *(
                    make_file_metadata(f"raw_json/raw/2022-01_2022-02.json{suffix}")
                    for suffix in ("/part-0", "/_SUCCESS", ".bak")
                ),
                make_file_metadata("a/raw/2022-01_2022-02-01.json"),
            ]
        },
        "dataset lo hi n_objects size_bytes",
        [("raw_json", "2022-01", "2022-02", 2, 20)],
    ),
    "landed_mark_check": PlanExample(
        {
            "lake_objects": [
                *(
                    make_file_metadata(f"{name}/raw/2022-02_2022-02.json")
                    for name in ("touched", "tied")
                ),
                make_file_metadata(
                    "touched/raw/2022-01_2022-01.json", DEFAULT_TIMESTAMP + SECOND
                ),
                make_file_metadata("tied/raw/2022-01_2022-01.json"),
            ],
            "load_manifest": [
                make_load_record(name, "2022-02", "2022-02")
                for name in ("touched", "tied", "expired")
            ],
        },
        "dataset landed_mark agrees",
        [
            ("touched", "2022-01", False),
            ("tied", "2022-02", True),
            ("expired", None, False),
        ],
    ),
    "unfinished_batches": PlanExample(
        {
            "lake_objects": [
                *(
                    make_file_metadata(f"{name}/raw/2022-01_2022-01.json")
                    for name in ("raw", "unmarked", "done")
                ),
                make_file_metadata("raw/transformed/2022-01_2022-01.parquet/_SUCCESS"),
                make_file_metadata(
                    "unmarked/transformed/2022-01_2022-01.parquet/part-0"
                ),
            ],
            "load_manifest": [make_load_record("done", "2022-01", "2022-01")],
        },
        "dataset next_step",
        [("raw", "load"), ("unmarked", "transform")],
    ),
    "manifest_coverage": PlanExample(
        {
            "load_manifest": [
                make_load_record("a", *span.split())
                for span in (
                    "2021-10 2021-12",
                    "2022-01 2022-03",
                    "2022-02 2022-04",
                    *["2022-06 2022-06"] * 2,
                )
            ]
        },
        "first_period last_period n_batches n_reloaded gap_before",
        [("2021-10", "2022-04", 3, 2, None), ("2022-06", "2022-06", 1, 0, 1)],
    ),
    "load_volume_check": PlanExample(
        {
            "load_manifest": [
                make_load_record("a", "2022-01", "2022-02", n_rows)
                for n_rows in (98, 100, 200, 400, 402)
            ]
        },
        "rows_per_period usual_rows_per_period verdict",
        [
            (49, 100, "low"),
            (50, 100, "usual"),
            (100, 100, "usual"),
            (200, 100, "usual"),
            (201, 100, "high"),
        ],
    ),
    "lake_expiry_report": PlanExample(
        {
            "lake_objects": [
                make_file_metadata(
                    "old/raw/2022-01_2022-01.json", datetime(2023, 3, 3, 12)
                ),
                make_file_metadata("old/notes.txt", datetime(2023, 4, 1), size=3),
                make_file_metadata(
                    "young/raw/2022-01_2022-01.json", datetime(2023, 3, 3, 12) + SECOND
                ),
            ]
        },
        "dataset n_expired bytes_expired bytes_kept mark_lost",
        [("old", 1, 10, 3, True), ("young", 0, 0, 10, False)],
    ),
    "pull_completeness_audit": PlanExample(
        {
            "rate_pages": [
                make_page(1, [{}] * 100, "100"),
                make_page(2, [{}] * 100, 101, pull_id=2),
                make_page(3, [{}] * 99, 101, pull_id=3),
                make_page(4, [{}], 101, pull_id=3, page_offset=100),
                make_page(5, [], pull_id=4),
                make_page(6, pull_id=5, http_status=None),
            ]
        },
        "pull_id n_missing_pages n_wrong_length complete",
        [
            (1, 0, 0, True),
            (2, 1, 0, False),
            (3, 0, 1, False),
            (4, 0, 0, True),
            (5, 1, 0, False),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "resale_validate_quarantine": PlanExample(
        sales(
            sale(lease_commence_date=2022, storey_range="07 TO 07"),
            sale(lease_commence_date=2023, storey_range="09 TO 07"),
            sale("2022-13", lease_commence_date=2100, town="bedok"),
            sale(floor_area_sqm=0.0, resale_price=inf),
        ),
        "record_id rule",
        [
            (2, "bad_lease_year"),
            (2, "bad_storey"),
            (3, "bad_month"),
            (3, "unknown_town"),
        ]
        + [(4, "bad_area"), (4, "bad_price")],
    ),
    "resale_column_profile": PlanExample(
        sales(
            *(
                sale(block=b, resale_price=p)
                for b, p in [("", 0.0), (" ", -0.0), ("ééé", nan), (None, nan)]
            )
        ),
        "column_name n_null n_blank n_distinct top_count max_length",
        [("block", 1, 2, 3, 1, 3), ("resale_price", 0, 2, 2, 2, None)],
        "column_name IN ('block', 'resale_price')",
    ),
    "uncategorized_towns": PlanExample(
        sales(
            *(
                sale(town=town)
                for town in ("BEDOK", " bedok ", "BED", "BED", "BE", None)
            )
        ),
        "town n_sales suggested_town n_edits",
        [
            (" bedok ", 1, "BEDOK", 0),
            ("BED", 2, "BEDOK", 2),
            ("BE", 1, None, None),
            (None, 1, None, None),
        ],
    ),
    "street_spelling_groups": PlanExample(
        sales(
            *(
                sale(street_name=name)
                for name in ("ELM ST", "ELM ST", "elm s", "ELN S")
            ),
            sale(street_name="ELM T", block="2"),
        ),
        "street_name group_size canonical_name",
        [
            ("ELM ST", 3, "ELM ST"),
            ("elm s", 3, "ELM ST"),
            ("ELN S", 3, "ELM ST"),
            ("ELM T", 1, "ELM T"),
        ],
    ),
    "resale_identical_sales": PlanExample(
        sales(
            sale(),
            *(
                sale(
                    town=None,
                    resale_price=nan,
                    published_at=DEFAULT_TIMESTAMP + n * SECOND,
                )
                for n in (0, 0, 1)
            ),
        ),
        "first_record_id n_copies n_publications",
        [(2, 3, 2)],
    ),
    "resale_late_arrivals": PlanExample(
        sales(
            sale(),
            *(
                sale("2022-12", published_at=datetime(2023, 1, 2, 12) + n * SECOND)
                for n in (0, 1)
            ),
        ),
        "month n_late late_share max_days_late",
        [(JUNE, 0, 0, None), (date(2022, 12, 1), 1, 0.5, 0)],
    ),
    # A lease from 1990 ends in January 2089, which is 66 years and 7 months after June 2022.
    "resale_lease_contradictions": PlanExample(
        sales(
            *(
                sale(remaining_lease=lease)
                for lease in ("68 years 07 months", "68 years 08 months", "tbc")
            )
        ),
        "n_sales n_checked n_contradicting max_months_off",
        [(3, 2, 1, 25)],
    ),
    "resale_snapshot_diff": PlanExample(
        {
            "snapshot_lines": [
                *snapshot(1, JUNE, "1979", "1980", "1981"),
                *snapshot(2, date(2023, 1, 1), "1979.0", "1980", "1981", "1981"),
            ]
        },
        "lease_commence_date n_old n_new change",
        [
            ("1979", 1, 0, "removed"),
            ("1979.0", 0, 1, "added"),
            ("1981", 1, 2, "recounted"),
        ],
    ),
    "resale_source_reconciliation": PlanExample(
        sales(sale(), sale(), sale())
        | {
            "resale_pages": [
                make_page(1, [{"_id": 3}]),
                make_page(
                    2,
                    [{"_id": 1}, {"_id": "1"}, {"_id": 2}, {"_id": 9}],
                    asked_months=["2022-06", "2022-07"],
                ),
            ]
        },
        "month n_source n_missing n_once n_repeated",
        [(JUNE, 3, 1, 1, 1), (date(2022, 7, 1), 0, 0, 0, 0)],
    ),
    "rates_source_reconciliation": PlanExample(
        make_rate_tables(rate("2022-06-01"), rate("2022-06-03"))
        | {
            "rates_raw": [
                *(rate(f"2022-06-0{day}") for day in "1234"),
                rate("2022-06-03", sora=2.0, timestamp="9"),
            ]
        },
        "n_source_days n_current n_outdated n_missing max_sora_error",
        [(3, 1, 1, 1, 0.5)],
    ),
    "source_reliability": PlanExample(
        {
            "rate_pages": [
                make_page(1, http_status=None),
                make_page(2),
                make_page(3, page_offset=100, http_status=503),
                make_page(4, page_offset=100, body="<html>"),
            ]
        },
        "n_timeouts n_http_errors n_garbled n_pages n_pages_saved n_pages_lost",
        [(1, 1, 1, 2, 1, 1)],
    ),
    "rates_cleaning_report": PlanExample(
        make_rate_tables(
            *(
                rate("2022-06-01", sora=sora)
                for sora in (1.5, "1.5", 1.5 + 1e-9, "NaN")
            ),
            rate(""),
            rate(None),
        ),
        "n_records n_incomplete n_duplicate n_kept n_bad_day n_conflict_days",
        [(6, 2, 1, 3, 1, 1)],
    ),
    "narrowing_loss_audit": PlanExample(
        sales(
            *(
                sale(lease_commence_date=y, resale_price=p)
                for y, p in [(2**31, 2.0**24 + 1), (2**31 - 1, 1e39)]
            )
        ),
        "column_name n_values n_overflow n_changed max_abs_error",
        [
            ("floor_area_sqm", 2, 0, 0, 0),
            ("lease_commence_date", 2, 1, 0, 0),
            ("resale_price", 2, 1, 1, 1),
        ],
        "n_values > 0",
    ),
    "page_field_drift": PlanExample(
        make_rate_tables(
            {"sora": 1},
            {"sora": "1"},
            {"sora": None},
            {"sora": [1]},
            {"Sora": 1},
            "no object",
        ),
        "field_name n_absent n_null n_string n_number n_other",
        [("sora", 1, 1, 1, 1, 1), ("Sora", 4, 0, 0, 1, 0)],
    ),
}

PRICE_EXAMPLES = {
    "resale_price_summary": PlanExample(
        sales(
            *(sale(resale_price=price) for price in (-100.0, 300.0, 1e39)),
            sale("2022-6", town="BEDOK "),
        ),
        "month region n_sales min_price mean_price",
        [(JUNE, "East", 3, -100, 100), (None, "Uncategorized", 1, 450_000, 450_000)],
    ),
    "resale_price_cube": PlanExample(
        sales(sale(), sale(town="TAMPINES"), sale(town=None)),
        "place_level place n_sales",
        [
            ("all", None, 3),
            ("maturity", "Mature", 2),
            ("maturity", "Uncategorized", 1),
            ("region", "East", 2),
        ]
        + [
            ("region", "Uncategorized", 1),
            ("town", "BEDOK", 1),
            ("town", "TAMPINES", 1),
            ("town", None, 1),
        ],
        "by_month AND NOT by_flat_model AND NOT by_flat_type",
    ),
    "resale_price_drilldown": PlanExample(
        sales(
            *map(sale, ["2022-02", "2022-03", "2023-02", "2023-03"]),
            sale(town="BISHAN"),
            sale(flat_type="3 ROOM"),
        ),
        "town flat_type n_sales",
        [("BEDOK", "4 ROOM", 2)],
    ),
    "lake_dashboard_views": PlanExample(
        sales(sale("2022-12"), sale("2023-01", resale_price=nan))
        | {
            "rates_raw": [
                rate("2022-12-31", sora=sora) for sora in (1.0, 1.0, 1.0 + 1e-9, 4.0)
            ]
        },
        "view_name group_value mean_price mean_sora",
        [("overview", "East", 450_000, 2), ("overview", "East", None, None)]
        + [("family", "Improved", 450_000, 2), ("budget", "BEDOK", 450_000, 2)],
    ),
    "town_price_quartiles": PlanExample(
        sales(
            *(sale(resale_price=price) for price in (100.0, 200.0, 400.0, 800.0, 0.0))
        ),
        "n_sales p25 median p75",
        [(4, 175, 300, 500)],
    ),
    "price_band_distribution": PlanExample(
        sales(*(sale(resale_price=price) for price in (49_999.99, 50_000.0, 1e6, 5e6))),
        "band_start n_sales cumulative_share",
        [(0, 1, 0.25), (50_000, 1, 0.5), (950_000, 0, 0.5), (1_000_000, 2, 1)],
        "n_sales > 0 OR band_start = 950000",
    ),
    "top_sales_per_town": PlanExample(
        sales(*[sale()] * 11, sale(resale_price=5e5), sale(town=None)),
        "price_rank record_id",
        [(1, 12), *((rank, rank - 1) for rank in range(2, 11))],
    ),
    "block_latest_prices": PlanExample(
        sales(
            sale(),
            sale(resale_price=1.0, storey_range=None),
            sale("2021-01", published_at=datetime(2023, 1, 1)),
        ),
        "n_sales first_month last_month last_price last_storey_range",
        [(3, date(2021, 1, 1), JUNE, 1, None)],
    ),
    "town_psm_trend": PlanExample(
        sales(
            at_psm(10, "2021-12"),
            at_psm(20, "2022-01"),
            at_psm(40, "2022-01"),
            at_psm(50, "2022-12"),
        ),
        "mean_psm mom_ratio yoy_ratio",
        [(10, None, None), (30, 3, None), (50, None, 5)],
    ),
    "street_rolling_median": PlanExample(
        sales(at_psm(10, "2021-06"), at_psm(20, "2022-05"), at_psm(60, "2022-06")),
        "month n_sales_12m median_psm_12m",
        [(date(2021, 6, 1), 1, 10), (date(2022, 5, 1), 2, 15), (JUNE, 2, 40)],
    ),
    "street_growth_ranking": PlanExample(
        sales(
            *(at_psm(10, "2017-12", street_name=name) for name in "ABCD" * 5),
            *(
                at_psm(30 if name == "C" else 20, street_name=name)
                for name in "ABCD" * 4 + "ABC"
            ),
        ),
        "street_name growth_ratio town_rank",
        [("C", 3, 1), ("A", 2, 2), ("B", 2, 3)],
    ),
    "mix_adjusted_price_index": PlanExample(
        sales(
            *[at_psm(10, "2017-01")] * 3,
            *(
                at_psm(20, month, flat_type="5 ROOM")
                for month in ("2017-03", "2022-04")
            ),
            at_psm(20),
            at_psm(99, flat_type="NEW"),
        ),
        "quarter n_strata price_index",
        [(date(2017, 1, 1), 2, 100), (date(2022, 4, 1), 2, 160)],
    ),
    "maturity_premium": PlanExample(
        sales(
            at_psm(20),
            at_psm(40),
            at_psm(10, town="YISHUN"),
            at_psm(99, town="?"),
            at_psm(10, "2022-07"),
        ),
        "n_mature n_non_mature mature_psm premium_ratio",
        [(2, 1, 30, 3), (1, 0, 10, None)],
    ),
    "storey_premium": PlanExample(
        sales(
            at_psm(10),
            at_psm(30, storey_range="10 TO 12"),
            at_psm(99, "2021-12"),
            at_psm(99, storey_range="10-12"),
        ),
        "storey_range n_sales mean_ratio",
        [("04 TO 06", 1, 0.5), ("10 TO 12", 1, 1.5)],
    ),
    "lease_decay_curve": PlanExample(
        sales(
            *(
                sale(remaining_lease=lease)
                for lease in ("59 years 11 months", " 60 ", "60 YEARS 01 MONTH", "tbc")
            )
        ),
        "band_years n_sales mean_months_left",
        [(55, 1, 719), (60, 2, 720.5), (None, 1, None)],
    ),
    "like_flat_price_change": PlanExample(
        sales(
            at_psm(5, "2021-12"),
            at_psm(10, "2021-12"),
            at_psm(20),
            at_psm(30),
            at_psm(9, block="2"),
        ),
        "record_id previous_record_id months_between price_ratio annual_ratio",
        [(3, 2, 6, 2, 4), (4, 2, 6, 3, 9)],
    ),
    "comparable_sales_estimate": PlanExample(
        sales(
            at_psm(1, floor_area_sqm=100.5),
            at_psm(10, "2021-06", floor_area_sqm=105.9),
            at_psm(30, "2022-05", floor_area_sqm=95.0),
            *(at_psm(99, "2022-05", floor_area_sqm=area) for area in (94.9, 106.0)),
            *(at_psm(99, month) for month in ("2021-05", "2022-06")),
        ),
        "n_comparables estimate",
        [(2, 2010)],
        "record_id = 1",
    ),
    "price_outliers": PlanExample(
        sales(*map(at_psm, [93, 99, 99, 99, 100, 100, 101, 101, 106, 107])),
        "psm median_psm mad direction",
        [(93, 100, 1, "low"), (107, 100, 1, "high")],
    ),
}

# Monthly payment on a loan of 300,000 amortized over 300 months at 1% per month.
MONTHLY_PAYMENT = 3000 / (1 - 1.01**-300)

RATE_EXAMPLES = {
    "rates_range_extract": PlanExample(
        make_rate_tables(
            *map(rate, ["2023-02-01", "2023-01-31", "2022-07-01", "2022-06-30"]),
            rate("2022-07-01", sora="n.a."),
        ),
        "row_no end_of_day sora",
        [
            (1, date(2022, 7, 1), 1.5),
            (2, date(2022, 7, 1), None),
            (3, date(2023, 1, 31), 1.5),
        ],
    ),
    "rate_trend_daily": PlanExample(
        {
            "rates_raw": [
                *(rate("2017-01-01", sora=sora) for sora in (1, 1, 2)),
                rate("2016-12-31"),
                rate("2023-03-01"),
            ]
        },
        "end_of_day n_records mean_sora",
        [(date(2017, 1, 1), 2, 1.5)],
    ),
    "rate_trend_monthly": PlanExample(
        {
            "rates_raw": [
                *(rate("2022-06-01", sora=sora) for sora in (1.0, 2.0, inf)),
                rate("2022-06-30", sora=6.0),
            ]
        },
        "month n_days n_records mean_sora",
        [(JUNE, 2, 3, 3)],
    ),
    "rates_calendar_fill": PlanExample(
        make_rate_tables(
            rate("2022-12-30", sora=9),
            rate("2022-12-30", sora=1),
            rate("2023-01-02", sora=2),
        ),
        "calendar_day age_days sora",
        [
            (date(2022, 12, 30), 0, 1),
            (date(2022, 12, 31), 1, 1),
            (date(2023, 1, 1), 2, 1),
            (date(2023, 1, 2), 0, 2),
        ],
    ),
    "rates_rolling_volatility": PlanExample(
        make_rate_tables(
            rate("2022-06-01", sora=1),
            rate("2022-06-30", sora=3),
            rate("2022-07-01", sora=3),
        ),
        "n_days mean_sora stddev_sora",
        [(1, 1, None), (2, 2, 2**0.5), (2, 3, 0)],
    ),
    "rates_compounding_check": PlanExample(
        make_rate_tables(
            rate("2022-06-01", sora_index=1),
            *(
                rate(str(JUNE + timedelta(days)), sora_index=1.01, comp_3m_sora=4)
                for days in (90, 91, 98, 99)
            ),
        ),
        "start_day implied_3m suspect",
        [(JUNE, 365 / 91, False), (JUNE, 365 / 98, True)],
    ),
    "price_rate_correlation": PlanExample(
        sales(at_psm(30, "2022-01"), at_psm(20, "2022-02"), at_psm(10, "2022-03"))
        | {
            "rates_raw": [
                rate(f"{m}-15", comp_3m_sora=n)
                for n, m in enumerate(["2021-12", "2022-01", "2022-02"])
            ]
        },
        "lag_months n_months price_corr volume_corr",
        [(0, 2, None, None), (1, 3, -1, None), (12, 0, None, None)],
        "town = 'BEDOK' AND lag_months IN (0, 1, 12)",
    ),
    "mortgage_instalment_per_sale": PlanExample(
        sales(sale(resale_price=4e5), sale("2020-01"))
        | {
            "rates_raw": [
                *(rate("2020-01-01", comp_3m_sora=n) for n in (10, 12)),
                rate("2022-06-01"),
            ]
        },
        "record_id rate_day annual_rate instalment",
        [(1, date(2020, 1, 1), 12, MONTHLY_PAYMENT), (2, None, None, None)],
    ),
    "floating_loan_balance": PlanExample(
        sales(sale("2023-01", resale_price=4e5), sale("2023-03"))
        | {
            "rates_raw": [
                rate("2022-12-30", comp_3m_sora=11.0),
                rate("2023-01-31", comp_3m_sora=50.0),
            ]
        },
        "n_payments last_payment interest_paid balance",
        [
            (
                2,
                MONTHLY_PAYMENT,
                3000 + (303_000 - MONTHLY_PAYMENT) / 100,
                (303_000 - MONTHLY_PAYMENT) * 1.01 - MONTHLY_PAYMENT,
            )
        ],
    ),
}

LOAD_EXAMPLES = {
    "resale_recover_and_resume": PlanExample(
        sales(
            *map(sale, ["2022-06", "2022-09", "junk", "2022-11", "2023-03", "2023-05"]),
            *(
                sale("2022-06", published_at=datetime(2022, 12, 20, 12) + n * SECOND)
                for n in (0, 1)
            ),
        ),
        "month fetched_on n_sales",
        [
            (None, date(2022, 11, 2), 1),
            (JUNE, date(2022, 12, 20), 2),
            (date(2022, 9, 1), date(2022, 11, 2), 1),
        ]
        + [
            (date(2022, 11, 1), date(2023, 3, 20), 1),
            (date(2023, 3, 1), date(2023, 4, 2), 1),
        ],
    ),
    "resale_add_fields_from_raw": PlanExample(
        {
            "resale_pages": [
                make_page(
                    1,
                    [
                        sale(_id="7", estate_code=12),
                        sale("2023-02", _id=7.5),
                        sale("2023-03", _id=8),
                    ],
                )
            ]
        },
        "month source_id estate_code",
        [(JUNE, 7, "12"), (date(2023, 2, 1), None, None)],
    ),
    "resale_audit_and_publish": PlanExample(
        {
            "resale_pages": [
                make_page(
                    1, [sale(_id=1), sale(_id=2)], asked_months=["2022-05", "2022-06"]
                ),
                make_page(
                    2,
                    [sale(_id=1), sale("2022-05", _id=2)],
                    pull_id=2,
                    asked_months=["2022-06"],
                ),
                make_page(
                    3,
                    [sale(_id=3), sale(_id="3")],
                    pull_id=3,
                    asked_months=["2022-06", "2022-07"],
                ),
                make_page(4, [], pull_id=4, asked_months=["2022-08", "2023-03"]),
            ]
        },
        "pull_id n_published mark",
        [(1, 0, "2022-06"), (2, 1, "2022-06"), (None, 0, "2022-06"), (4, 0, "2022-06")],
    ),
    "rates_lake_takeover": PlanExample(
        {
            "raw_batches": [
                make_document(
                    "behind/raw/2022-06-01_2022-06-02.json",
                    to_split_json([rate("2022-06-02")] * 2),
                    "rates",
                ),
                make_document(
                    "behind/raw/2022-06-02_2022-06-03.json", to_split_json([]), "rates"
                ),
                make_document(
                    "current/raw/2022-06-03_2022-06-03.json",
                    to_split_json([rate("2022-06-03")]),
                    "rates",
                ),
                make_document("damaged/raw/2022-06-01_2022-06-02.json", "{", "rates"),
            ],
            "rates_raw": list(
                map(rate, ["2022-06-01", "2022-06-02", "2022-06-03", "junk"])
            ),
        },
        "dataset found_mark n_restored n_extracted n_appended",
        [
            ("behind", "2022-06-02", 1, 2, 1),
            ("current", "2022-06-03", 1, 0, 0),
            ("damaged", None, 0, 4, 4),
        ],
    ),
}

EXAMPLES = (
    MONITORING_EXAMPLES
    | QUALITY_EXAMPLES
    | PRICE_EXAMPLES
    | RATE_EXAMPLES
    | LOAD_EXAMPLES
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example plans concurrently, since query planning dominates runtime on small inputs."""

    def run_plan(name, data_dir):
        return (
            get_all_plans()[name](spark, data_dir)
            .filter(EXAMPLES[name].where)
            .toArrow()
        )

    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), example.tables)
        for name, example in EXAMPLES.items()
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_plan, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_values(results, name):
    actual = results[name].result().select(EXAMPLES[name].columns.split())
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXAMPLES[name].rows
    ]
    assert_same_result(actual, pa.Table.from_pylist(expected, actual.schema))


def test_every_report_with_reference_sql_has_an_example():
    reports = {
        name
        for topic in (monitoring, quality, prices, rates)
        for name in get_topic_plans(topic)
    }
    assert reports & set(load_sql_statements()) <= set(EXAMPLES)
