"""Test that every plan runs on realistic, edge-case and empty tables, and matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flatlake.plans.catalogue import get_all_plans, load_sql_statements
from tests.support.compare import assert_same_result, run_sql

PLANS = get_all_plans()
STATEMENTS = load_sql_statements()
PLAN_DOC_LINES = (
    (Path(__file__).parents[1] / "docs/plans.md")
    .read_text(encoding="utf-8")
    .splitlines()
)

PLANS_WITH_SIZE_LIMITS = [
    "comparable_sales_estimate",
    "land_raw_batches",
    "like_flat_price_change",
    "load_volume_check",
    "page_field_drift",
    "price_outliers",
    "pull_completeness_audit",
    "rates_source_reconciliation",
    "resale_identical_sales",
    "resale_rebuild_from_raw",
    "stream_landing_to_load",
    "stream_record_prices",
    "street_rolling_median",
    "street_spelling_groups",
]


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the selected plans, run concurrently because query planning dominates on small tables."""

    def run_plan(name):
        return PLANS[name](spark, data_dir).toArrow()

    selected = {
        item.callspec.params.get("name")
        for item in request.session.items
        if item.cls is TestEveryPlan
    }
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in PLANS if name in selected}
    pool.shutdown(cancel_futures=True)


class TestEveryPlan:
    @pytest.mark.parametrize("name", [name for name in PLANS if name in STATEMENTS])
    def test_matches_reference_sql(self, results, data_dir, name):
        assert_same_result(results[name].result(), run_sql(data_dir, STATEMENTS[name]))

    @pytest.mark.parametrize("name", [name for name in PLANS if name not in STATEMENTS])
    def test_returns_rows_unless_input_is_empty(
        self, results, data_dir, empty_dir, name
    ):
        assert (results[name].result().num_rows == 0) == (data_dir == empty_dir)

    def test_is_documented_with_output_columns(self, results):
        for name, future in results.items():
            assert (
                f"| `{name}` | {PLANS[name].__doc__} | {', '.join(future.result().column_names)} |"
                in PLAN_DOC_LINES
            )


@pytest.mark.parametrize("name", PLANS_WITH_SIZE_LIMITS)
def test_large_data_paths_match_reference_sql(
    spark, awkward_dir, large_data_paths, name
):
    assert_same_result(
        PLANS[name](spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, STATEMENTS[name]),
    )


def test_every_statement_has_a_plan_and_every_plan_has_a_docstring():
    assert set(STATEMENTS) <= set(PLANS)
    assert all(plan.__doc__ for plan in PLANS.values())
