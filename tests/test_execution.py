"""Tests for physical plan properties and the storage of intermediate results."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from flatlake.feeds import RESALE
from flatlake.frames import collect_at_most
from flatlake.operators.skew import lookup_join
from flatlake.plans.catalogue import get_all_plans, load_sql_statements
from flatlake.sources import base
from flatlake.sources.pages import extract_deduplicated_records
from flatlake.storage import materialize, create_scratch_folder, get_shared_folder
from tests.support.compare import assert_same_result, run_sql


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def large_session(spark):
    """Return a session with auto-broadcast disabled to mimic large-table plans. Explicit broadcast hints still apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def plan_of(large_session, sample_dir, explain):
    return lambda name: explain(get_all_plans()[name](large_session, sample_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("resale_curate", 0),
        ("rates_curate", 1),
        ("resale_price_summary", 1),
        ("top_sales_per_town", 1),
        ("like_flat_price_change", 1),
        ("resale_price_cube", 2),
    ],
)
def test_core_plans_have_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


def test_scans_apply_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<month:string,town:string,resale_price:double>"
        in plan_of("resale_price_summary")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(month,2022-10\)", plan_of("select_increment")
    )
    drilldown_plan = plan_of("resale_price_drilldown")
    assert re.search("PartitionFilters: .*>= 2022-03-01", drilldown_plan)
    assert re.search(r"PushedFilters: .*In\(town", drilldown_plan)


def test_date_filters_are_pushed_down_on_string_columns(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(month,2022-08\)",
        plan_of("flat_valuation_model"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(end_of_day,", plan_of("rate_trend_daily")
    )


def test_probe_pushes_down_watermark_filter(spark, sample_dir, explain, monkeypatch):
    monkeypatch.setattr(
        base, "latest_period", latest_period_spy := Mock(wraps=base.latest_period)
    )
    source = base.ParquetSource(spark, f"{sample_dir}/resale_raw.parquet")
    assert source.probe(RESALE, "2999-01") == "2999-01"
    assert re.search(
        r"PushedFilters: .*GreaterThan\(month,2999-01\)",
        explain(latest_period_spy.call_args.args[0]),
    )


def test_imputation_uses_one_sort_merge_join_and_no_shuffle_by_record_id(plan_of):
    plan = plan_of("flat_model_imputation")
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.MULTILINE)) == 1
    assert "hashpartitioning(record_id" not in plan


def test_top_sales_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_sales_per_town"))


def test_page_json_is_not_reparsed_for_each_filter(plan_of):
    assert (
        sum("from_json" in line for line in plan_of("unnest_records").splitlines()) == 1
    )


def test_only_retried_pages_are_shuffled_and_each_page_is_parsed_once(
    large_session, sample_dir, explain
):
    plan = explain(
        extract_deduplicated_records(
            large_session.read.parquet(f"{sample_dir}/resale_pages.parquet"),
            RESALE.fields,
        )
    )
    single_fetch_branch, retried_branch, _ = plan[
        plan.index("Union") : plan.index("\n\n")
    ].split("BroadcastHashJoin")
    assert "Exchange" not in single_fetch_branch and "Window" in retried_branch
    assert sum("from_json" in line for line in plan.splitlines()) == 2


def test_lookup_join_broadcasts_only_small_tables(request, large_session, explain):
    df = large_session.range(2)
    assert count_shuffles(explain(lookup_join(df, df, ["id"], "id"))) == 0
    request.getfixturevalue("large_data_paths")
    assert "Broadcast" not in explain(lookup_join(df, df, ["id"], "id"))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert Path(create_scratch_folder(spark, "lake")).parent == checkpoint_dir
    assert any(checkpoint_dir.glob("*/rdd-*/part-*"))
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "name",
    ["street_growth_ranking", "street_spelling_groups", "resale_rebuild_from_raw"],
)
def test_result_survives_executor_loss(spark, awkward_dir, name):
    result_df = get_all_plans()[name](spark, awkward_dir)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_result(
        result_df.toArrow(), run_sql(awkward_dir, load_sql_statements()[name])
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 rules"):
        collect_at_most(spark.range(3), 2, "rules")
