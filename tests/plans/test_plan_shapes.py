"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tallymill.plans.cells import queries as cells
from tallymill.plans.corpus import queries as corpus
from tallymill.plans.logs import queries as logs
from tallymill.plans.markets import queries as markets
from tallymill.plans.staff import queries as staff
from tallymill.plans.walls import queries as walls
from tests.support import physical_plan, collect_rows


@pytest.fixture
def plan_of(spark, generated_dir, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "1000")
    return lambda query: physical_plan(query(spark, generated_dir))


@pytest.mark.parametrize(
    "query",
    [
        logs.user_activity_extremes,
        logs.logs_with_users,
        markets.option_training_set,
        markets.industry_volume,
        walls.wall_group_items,
        staff.teacher_name_search_stemmed,
        staff.teachers_with_courses,
        corpus.approx_frequent_words,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, query):
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoopJoin", plan_of(query)
    )


def test_hub_activity_avoids_shuffles_and_reparsing_in_filters(plan_of):
    plan = plan_of(logs.hub_activity)
    assert not re.search(r"\bExchange\b", plan)
    assert not re.search("Filter .*regexp_extract", plan)


def test_unused_pod_metadata_is_pruned(plan_of):
    assert "kubernetes" not in plan_of(logs.logs_with_users)


@pytest.mark.parametrize(
    ("query", "name"),
    [(logs.user_activity_extremes, "hub_logs"), (walls.top_posts, "wall_dumps")],
)
def test_plan_branches_share_one_scan(plan_of, query, name):
    assert plan_of(query).count(f"{name}.parquet") == 1


def test_all_volatility_windows_share_one_sort(plan_of):
    assert plan_of(markets.rolling_volatility).count("Window [") == 1


def test_dashboard_panel_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<base_symbol:string>" in plan_of(markets.top_symbols)


def test_top_symbols_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(base_symbol" in plan_of(markets.option_features)


def test_row_key_filter_is_pushed_down(plan_of):
    assert "EqualTo(row_key,9)" in plan_of(cells.cells_get)


def test_search_terms_are_stemmed_once(plan_of):
    assert "[вельмаров,дорвецк]" in plan_of(staff.teacher_name_search_stemmed)


def test_value_counts_prune_text_column(plan_of):
    assert "text:string" not in plan_of(walls.wall_value_counts)


@pytest.mark.parametrize(
    "query",
    [
        markets.industry_market_cap,
        markets.country_industry_market_cap,
        markets.industry_volume,
        staff.teacher_name_counts,
    ],
)
def test_totals_are_sorted_descending(spark, generated_dir, query):
    totals = [row[-1] for row in collect_rows(query(spark, generated_dir))]
    assert totals == sorted(
        totals, key=lambda total: (total is not None, total), reverse=True
    )


@pytest.mark.parametrize(
    "query", [logs.logs_with_users, logs.log_line_outcomes, logs.event_code_examples]
)
def test_two_pass_reports_read_materialized_rows(plan_of, setting, query):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hub_logs.parquet" not in plan_of(query)


def test_cells_get_reads_only_stored_cells(plan_of):
    assert not re.search("flat_lines|cell_puts", plan_of(cells.cells_get))
