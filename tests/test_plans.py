"""Tests for the physical plan properties that the operators rely on."""

import re

import pytest

from martkit.queries import accounts, balance_mart, balances, clients, files, loans
from tests.support import get_query_plan, settings


def count_shuffles(df) -> int:
    return get_query_plan(df).count("Exchange hashpartitioning")


def test_duplicate_check_reads_only_key_columns(spark, sample_dir):
    plan = get_query_plan(clients.client_duplicate_keys(spark, sample_dir), "formatted")
    assert "ReadSchema: struct<client_rk:bigint,effective_from_date:date>" in plan
    assert "partial_count" in plan


def test_reporting_date_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(loans.client_exposure(spark, sample_dir), "formatted")
    assert "LessThanOrEqual(effective_date,2024-02-29)" in plan
    assert "GreaterThanOrEqual(effective_to_date,2024-02-29)" in plan
    assert "client_note" not in plan and "deal_name" not in plan


def test_continuity_check_avoids_joins_and_sorts(spark, sample_dir):
    plan = get_query_plan(balances.balance_continuity_breaks(spark, sample_dir))
    assert plan.count("FileScan") == 1 and not re.search("Join|Sort|Window", plan)


@pytest.mark.parametrize(
    "query",
    [
        balances.balance_calendar_gaps,
        balances.balance_gap_fill,
        balances.balance_roll_forward,
        accounts.account_average_balance,
        accounts.balance_movement_outliers,
        accounts.overdraft_episodes,
    ],
)
def test_time_series_queries_shuffle_once_to_deduplicate_and_once_by_account(
    spark, sample_dir, query
):
    assert count_shuffles(query(spark, sample_dir)) == 2


def test_top_accounts_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_query_plan(accounts.top_accounts_by_department(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_small_lookups_are_broadcast_and_large_lookups_are_salted(spark, sample_dir):
    assert "SortMergeJoin" not in get_query_plan(
        balance_mart.balance_mart_preview(spark, sample_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        plan = get_query_plan(balance_mart.balance_mart_preview(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 1 and re.search(
        r"SortMergeJoin \[account_rk#\w+, _slice", plan
    )


def test_csv_parser_codegen_stays_under_jit_method_size_limit(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(
            files.csv_file_check(spark, sample_dir), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
