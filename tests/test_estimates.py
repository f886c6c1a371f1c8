"""Check approximate queries and rankings with unspecified tie order against exact DuckDB results."""

import pytest

from martkit.plans import quality
from martkit.queries import accounts, clients, warehouse
from martkit.queries.shared_sql import (
    COMPLETE_BALANCES,
    DEDUPLICATED_BALANCES,
    CURRENT_ACCOUNTS,
    month_start,
)
from tests.support import assert_matches_sql, connect_duckdb


def near(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_version_ranking(spark, any_dir):
    ranked = clients.client_version_ranking(spark, any_dir)
    ranking_sql = """
        SELECT client_rk, effective_from_date, effective_to_date, row_number() OVER (
            PARTITION BY client_rk, effective_from_date ORDER BY effective_to_date DESC NULLS FIRST) AS row_num
        FROM dm_client"""
    assert_matches_sql(
        ranked.select(*ranked.columns[:3], "row_num"), ranking_sql, any_dir
    )
    assert_matches_sql(ranked.drop("row_num"), "FROM dm_client", any_dir)


def test_column_profile(spark, any_dir):
    profile = warehouse.approx_column_profile(spark, any_dir).collect()
    connection = connect_duckdb(any_dir)
    assert sorted(row[:2] for row in profile) == sorted(
        (t.name, c) for t in quality.PROFILED_TABLES for c in t.columns
    )
    for table, column, *metrics in profile:
        ((row_count, non_null_count, distinct_count),) = connection.sql(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert metrics == [row_count, row_count - non_null_count, near(distinct_count)]


def test_hot_keys(spark, any_dir):
    hot_keys = warehouse.approx_hot_keys(spark, any_dir).collect()
    for table, column in quality.SKEW_CHECK_COLUMNS:
        counts = dict(
            connect_duckdb(any_dir)
            .sql(f"SELECT {column}, count(*) FROM {table.name} GROUP BY ALL")
            .fetchall()
        )
        threshold = sum(counts.values()) / 100
        estimates = {
            row.key_value: row.row_estimate
            for row in hot_keys
            if row[:2] == (table.name, column)
        }
        assert {key for key, count in counts.items() if count >= threshold} - {
            None
        } <= set(estimates)
        for key, estimate in estimates.items():
            assert (
                key is not None
                and counts[key] >= threshold / 2
                and abs(estimate - counts[key]) <= threshold / 2
            )


def test_balance_quantiles(spark, any_dir):
    groups = connect_duckdb(any_dir).sql(
        f"""SELECT {month_start("effective_date")}, currency_cd, list(account_out_sum)
            FROM {DEDUPLICATED_BALANCES} JOIN {CURRENT_ACCOUNTS} USING (account_rk) GROUP BY ALL"""
    )
    balances_by_group = {
        (month, currency): closing_balances
        for month, currency, closing_balances in groups.fetchall()
    }
    for month, currency, count, *estimates in accounts.approx_balance_quantiles(
        spark, any_dir
    ).collect():
        closing_balances = balances_by_group.pop((month, currency))
        assert count == len(closing_balances) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in closing_balances
            assert (
                sum(balance < estimate for balance in closing_balances) / count
                <= quantile + 0.005
            )
            assert (
                sum(balance <= estimate for balance in closing_balances) / count
                >= quantile - 0.005
            )
    assert not balances_by_group


def test_active_accounts(spark, any_dir):
    count_exprs = [
        f"count(DISTINCT account_rk) FILTER (day - effective_date < {days})"
        for days in (1, 7, 30)
    ]
    exact = connect_duckdb(any_dir).sql(
        f"""WITH moves AS (FROM {COMPLETE_BALANCES} WHERE account_in_sum != account_out_sum)
            SELECT day, {", ".join(count_exprs)} FROM (SELECT DISTINCT effective_date AS day FROM moves)
            JOIN moves ON effective_date BETWEEN day - 29 AND day GROUP BY day"""
    )
    estimated = {
        day: counts
        for day, *counts in accounts.approx_active_accounts(spark, any_dir).collect()
    }
    assert estimated == {
        day: list(map(near, counts)) for day, *counts in exact.fetchall()
    }
