"""Test that joins and aggregations after break detection scale task count, not task size, as balances grow."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from martkit.operators import skew
from martkit.plans import balance_mart, balance_series
from martkit.queries import balance_mart_sql, balances_sql, exports, warehouse_sql
from martkit.queries.catalog import QUERIES
from martkit.tables import ACCOUNT, BALANCE, BALANCE_MART
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    day,
    make_df,
    get_query_plan,
)

SHUFFLE_PARTITIONS = 11
JOIN_SIDE_PATTERN = re.compile(
    r"Sort \[.*\n.*hashpartitioning\(account_rk#\w+(?:, (?:effective_date|block|_slice)#\w+)*, (\d+)\)"
)
REFERENCE_SQL = {
    "balance_mart_preview": balance_mart_sql.BALANCE_MART_PREVIEW,
    "balance_mart_job": balance_mart_sql.BALANCE_MART_JOB,
    "balance_repair_closing": balances_sql.BALANCE_REPAIR_CLOSING,
    "balance_repair_journal": balances_sql.BALANCE_REPAIR_JOURNAL,
    "balance_repair_opening": balances_sql.BALANCE_REPAIR_OPENING,
    "balance_job_restart": balances_sql.BALANCE_JOB_RESTART,
    "nightly_run_report": warehouse_sql.NIGHTLY_RUN_REPORT,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_account_join_partitions_scale_with_row_count(
    spark, messy_dir, without_broadcast, monkeypatch, name
):
    rows_per_task = (
        exports.read(spark, messy_dir, BALANCE).count() // SHUFFLE_PARTITIONS
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task, raising=False)
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result = QUERIES[name](spark, messy_dir)
    assert (
        min(
            map(
                int,
                JOIN_SIDE_PATTERN.findall("".join([*plans, get_query_plan(result)])),
            )
        )
        >= SHUFFLE_PARTITIONS
    )
    assert_matches_sql(result, REFERENCE_SQL[name], messy_dir)


def test_repair_bounds_partition_size_for_large_table_with_hot_account(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500, raising=False)
    rows = [(account, day(1, n), 1, 2) for account in range(3000) for n in (1, 2, 3)]
    hot_rows = [(-1, day(1, 1), n, n) for n in range(3000)]
    partition_sizes = collect_multiset(
        balance_series.repaired(make_df(spark, BALANCE, rows + hot_rows)).select(
            spark_partition_id()
        )
    )
    assert partition_sizes.total() == 12_000 and max(partition_sizes.values()) <= 1000


def test_audit_bounds_partition_size_and_reports_hot_keys_once(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500, raising=False)
    rows = [(account, day(1, n), 1, 2) for account in range(3000) for n in (1, 2, 3)]
    balances = make_df(
        spark,
        BALANCE,
        rows + [(7, day(1, 1), None, 2), (None, day(1, 1)), (8, None)] * 1000,
    )
    accounts = make_df(spark, ACCOUNT, [(account,) for account in (*range(3000), 7)])
    mart = make_df(spark, BALANCE_MART, [(7, None, None, day(1, 2))])
    missing = balance_mart.missing_keys(balances, accounts, mart)
    partition_sizes = collect_multiset(missing.select(spark_partition_id()))
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) <= 500
    expected_duplicates = {
        (7, day(1, 1), 2002, 2000): 1,
        (7, day(1, 3), 2, 0): 1,
        (8, None, 1000, 1000): 1,
    }
    assert collect_multiset(missing.filter("missing_count > 1")) == expected_duplicates


def test_audit_merges_partial_daily_counts_after_join(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    rows = [(account, day(1, n), None, 2) for account in range(50) for n in (1, 2)] * 6
    balances = make_df(spark, BALANCE, rows).repartition(4)
    accounts = make_df(spark, ACCOUNT, [(account,) for account in range(50)])
    mart = make_df(
        spark, BALANCE_MART, [(account, None, None, day(1, 1)) for account in range(50)]
    )
    missing = balance_mart.missing_keys(balances, accounts, mart)
    above_join, below_join = get_query_plan(missing).split("LeftOuter")
    daily_agg_pattern = re.compile(
        r"keys=\[account_rk#\w+, effective_date#\w+(, block#\w+)?\]"
    )
    assert daily_agg_pattern.search(above_join) and not daily_agg_pattern.search(
        below_join
    )
    assert collect_multiset(missing) == {
        (account, day(1, 2), 6, 6): 1 for account in range(50)
    }
