"""Tests that the loan mart audit scales by adding partitions, not enlarging them, as its inputs grow."""

import re

import pytest

from martkit.operators import reconcile, skew
from martkit.queries import exports, loan_mart_sql, warehouse_sql
from martkit.queries.catalog import QUERIES
from martkit.tables import DEAL, LOAN_MART
from tests.support import assert_matches_sql, day, get_query_plan

SHUFFLE_PARTITIONS = 11
REFERENCE_SQL = {
    "nightly_run_report": warehouse_sql.NIGHTLY_RUN_REPORT,
    "loan_mart_reconciliation": loan_mart_sql.LOAN_MART_RECONCILIATION,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_reconciliation_partitions_scale_with_row_count(
    spark, messy_dir, without_broadcast, monkeypatch, name
):
    row_count = sum(
        df.count() for df in exports.read_all(spark, messy_dir, DEAL, LOAN_MART)
    )
    monkeypatch.setattr(skew, "ROWS_PER_TASK", row_count // SHUFFLE_PARTITIONS)
    plans = []
    original_compare = reconcile.compare_by_key

    def compare_and_capture_plan(*args, **kwargs):
        comparison_df = original_compare(*args, **kwargs)
        plans.append(get_query_plan(comparison_df))
        return comparison_df

    monkeypatch.setattr(reconcile, "compare_by_key", compare_and_capture_plan)
    assert_matches_sql(QUERIES[name](spark, messy_dir), REFERENCE_SQL[name], messy_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(deal_rk#\w+, effective_from_date#[^)]*, (\d+)\)",
        "".join(plans),
    )
    assert max(map(int, partition_counts)) >= SHUFFLE_PARTITIONS
