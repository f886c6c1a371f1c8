"""Compare every query that has an exact expected result with its DuckDB reference SQL."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from martkit.queries.catalog import QUERIES
from tests.support import assert_matches_sql, get_query_plan

# With broadcasting disabled, any broadcast has bypassed the size check. The last pattern matches an unpartitioned window.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|Broadcast|Python|Pandas|Window .*\n.*\n.*Exchange SinglePartition"
)


def iter_queries_with_sql():
    for name, query in QUERIES.items():
        module = f"{query.__module__}_sql"
        if sql := find_spec(module) and getattr(
            import_module(module), name.upper(), None
        ):
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))


def test_matches_sql_on_sample_warehouse(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_matches_sql_on_messy_tables_with_salted_hot_keys(
    spark, messy_dir, without_broadcast, monkeypatch, query, sql
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = query(spark, messy_dir)
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        "".join([*plans, get_query_plan(result_df)])
    )
    assert_matches_sql(result_df, sql, messy_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
