"""Warehouse-wide queries: the nightly load and cross-table data quality checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs import nightly
from martkit.plans import quality
from martkit.queries.exports import read, create_scratch_warehouse
from martkit.tables import DELIVERED_FILES


def nightly_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the client, loan and balance jobs and return a single row of operational metrics."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    nightly.run_nightly(
        warehouse, warehouse.read(DELIVERED_FILES), "purge"
    ).raise_failures()
    return warehouse.read(nightly.LAST_RUN)


def warehouse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate keys per keyed table, distinguishing exact duplicates from conflicting rows."""
    return quality.duplicate_summary(partial(read, spark, data_dir))


def warehouse_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys, which cause dropped rows or null columns in the marts."""
    return quality.orphan_keys(partial(read, spark, data_dir))


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients, deals, products and currencies whose versions have overlaps, gaps or invalid dates."""
    return quality.find_interval_violations(partial(read, spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of the detail and client tables."""
    return quality.column_profiles(partial(read, spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account, client and product keys found in roughly 1% or more of the balance or deal rows."""
    return quality.find_hot_keys(partial(read, spark, data_dir))
