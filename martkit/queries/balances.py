"""Queries that detect and repair continuity breaks and gaps in daily balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit.jobs import balances
from martkit.plans import balance_series
from martkit.queries.exports import read, create_scratch_warehouse
from martkit.sources.parquet import ParquetWarehouse
from martkit.tables import BALANCE, TIMESTAMP


def balance_repair_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set mismatched opening balances to the previous day's closing balance and return the balance table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.repair_openings(warehouse)
    return warehouse.read(BALANCE)


def balance_repair_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set mismatched closing balances to the next day's opening balance and return the balance table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.repair_closings(warehouse)
    return warehouse.read(BALANCE)


def balance_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the balance job between its two repairs, restart it and return the balance table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.run_balance_job(warehouse, stop_after_openings=True)
    reopened = ParquetWarehouse(spark, warehouse.root, warehouse.locations)
    balances.run_balance_job(reopened)
    return reopened.read(BALANCE)


def balance_repair_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of both repairs, with the old and new value of each overwritten amount."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.write_repair_journal(warehouse)
    return warehouse.read(balances.REPAIR_JOURNAL)


def balance_latest_upsert(
    spark: SparkSession, data_dir: str, split: str = "2024-03-01"
) -> DataFrame:
    """Upsert the rows loaded before ``split``, then the rest, and return the latest row per account-day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before_cutoff = col("loaded_at") < lit(split).cast(TIMESTAMP)
    for batch_filter in (before_cutoff, ~before_cutoff):
        balances.merge_delivery(warehouse, warehouse.read(BALANCE).filter(batch_filter))
    return warehouse.read(balances.CURRENT_BALANCES)


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days whose opening balance differs from the previous day's closing, with the difference."""
    return balance_series.continuity_breaks(read(spark, data_dir, BALANCE))


def balance_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's missing date ranges and the unexplained balance change across each gap."""
    return balance_series.calendar_gaps(read(spark, data_dir, BALANCE))


def balance_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete daily series per account, forward-filling gaps with the last closing balance."""
    return balance_series.forward_fill_gaps(read(spark, data_dir, BALANCE))


def balance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove continuity breaks by rolling corrections forward while preserving each day's movement."""
    return balance_series.roll_balances_forward(read(spark, data_dir, BALANCE))


def balance_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balances per date that were final within 1, 3 and 7 days, to help choose a cutoff for late data."""
    return balance_series.arrival_lag(read(spark, data_dir, BALANCE))
