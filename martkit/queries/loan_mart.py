"""Queries that build, audit and refresh the loan-holiday mart."""

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs import loans
from martkit.jobs.file_loads import journal_of
from martkit.plans import loan_mart
from martkit.queries.exports import read, read_all, create_scratch_warehouse
from martkit.sources.parquet import ParquetWarehouse
from martkit.sources.table import Table, columns
from martkit.tables import DEAL, DELIVERED_FILES, HOLIDAY, LOAN_MART, PRODUCT


def loan_holiday_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loan job and return the mart rows it writes; empty if no rows are missing after the loads."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    report = loans.run_loan_job(warehouse, warehouse.read(DELIVERED_FILES))
    return warehouse.read(LOAN_MART) if report.strategy else LOAN_MART.empty(spark)


def loan_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file journal after stopping the loan job between its two loads and restarting it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.run_loan_job(
        warehouse, warehouse.read(DELIVERED_FILES), stop_after_deals=True
    )
    reopened = ParquetWarehouse(spark, warehouse.root, warehouse.locations)
    loans.run_loan_job(reopened, reopened.read(DELIVERED_FILES))
    journal = reopened.read(journal_of(DEAL)).unionByName(
        reopened.read(journal_of(PRODUCT))
    )
    return journal.select(
        "file_id", "file_name", "loaded", "rows_inserted", "rows_skipped"
    )


def loan_mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published mart after a full refresh from the source tables."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.refresh_mart(warehouse)
    return warehouse.read(LOAN_MART)


def loan_mart_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after appending rows for missing deal versions, leaving existing rows unchanged."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.top_up_mart(warehouse)
    return warehouse.read(LOAN_MART)


def loan_mart_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart's key and audited columns by month and return each month's strategy and outcome."""
    audited_schema = columns(
        **LOAN_MART.types(*LOAN_MART.key, *loan_mart.AUDITED_VALUES)
    )
    mart = Table(
        LOAN_MART.name, audited_schema, LOAN_MART.key, layout=loans.MONTHLY_MART.layout
    )
    return loans.refresh_months(create_scratch_warehouse(spark, data_dir), mart)


def loan_mart_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted into or deleted from an up-to-date mart by loading the delivered files."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_marts=False)
    loans.refresh_mart(warehouse, loans.MONTHLY_MART)
    loans.load_and_revise_mart(warehouse, warehouse.read(DELIVERED_FILES))
    return warehouse.read(loans.MART_CHANGES).drop("load_no")


def loan_mart_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time mart that joins deal versions to holidays and product names by effective date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loans.refresh_dated_mart(warehouse)
    return warehouse.read(loans.DATED_MART)


def loan_mart_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal versions missing from the existing mart, with the expected mart row count for each."""
    return loan_mart.missing_keys(
        _read_weighted_deals(spark, data_dir), read(spark, data_dir, LOAN_MART)
    )


def loan_load_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mart's existing and missing row counts and load strategy (none, partial or full)."""
    return loan_mart.load_strategy(
        _read_weighted_deals(spark, data_dir), read(spark, data_dir, LOAN_MART)
    )


def loan_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal versions that are missing, orphaned, stale or have the wrong row count in the existing mart."""
    return loan_mart.discrepancies(
        _read_weighted_deals(spark, data_dir), read(spark, data_dir, LOAN_MART)
    )


def loan_mart_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per product how fan-out from the holiday and product joins inflates mart row counts and sums."""
    return loan_mart.fanout_by_product(_read_weighted_deals(spark, data_dir))


def _read_weighted_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_mart.weighted_deals(*read_all(spark, data_dir, DEAL, HOLIDAY, PRODUCT))
