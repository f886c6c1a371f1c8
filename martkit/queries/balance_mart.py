"""Queries that build, audit and refresh the balance mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from martkit.jobs import balances
from martkit.plans import balance_mart, balance_series
from martkit.queries.exports import read_all, create_scratch_warehouse
from martkit.tables import ACCOUNT, BALANCE, BALANCE_MART, CURRENCY, TIMESTAMP


def balance_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full balance job (both repairs, the audit and the rebuild) and return the mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.run_balance_job(warehouse)
    return warehouse.read(BALANCE_MART)


def balance_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart that the balance job would publish, without modifying any table."""
    balance_df, accounts, currencies = read_all(
        spark, data_dir, BALANCE, ACCOUNT, CURRENCY
    )
    profile = balance_series.account_profile(balance_df)
    return balance_mart.balance_mart(
        balance_series.repaired(balance_df, profile),
        accounts,
        currencies,
        skewed_like=profile,
    )


def balance_mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from the unrepaired balances and return the published table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.refresh_mart(warehouse)
    return warehouse.read(BALANCE_MART)


def balance_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, last_filled: str = "2024-03-01"
) -> DataFrame:
    """Build the mart as of ``last_filled``, refresh it incrementally and flag the ``rewritten`` days."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_marts=False)
    balances.refresh_touched_days(warehouse, loaded_before=last_filled)
    rewritten_predicate = balances.DAILY_MART.layout.predicate(
        balances.refresh_touched_days(warehouse)
    )
    return warehouse.read(BALANCE_MART).withColumn(
        "rewritten", expr(f"({rewritten_predicate}) IS TRUE")
    )


def balance_mart_change_set(
    spark: SparkSession, data_dir: str, last_filled: str = "2024-03-01"
) -> DataFrame:
    """Return the mart inserts and deletes caused by balances loaded since ``last_filled`` and their repairs."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_marts=False)
    balance_df = warehouse.read(BALANCE)
    before_cutoff = col("loaded_at") < lit(last_filled).cast(TIMESTAMP)
    with warehouse.step("store the earlier balances") as step:
        step.replace(BALANCE, balance_df.filter(before_cutoff))
    balances.run_balance_job(warehouse)
    balances.deliver_and_revise_mart(warehouse, balance_df.filter(~before_cutoff))
    return warehouse.read(balances.MART_CHANGES).drop("load_no")


def balance_mart_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-days missing from the existing mart, counting the null-amount rows a rebuild would skip."""
    return balance_mart.missing_keys(
        *read_all(spark, data_dir, BALANCE, ACCOUNT, BALANCE_MART)
    )


def balance_mart_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row count of source rows missing from the existing mart, as reported by the balance job."""
    return balance_mart.missing_count(
        *read_all(spark, data_dir, BALANCE, ACCOUNT, BALANCE_MART)
    )


def approx_mart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the existing mart's completeness as source and missing key counts per date."""
    tables = read_all(spark, data_dir, BALANCE, ACCOUNT, BALANCE_MART)
    return balance_mart.daily_completeness(*tables)


def balance_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, orphaned, changed and matching account-days in the existing mart per date."""
    tables = read_all(spark, data_dir, BALANCE, ACCOUNT, BALANCE_MART)
    return balance_mart.daily_reconciliation(*tables)


def balance_mart_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source and mart row counts, showing dropped rows and join fan-out."""
    return balance_mart.row_count_waterfall(
        *read_all(spark, data_dir, BALANCE, ACCOUNT, CURRENCY)
    )


def currency_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup outcomes and date ranges per currency code, to help fix missing or ambiguous entries."""
    return balance_mart.currency_lookup_outcomes(
        *read_all(spark, data_dir, BALANCE, ACCOUNT, CURRENCY)
    )


def account_currency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed currency codes that fail the name lookup and return the account table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    balances.repair_currency_codes(warehouse)
    return warehouse.read(ACCOUNT)
