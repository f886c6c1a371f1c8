"""Statements, positions and approximate metrics computed from daily account balances."""

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import accounts, balance_estimates
from martkit.queries.exports import read, read_all
from martkit.tables import ACCOUNT, BALANCE, CURRENCY


def account_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly turnover statement: opening balance, inflow, outflow and closing balance."""
    return accounts.monthly_turnover(read(spark, data_dir, BALANCE))


def account_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly average and minimum balance over calendar days, for interest and fees."""
    return accounts.monthly_average_balance(read(spark, data_dir, BALANCE))


def department_currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily positions per currency and department, with a bank-wide total per currency."""
    return accounts.daily_position(
        *read_all(spark, data_dir, BALANCE, ACCOUNT, CURRENCY)
    )


def top_accounts_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest accounts per month, department and currency, with their share of the group's funds."""
    return accounts.top_accounts(*read_all(spark, data_dir, BALANCE, ACCOUNT))


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive negative closing balances, with its minimum and whether it was cleared."""
    return accounts.overdrafts(read(spark, data_dir, BALANCE))


def balance_movement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely errors: absolute daily movements over ten times the account's mean for the prior 30 days."""
    return accounts.movement_outliers(read(spark, data_dir, BALANCE))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles of daily closing balances per month and currency."""
    return balance_estimates.closing_quantiles(
        *read_all(spark, data_dir, BALANCE, ACCOUNT)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts with a balance movement over rolling 1-, 7- and 30-day windows."""
    return balance_estimates.active_accounts(read(spark, data_dir, BALANCE))
