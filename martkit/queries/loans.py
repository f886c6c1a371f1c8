"""Reports on the loan book and its repayment holidays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split

from martkit.jobs.loans import QUARANTINED_HOLIDAYS, validate_holidays
from martkit.plans import holidays, portfolio
from martkit.queries.exports import read, read_all, create_scratch_warehouse
from martkit.tables import BALANCE, CLIENT, DEAL, HOLIDAY, PRODUCT

FIRST_MONTH = date(2021, 1, 1)
LAST_MONTH = date(2024, 3, 1)
REPORTING_DAY = date(2024, 2, 29)


def holiday_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined holiday and violated date or deal consistency rule."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    validate_holidays(warehouse)
    violation = explode(split("violations", ",")).alias("violation")
    quarantined_df = warehouse.read(QUARANTINED_HOLIDAYS)
    return quarantined_df.select(
        "deal_rk", "loan_holiday_type_cd", holidays.START, violation
    )


def holiday_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each deal's overlapping and adjacent holidays into continuous periods of suspended repayment."""
    return holidays.merge_holiday_episodes(read(spark, data_dir, HOLIDAY))


def holiday_uptake_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's holiday uptake rate and number of deals with repeat holidays."""
    return holidays.uptake_by_product(
        *read_all(spark, data_dir, DEAL, HOLIDAY, PRODUCT)
    )


def holiday_vintage_curve(
    spark: SparkSession, data_dir: str, as_of: date = LAST_MONTH
) -> DataFrame:
    """Return cumulative first-holiday uptake by origination month and months on book."""
    return holidays.vintage_curve(*read_all(spark, data_dir, DEAL, HOLIDAY), as_of)


def holiday_balance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repayment account's mean balance for the 30 days before each holiday and the 30 from its start."""
    return holidays.balance_effect(*read_all(spark, data_dir, HOLIDAY, DEAL, BALANCE))


def holiday_daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of loans on a repayment holiday, by day and department."""
    return portfolio.daily_holiday_exposure(*read_all(spark, data_dir, DEAL, HOLIDAY))


def loan_portfolio_month_end(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    last: date = LAST_MONTH,
) -> DataFrame:
    """Return month-end loan book snapshots by department and deal type for months ``first`` through ``last``."""
    return portfolio.month_end_book(read(spark, data_dir, DEAL), first, last)


def loan_book_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly loan book movement into new loans, increases, repayments and closures."""
    return portfolio.monthly_movement(read(spark, data_dir, DEAL))


def client_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each borrower's segment, total debt, debt on holiday and overdrawn account count on ``as_of``."""
    tables = read_all(spark, data_dir, CLIENT, DEAL, HOLIDAY, BALANCE)
    return portfolio.borrower_exposure(*tables, as_of)
