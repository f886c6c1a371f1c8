"""Queries that replay an export through each streaming job in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from martkit.queries.exports import create_scratch_warehouse
from martkit.streaming import balances, clients, loans
from martkit.streaming.replay import split_by_hash, split_by_time, replay
from martkit.tables import BALANCE, BALANCE_MART, CLIENT, DEAL, DELIVERED_FILES, HOLIDAY


def stream_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row with the latest end date per client and start date, with that key's streamed row count."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        clients.keep_latest_versions,
        warehouse,
        {CLIENT: split_by_hash(warehouse.read(CLIENT))},
    )
    return clients.LATEST_CLIENTS.read(warehouse)


def stream_deal_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records inserted into the deal table from a stream of deal files, with their source."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    batches = split_by_time(warehouse.read(DELIVERED_FILES), "received_at")
    replay(loans.load_deal_files, warehouse, {DELIVERED_FILES: batches})
    return warehouse.read(loans.INSERTED_DEALS)


def stream_loan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan mart incrementally from out-of-order streams of deals and loan holidays."""
    warehouse = create_scratch_warehouse(spark, data_dir, with_marts=False)
    batches_by_table = {
        table: split_by_hash(warehouse.read(table)) for table in (DEAL, HOLIDAY)
    }
    replay(loans.maintain_loan_mart, warehouse, batches_by_table)
    return loans.STREAMED_MART.read(warehouse)


def stream_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance mart incrementally from a stream of balances, dropping exact duplicates."""
    return _replay_balances(spark, data_dir, balances.feed_balance_mart).read(
        BALANCE_MART
    )


def stream_balance_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account-day, with the opening balance repaired as late and restated rows arrive."""
    warehouse = _replay_balances(spark, data_dir, balances.repair_arriving_balances)
    return balances.REPAIRED_BALANCES.read(warehouse).drop(
        "loaded_at", "reported_in_sum"
    )


def stream_daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily position per currency after a three-day grace period, with the late row count."""
    warehouse = _replay_balances(spark, data_dir, balances.close_daily_positions)
    return warehouse.read(balances.DAILY_POSITIONS)


def _replay_balances(spark: SparkSession, data_dir: str, job):
    warehouse = create_scratch_warehouse(spark, data_dir, with_marts=False)
    replay(
        job, warehouse, {BALANCE: split_by_time(warehouse.read(BALANCE), "loaded_at")}
    )
    return warehouse
