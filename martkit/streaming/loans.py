"""Streaming jobs for delivered files, deals and loan holidays.

Deduplication keys and holidays with no matching deal must be retained indefinitely. Streaming state without
a watermark would only duplicate the warehouse, so these jobs join each micro-batch to warehouse tables instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martkit.jobs import file_loads
from martkit.plans.loan_mart import revision_for_holidays
from martkit.sources.table import Table
from martkit.sources.warehouse import Step, Warehouse
from martkit.streaming import runner
from martkit.streaming.changes import MergeOnReadTable
from martkit.tables import DEAL, DEAL_FILE, DELIVERED_FILES, HOLIDAY, LOAN_MART, PRODUCT

INSERTED_DEALS = file_loads.with_origin(DEAL, "inserted")
STREAMED_DEALS = Table("rd_deal_streamed", DEAL.schema, DEAL.key, starts_empty=True)
STREAMED_HOLIDAYS = Table("rd_loan_holiday_streamed", HOLIDAY.schema, starts_empty=True)
STREAMED_MART = MergeOnReadTable(
    Table("loan_mart_streamed", LOAN_MART.schema, starts_empty=True), key=("deal_rk",)
)


def load_deal_files(warehouse: Warehouse, feed: runner.Feed) -> StreamingQuery:
    """Append new records from incoming deal files to the deal table and log their lineage."""

    def insert_new_deals(step: Step, batch_df: DataFrame) -> None:
        load = file_loads.prepare_absent(warehouse, batch_df, DEAL_FILE)
        load.append(step)
        if load.rows_inserted:
            step.append(INSERTED_DEALS, load.accepted)

    files_df = feed.read(warehouse.spark, DELIVERED_FILES)
    return runner.start("deal_files", files_df, warehouse, feed, insert_new_deals)


def maintain_loan_mart(warehouse: Warehouse, feed: runner.Feed) -> StreamingQuery:
    """Incrementally build the initially empty ``STREAMED_MART`` from deals and holidays arriving in any order.

    A deal has null holiday columns until its first holiday arrives. Spark's stream-stream outer join
    can't retract such a row, so each micro-batch logs its new rows and the deals that it retracts.
    """

    def update_mart(step: Step, batch_df: DataFrame) -> None:
        new_deals_df = DEAL.conform(batch_df.filter("is_deal"))
        new_holidays_df = HOLIDAY.conform(batch_df.filter(~col("is_deal")))
        existing_dfs = [
            warehouse.read(table)
            for table in (STREAMED_DEALS, STREAMED_HOLIDAYS, PRODUCT)
        ]
        STREAMED_MART.revise(
            warehouse,
            step,
            revision_for_holidays(*existing_dfs, new_deals_df, new_holidays_df),
        )
        step.append(STREAMED_DEALS, new_deals_df)
        step.append(STREAMED_HOLIDAYS, new_holidays_df)

    deals_df = feed.read(warehouse.spark, DEAL).withColumn("is_deal", lit(True))
    holidays_df = feed.read(warehouse.spark, HOLIDAY).withColumn("is_deal", lit(False))
    combined_df = deals_df.unionByName(holidays_df, allowMissingColumns=True)
    return runner.start(
        "loan_mart", combined_df, warehouse, feed, update_mart, STREAMED_MART
    )
