"""Validation and four ingestion strategies for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.jobs import file_loads
from martkit.operators import merge
from martkit.plans import quality
from martkit.queries.exports import read, create_scratch_warehouse
from martkit.runtime.scratch import scratch_folder, stage
from martkit.sources import csv_records, inbox
from martkit.tables import DEAL, DEAL_FILE, DELIVERED_FILES, PRODUCT, PRODUCT_FILE


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's encoding, record count, header drift and validation status."""
    validation_results = file_loads.check_files(read(spark, data_dir, DELIVERED_FILES))
    return validation_results.drop("file_name", "received_at")


def csv_faulty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined ragged records and invalid fields so that senders know what to correct."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    file_loads.quarantine_faults(warehouse, warehouse.read(DELIVERED_FILES))
    return warehouse.read(file_loads.FILE_FAULTS)


def csv_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte-identical duplicate files, each with its original delivery."""
    return quality.find_duplicate_files(read(spark, data_dir, DELIVERED_FILES))


def deal_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack deal files into a directory, ingest the valid ones and return the typed staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    inbox_dir = f"{scratch_folder(spark)}/inbox"
    inbox.unpack(
        warehouse.read(DELIVERED_FILES).filter(col("file_name") == DEAL_FILE), inbox_dir
    )
    file_loads.stage_records(warehouse, inbox.read_folder(spark, inbox_dir), DEAL_FILE)
    return warehouse.read(file_loads.with_origin(DEAL, "staging"))


def deal_load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal table after inserting incoming records with new keys."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    file_loads.load_if_absent(warehouse, warehouse.read(DELIVERED_FILES), DEAL_FILE)
    return warehouse.read(DEAL)


def product_load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after inserting incoming versions with new keys."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    file_loads.load_if_absent(warehouse, warehouse.read(DELIVERED_FILES), PRODUCT_FILE)
    return warehouse.read(PRODUCT)


def deal_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that the insert-only deal load would discard, with the columns that differ."""
    parsed_df = stage(
        file_loads.parse_named(read(spark, data_dir, DELIVERED_FILES), DEAL_FILE)
    )
    discarded_df = merge.find_discarded_changes(
        read(spark, data_dir, DEAL),
        csv_records.sound_records(parsed_df),
        DEAL.key,
        csv_records.DELIVERY_ORDER,
    )
    return discarded_df.select(
        "file_id", "record_no", *DEAL.key, "lost_to", "differing_columns"
    )


def deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal table after upserting the most recently delivered record for each key."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    file_loads.upsert(warehouse, warehouse.read(DELIVERED_FILES), DEAL_FILE)
    return warehouse.read(DEAL)


def product_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after inserting new versions and closing superseded ones (SCD Type 2)."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    file_loads.merge_history(warehouse, warehouse.read(DELIVERED_FILES), PRODUCT_FILE)
    return warehouse.read(PRODUCT)
