"""Readers for an export directory: one ``NAME.parquet`` per table and one ``old_NAME.parquet`` per mart."""

from pyspark.sql import DataFrame, SparkSession

from martkit.runtime.scratch import scratch_folder
from martkit.sources.parquet import ParquetWarehouse
from martkit.sources.table import Table
from martkit.tables import DELIVERED_FILES, MARTS, SOURCE_TABLES


def locations(data_dir: str) -> dict[str, str]:
    """Map each table name to its Parquet path in the export directory."""
    source_paths = {
        t.name: f"{data_dir}/{t.name}.parquet"
        for t in (*SOURCE_TABLES, DELIVERED_FILES)
    }
    return source_paths | {
        mart.name: f"{data_dir}/old_{mart.name}.parquet" for mart in MARTS
    }


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema. Columns missing from an old mart are null."""
    return spark.read.schema(table.schema).parquet(locations(data_dir)[table.name])


def read_all(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read(spark, data_dir, table) for table in tables]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, with_marts: bool = True
) -> ParquetWarehouse:
    """Create a warehouse that initially reads the exports in place and writes to a scratch directory."""
    initial_locations = locations(data_dir)
    if not with_marts:
        for mart in MARTS:
            del initial_locations[mart.name]
    return ParquetWarehouse(spark, scratch_folder(spark), initial_locations)
