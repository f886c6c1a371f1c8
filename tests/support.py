"""Helpers for building small tables and comparing results."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.sources.parquet import ParquetWarehouse
from martkit.sources.table import Table


def day(month: int, day_of_month: int) -> date:
    return date(2023, month, day_of_month)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, table_or_ddl: Table | str, rows: list) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_warehouse(
    spark, folder: Path, rows_by_table: dict[Table, list]
) -> ParquetWarehouse:
    locations = {
        table.name: str(folder / f"{table.name}.parquet") for table in rows_by_table
    }
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table.schema, rows), locations[table.name])
    return ParquetWarehouse(spark, str(folder / "warehouse"), locations)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, with a small tolerance for doubles."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_to_spark = {"varchar": "string", "timestamp": "timestamp_ntz"}
    expected_types = [
        duckdb_to_spark.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))

    def non_float_key(row) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows, expected_rows = (
        sorted(rows, key=non_float_key)
        for rows in (result.collect(), expected.fetchall())
    )
    actual_keys = Counter(map(non_float_key, actual_rows))
    expected_keys = Counter(map(non_float_key, expected_rows))
    if actual_keys != expected_keys:
        raise AssertionError(
            f"unexpected: {list(actual_keys - expected_keys)[:5]}\nmissing: {list(expected_keys - actual_keys)[:5]}"
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            assert a == b or math.isclose(a, b, rel_tol=1e-12), (
                actual_row,
                expected_row,
            )
