"""Data quality checks for constraints that the warehouse schema does not declare.

Most checks take ``read``, a function that loads a table as a DataFrame, such as ``Warehouse.read``.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, when

from martkit.functions.dates import count_days_inclusive
from martkit.functions.values import (
    any_of,
    zero_if_null,
    all_not_null,
    has_multiple_values,
)
from martkit.operators import intervals, sketches
from martkit.operators.dedup import least_per_key
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage
from martkit.sources.table import Table
from martkit.tables import (
    ACCOUNT,
    BALANCE,
    CLIENT,
    DEAL,
    HOLIDAY,
    PRODUCT,
    SOURCE_TABLES,
    VALID_FROM,
    VALID_TO,
)

Reader = Callable[[Table], DataFrame]

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (DEAL, "client_rk", CLIENT),
    (DEAL, "product_rk", PRODUCT),
    (DEAL, "account_rk", ACCOUNT),
    (BALANCE, "account_rk", ACCOUNT),
    (HOLIDAY, "deal_rk", DEAL),
)
SKEW_CHECK_COLUMNS = (
    (BALANCE, "account_rk"),
    (DEAL, "client_rk"),
    (DEAL, "product_rk"),
    (DEAL, "account_rk"),
)
PROFILED_TABLES = (CLIENT, DEAL, HOLIDAY, PRODUCT, ACCOUNT, BALANCE)


def duplicate_summary(read: Reader) -> DataFrame:
    """Count duplicate keys, and those with conflicting values, in each table that has a key."""
    keyed_tables = [table for table in SOURCE_TABLES if table.key]
    return _union_findings(
        (table, _count_duplicates(read(table), table)) for table in keyed_tables
    )


def _count_duplicates(df: DataFrame, table: Table) -> DataFrame:
    value_cols = [
        name for name in table.columns if name not in (*table.key, "loaded_at")
    ]
    groups = df.groupBy(*table.key).agg(
        count("*").alias("rows"),
        any_of(has_multiple_values(name) for name in value_cols).alias("conflicting"),
    )
    group_size = col("rows")
    return groups.agg(
        zero_if_null(F.sum(group_size)).alias("total_rows"),
        count_if(group_size > 1).alias("duplicate_groups"),
        count_if("conflicting").alias("conflicting_groups"),
        zero_if_null(F.sum(group_size - 1)).alias("surplus_rows"),
        zero_if_null(F.max(group_size)).alias("largest_group"),
    )


def orphan_keys(read: Reader) -> DataFrame:
    """Return foreign key values with no matching parent row, including null, and their row counts."""
    return _union_findings(
        (child, _find_orphan_keys(read(child), column, read(parent)))
        for child, column, parent in FOREIGN_KEYS
    )


def _find_orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    key_counts = child_df.groupBy(column).agg(count("*").alias("row_count"))
    return key_counts.join(
        parent_df.select(column).distinct(), column, "left_anti"
    ).select(
        lit(column).alias("column_name"), col(column).alias("key_value"), "row_count"
    )


def find_interval_violations(read: Reader) -> DataFrame:
    """Find entities in versioned tables whose validity intervals are invalid, overlap or have gaps."""
    versioned = [table for table in SOURCE_TABLES if VALID_FROM in table.key]
    return _union_findings(
        (table, _find_table_interval_violations(read(table), table.key[0]))
        for table in versioned
    )


def _find_table_interval_violations(df: DataFrame, entity_key: str) -> DataFrame:
    versions = df.select(entity_key, VALID_FROM, VALID_TO).filter(
        all_not_null(entity_key)
    )
    interval_days = count_days_inclusive(VALID_FROM, VALID_TO)
    depth = col("depth")
    gaps_and_overlaps = (
        intervals.compute_coverage(
            versions, [entity_key], VALID_FROM, VALID_TO, depth=lit(True)
        )
        .filter(depth != 1)
        .groupBy(entity_key)
        .agg(
            F.sum(when(depth > 1, interval_days)).alias("overlap_days"),
            F.sum(when(depth == 0, interval_days)).alias("gap_days"),
        )
    )
    invalid_versions = versions.filter(~intervals.is_valid_period(VALID_FROM, VALID_TO))
    invalid_counts = invalid_versions.groupBy(entity_key).agg(
        count("*").alias("invalid_rows")
    )
    return invalid_counts.join(gaps_and_overlaps, entity_key, "full").select(
        col(entity_key).cast("string").alias("entity"),
        *[
            zero_if_null(name).alias(name)
            for name in ("invalid_rows", "overlap_days", "gap_days")
        ],
    )


def column_profiles(read: Reader) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column, in one scan per table."""
    return _union_findings(
        (table, sketches.column_profile(read(table))) for table in PROFILED_TABLES
    )


def find_hot_keys(read: Reader, min_share: float = 0.01) -> DataFrame:
    """Find account, client and product keys estimated to cover at least ``min_share`` of balance or deal rows."""

    def find_column_hot_keys(table: Table, column: str) -> DataFrame:
        return sketches.frequent_values(read(table), col(column), min_share).select(
            lit(column).alias("column_name"),
            col("value").alias("key_value"),
            "row_estimate",
        )

    return _union_findings(
        (table, find_column_hot_keys(table, column))
        for table, column in SKEW_CHECK_COLUMNS
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files matching an earlier file's name and content. Loading them reinserts their null-keyed records."""
    dedup_keys = ["file_name", "digest"]
    digests = stage(
        files.select(
            "file_id",
            "file_name",
            "received_at",
            sha2("file_bytes", 256).alias("digest"),
        )
    )
    originals = least_per_key(
        digests, dedup_keys, ["received_at", "file_id"]
    ).withColumnsRenamed(
        {"file_id": "first_file_id", "received_at": "first_received_at"}
    )
    duplicates = lookup_join(
        digests,
        originals,
        dedup_keys,
        "inner",
        where=col("file_id") != col("first_file_id"),
    )
    return duplicates.drop("digest")


def _union_findings(findings: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(table.name).alias("table_name"), "*") for table, df in findings
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
