"""Single-pass data sketches with bounded memory usage."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from martkit.functions.values import zero_if_null

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14

# Number of tasks that merge the per-partition sketches before the final merge.
MERGE_TASKS = 256

# Smallest share that ``frequent_values`` can detect within Spark's limit of one million counters.
MIN_FREQUENT_SHARE = 2e-5


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), DISTINCT_PRECISION
    )


def distinct_estimate(sketch_col: Column | str) -> Column:
    """Aggregate a group of sketches into an approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    indexed_cols = list(enumerate(df.columns))
    partial_stats = df.groupBy(spark_partition_id() % MERGE_TASKS).agg(
        count("*").alias("rows"),
        *[count(name).alias(f"filled_{i}") for i, name in indexed_cols],
        *[distinct_sketch(name).alias(f"sketch_{i}") for i, name in indexed_cols],
    )
    row_count = zero_if_null(F.sum("rows"))
    profiles = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("total_rows"),
            (row_count - zero_if_null(F.sum(f"filled_{i}"))).alias("null_rows"),
            distinct_estimate(f"sketch_{i}").alias("distinct_estimate"),
        )
        for i, name in indexed_cols
    ]
    return partial_stats.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def frequent_values(df: DataFrame, value_col: Column, share: float) -> DataFrame:
    """Find all non-null values with a frequency of at least ``share``, and none below ``share / 2``.

    There are at most ``2 / share`` results, each with a ``row_estimate`` and ``total_rows``.
    Each input partition keeps a Misra-Gries summary of ``16 / share`` counters, which overestimates a
    frequency by at most ``share / 6`` and only misses values below ``share / 3``, hence the cutoff at
    two thirds of ``share``. Partitions can therefore drop values below ``share / 3`` before the merge.
    """
    num_counters = math.ceil(16 / share)
    summaries = (
        df.select(value_col.alias("value"))
        .groupBy(spark_partition_id())
        .agg(
            expr(f"approx_top_k(value, {num_counters}, {num_counters})").alias("top"),
            count("*").alias("rows"),
        )
    )
    # Store the row count under the null item so that totals and frequencies come from a single scan.
    frequent_items_sql = (
        f"filter(top, t -> t.item IS NOT NULL AND t.count >= rows * {share / 3}D)"
    )
    entries = expr(
        f"concat({frequent_items_sql}, array(struct(NULL AS item, rows AS count)))"
    )
    estimates = (
        summaries.select(inline(entries))
        .groupBy(col("item").alias("value"))
        .agg(F.sum("count").alias("row_estimate"))
    )
    return estimates.withColumn(
        "total_rows", estimates.agg(F.max("row_estimate")).scalar()
    ).filter(
        isnotnull("value")
        & (col("row_estimate") >= col("total_rows") * (share * 2 / 3))
    )
