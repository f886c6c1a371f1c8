"""Find, rank and deduplicate rows that share a key. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from martkit.functions.values import names_where, all_not_null, has_multiple_values
from martkit.operators.sketches import MIN_FREQUENT_SHARE
from martkit.operators.skew import SMALLEST_HOT_SHARE, HotKeys, plain_join, salt_hash
from martkit.runtime.scratch import stage
from martkit.runtime.sizing import get_shuffle_partitions


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that occurs in more than one row, with its ``duplicate_count``."""
    counts = rows.groupBy(*keys).agg(count("*").alias("duplicate_count"))
    return counts.filter(col("duplicate_count") > 1)


def duplicated_entities(duplicates: DataFrame, entity_col: str) -> DataFrame:
    """Return the distinct non-null values of ``entity_col`` in the output of ``find_duplicate_keys``."""
    return duplicates.select(entity_col).filter(all_not_null(entity_col)).distinct()


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation reduces
    a hot key to one row per input partition before the shuffle.
    """
    return _pick_per_key(rows, keys, order, F.max)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key. See ``greatest_per_key``."""
    return _pick_per_key(rows, keys, order, F.min)


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_picked")
    )
    return deduped_df.select(*keys, "_picked.*").select(*rows.columns)


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    end: str,
    tie_break_cols: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the latest ``end`` for each key, treating a null end as the latest.

    ``count_as`` names an output column for the key's input row count. If ``rows`` already has that
    column, for example from a previous call, its values are summed.
    """
    data_cols = [name for name in rows.columns if name != count_as]
    other_cols = [
        name for name in data_cols if name not in (*keys, end, *tie_break_cols)
    ]
    sort_key = struct(
        isnull(end).alias("_unbounded"), end, *tie_break_cols, *other_cols
    )
    row_count = F.sum(count_as) if count_as in rows.columns else count("*")
    latest_df = rows.groupBy(*keys).agg(
        F.max(sort_key).alias("_kept"), row_count.alias("_rows")
    )
    count_cols = [col("_rows").alias(count_as)] if count_as else []
    return latest_df.select(*keys, "_kept.*", "_rows").select(*data_cols, *count_cols)


def rank_versions(
    rows: DataFrame, keys: Sequence[str], end: str, tie_break_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_num`` within each key, ordered by ``end`` descending with nulls first."""
    return number_rows(
        rows, keys, [desc_nulls_first(end), *[desc(name) for name in tie_break_cols]]
    )


def number_rows(rows: DataFrame, keys: Sequence[str], order: list[Column]) -> DataFrame:
    """Add a 1-based ``row_num`` within each key. Hot keys are sorted across multiple tasks."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    # AQE can't split a window partition, so every key large enough to fill a task must be detected.
    task_share = max(1 / get_shuffle_partitions(rows), MIN_FREQUENT_SHARE)
    hot_keys = HotKeys.find(rows, keys, least_share=min(task_share, SMALLEST_HOT_SHARE))
    if not hot_keys:
        return rows.withColumn("row_num", row_num)
    non_skewed_df = rows.filter(~hot_keys.is_hot()).withColumn("row_num", row_num)
    return non_skewed_df.unionByName(
        _rank_across_tasks(rows.filter(hot_keys.is_hot()), keys, order)
    )


def _rank_across_tasks(
    rows: DataFrame, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    """Rank a few very large groups using a range-partitioned sort and cumulative partition row counts."""
    sorted_df = stage(
        rows.withColumn("_tie", salt_hash(rows))
        .repartitionByRange(*keys, *order, "_tie")
        .sortWithinPartitions(*keys, *order)
        .select(
            *rows.columns,
            spark_partition_id().alias("_task"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_task").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_task"))
    offsets = partition_stats.select(
        *keys, "_task", (cumulative_count - col("_last_place")).alias("_shift")
    )
    # Safe to broadcast: sorted data yields fewer offsets than the number of partitions plus hot keys.
    joined_df = plain_join(
        sorted_df, broadcast(offsets), [*keys, "_task"], nulls_equal=True
    )
    return joined_df.select(
        *rows.columns, (col("_place") + col("_shift")).alias("row_num")
    )


def duplicate_conflicts(rows: DataFrame, keys: Sequence[str], end: str) -> DataFrame:
    """Report whether ``keep_latest`` is unambiguous for each duplicate key, and which columns differ.

    ``kind`` is 'copies' if all rows are identical, 'settled' if those with the latest end are
    identical, and 'ambiguous' otherwise. ``variants`` is the number of distinct rows.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    recency = coalesce(unix_date(end).cast("double"), lit(float("inf")))
    content = struct(*value_cols).alias("content")
    max_latest_content = F.max(struct(recency, content))["content"]
    min_latest_content = F.min(struct(-recency, content))["content"]
    conflict_kind = (
        when(count("*") == 1, "copies")
        .when(max_latest_content == min_latest_content, "settled")
        .otherwise("ambiguous")
    )
    differing_cols = array_join(
        names_where({name: has_multiple_values(name) for name in value_cols}), ","
    )
    variants = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    key_stats = variants.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"),
        count("*").alias("variants"),
        conflict_kind.alias("kind"),
        differing_cols.alias("differing_columns"),
    )
    return key_stats.filter(col("_rows") > 1).drop("_rows")
