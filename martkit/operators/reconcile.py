"""Reconcile a mart against its expected source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id, when

from martkit.functions.values import zero_if_null, all_not_null
from martkit.operators.skew import KeyProfile, select_join_keys, lookup_join

# A mart is fully reloaded when its missing rows exceed this fraction of its current row count.
FULL_RELOAD_SHARE = 0.3


def find_missing_rows(
    source: DataFrame, mart: DataFrame, keys: Sequence[str], nulls_equal: bool = False
) -> DataFrame:
    """Return source rows whose key is not in the mart. By default, keys containing nulls never match."""
    return lookup_join(
        source, select_join_keys(mart, keys), keys, "left_anti", nulls_equal=nulls_equal
    )


def compare_by_key(
    source: DataFrame,
    mart: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
    weight: str | None = None,
    sized_like: KeyProfile | None = None,
) -> DataFrame:
    """Return one row per key in either input, with ``source_rows``, ``mart_rows`` and a ``status``.

    The status is the first match among 'missing' (not in the mart), 'orphan' (not in the source),
    'changed' (different combinations of ``values``), 'row_count' and 'equal'. Comparisons are null-safe.
    Each source row counts ``weight`` times. The inputs are unioned and aggregated, which avoids join
    skew on hot keys. Given ``sized_like``, a profile of the combined inputs, the task count scales with
    the row count to keep task size bounded.
    """
    row_weight = col(weight) if weight else lit(1)
    combined_df = source.select(
        *keys, *values, row_weight.alias("source_rows"), lit(0).alias("mart_rows")
    ).unionByName(
        mart.select(
            *keys, *values, lit(0).alias("source_rows"), lit(1).alias("mart_rows")
        )
    )
    source_count = col("source_rows")
    mart_count = col("mart_rows")
    count_exprs = F.sum(source_count).alias("source_rows"), F.sum(mart_count).alias(
        "mart_rows"
    )
    if sized_like and sized_like.tasks:
        # Map-side aggregation would hold a group for most rows of a file split, so repartition first.
        # Including the split id in the partition key spreads a hot key across tasks.
        partition_cols = [*keys, *values, "_split"]
        repartitioned_df = sized_like.spread(
            combined_df.withColumn("_split", spark_partition_id()), partition_cols
        )
        combined_df = sized_like.spread(
            repartitioned_df.groupBy(*partition_cols).agg(*count_exprs),
            [*keys, *values],
        )
    has_changes = lit(False)
    if values:
        combined_df = combined_df.groupBy(*keys, *values).agg(*count_exprs)
        has_changes = bool_or((source_count == 0) | (mart_count == 0))
    status = (
        when(mart_count == 0, "missing")
        .when(source_count == 0, "orphan")
        .when(col("_changed"), "changed")
        .when(source_count != mart_count, "row_count")
        .otherwise("equal")
    )
    comparison_df = combined_df.groupBy(*keys).agg(
        *count_exprs, has_changes.alias("_changed")
    )
    return comparison_df.select(*keys, status.alias("status"), source_count, mart_count)


def load_strategy(
    comparison_df: DataFrame,
    keys: Sequence[str],
    *,
    per: Sequence[Column] = (),
    nulls_equal: bool = False,
    threshold: float = FULL_RELOAD_SHARE,
) -> DataFrame:
    """Summarise ``compare_by_key`` output as ``total_rows``, ``missing_count`` and ``strategy``.

    The strategy is null if no rows are missing, 'full' if ``missing_count / (total_rows + 1)`` exceeds
    ``threshold``, and 'partial' otherwise. The result has one row overall, or one per ``per`` group.
    Keys containing nulls always count as missing unless ``nulls_equal`` is set.
    """
    is_matched = col("mart_rows") > 0
    if not nulls_equal:
        is_matched &= all_not_null(*keys)
    counts = comparison_df.groupBy(*per).agg(
        zero_if_null(F.sum("mart_rows")).alias("total_rows"),
        zero_if_null(F.sum(when(~is_matched, col("source_rows")))).alias(
            "missing_count"
        ),
    )
    missing_count = col("missing_count")
    exceeds_threshold = missing_count / (col("total_rows") + 1) > threshold
    strategy = when(
        missing_count > 0, when(exceeds_threshold, "full").otherwise("partial")
    )
    return counts.withColumn("strategy", strategy)
