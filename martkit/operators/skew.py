"""Skew-aware joins that use key salting to keep partitions balanced.

If one side is within the session's broadcast threshold, Spark broadcasts it and avoids a shuffle.
Otherwise, a single pass over the join keys detects hot keys that would overload a task. Their rows
are salted across several buckets, and matching rows on the other side are replicated to every bucket.
No rows are dropped or capped, so the result always matches that of a regular join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from martkit.functions.values import all_of, all_not_null
from martkit.operators.sketches import frequent_values
from martkit.runtime.scratch import stage
from martkit.runtime.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_num_partitions,
)

# Keep salt buckets smaller than an average partition, so two can share a partition without causing skew.
SLICES_PER_PARTITION = 4

# Joins don't salt keys below this fraction of rows, which limits the number of hot keys to 2,000.
# Adaptive query execution (AQE) can still split skewed partitions for the remaining keys.
SMALLEST_HOT_SHARE = 0.001

# Rows with more matches than this in a broadcast table are repartitioned before the join fans them out.
MANY_PARTNERS = 100

# Sorts and aggregations hold rows uncompressed, so task memory scales with row count.
ROWS_PER_TASK = 500_000

# A broadcastable table can still contain millions of keys, each taking only a few bytes on disk.
COUNTED_BYTES_PER_TASK = 512 * 1024


def salt_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so exact duplicates in different partitions hash differently.

    Unlike a random salt, the hash is deterministic across task retries.
    """
    return xxhash64(spark_partition_id(), *rows.columns)


def _key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the join keys, casting them so both sides agree even if their types differ."""
    cast_keys = [
        f"try_cast(`{key}` AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    return f"xxhash64({', '.join(cast_keys)})"


def _is_in(hash_sql: str, values: Iterable[int]) -> Column:
    return expr(f"{hash_sql} IN ({', '.join(f'{value}L' for value in values)})")


@dataclass(frozen=True)
class HotKeys:
    """Keys too frequent for one task. ``slices`` maps each ``digest`` hash value to its salt bucket count."""

    digest: str
    slices: dict[int, int]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        least_share: float = SMALLEST_HOT_SHARE,
        tasks: int | None = None,
    ) -> HotKeys | None:
        """Detect hot keys in ``rows``. Return None if it is broadcastable or no key needs salting."""
        if is_broadcastable(rows):
            return None
        hash_sql = _key_hash_sql(rows, keys)
        total_buckets = SLICES_PER_PARTITION * (tasks or get_shuffle_partitions(rows))
        frequent_keys = frequent_values(
            rows, expr(hash_sql), max(1 / total_buckets, least_share)
        ).collect()
        bucket_counts = {
            key: min(math.ceil(total_buckets * freq / total), freq)
            for key, freq, total in frequent_keys
        }
        hot_bucket_counts = {
            key: count for key, count in bucket_counts.items() if count > 1
        }
        return cls(hash_sql, hot_bucket_counts) if hot_bucket_counts else None

    def is_hot(self) -> Column:
        return _is_in(self.digest, self.slices)

    def scatter(self, rows: DataFrame, name: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        salt = pmod(salt_hash(rows), self._slice_count()).cast("int")
        return rows.withColumn(name, when(self.is_hot(), salt).otherwise(0))

    def copy(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        max_salt = when(self.is_hot(), self._slice_count() - 1).otherwise(0)
        return rows.withColumn(name, explode(sequence(lit(0), max_salt)))

    def _slice_count(self) -> Column:
        entries = ", ".join(f"{key}L, {count}" for key, count in self.slices.items())
        return expr(f"map({entries})[{self.digest}]")


class KeyProfile:
    """A table's size and hot keys, computed lazily and cached.

    A profile can be reused for any join on these keys or a superset of them, and for later versions of
    the table: stale hot keys affect partition balance, never correctness.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = rows, keys

    @cached_property
    def hot(self) -> HotKeys | None:
        return HotKeys.find(self._rows, self._keys, tasks=self.tasks)

    @cached_property
    def row_count(self) -> int:
        return self._rows.count()

    @cached_property
    def tasks(self) -> int | None:
        """The number of tasks needed to shuffle the table, or None if Spark's minimum is sufficient."""
        if is_broadcastable(self._rows):
            return None
        required_tasks = math.ceil(self.row_count / ROWS_PER_TASK)
        default_tasks = get_shuffle_partitions(self._rows)
        min_tasks = min(
            default_tasks, self._rows.sparkSession.sparkContext.defaultParallelism
        )
        return (
            max(required_tasks, default_tasks) if required_tasks > min_tasks else None
        )

    def spread(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, if needed, before a join or aggregation.

        AQE would otherwise coalesce partitions by compressed size, letting tasks grow with the table.
        """
        return rows.repartition(self.tasks, *keys) if self.tasks else rows


def _resolve_hot_keys(
    source: DataFrame | KeyProfile, keys: Sequence[str]
) -> HotKeys | None:
    return source.hot if isinstance(source, KeyProfile) else HotKeys.find(source, keys)


class RangeCondition(NamedTuple):
    """The range join condition ``start <= day <= end``. Columns may come from either side."""

    day: str
    start: str
    end: str


def plain_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on ``keys`` and ``where``, preserving left column order. Use when rows per key are bounded."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        equal_null(key, right_key) if nulls_equal else col(key) == col(right_key)
        for key, right_key in right_aliases.items()
    ]
    condition = all_of(key_conditions if where is None else [*key_conditions, where])
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_equal: bool = False,
    skewed_like: DataFrame | KeyProfile | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join against a ``lookup`` table with few rows per key.

    If ``rows`` is expensive to compute, pass a table or profile with the same hot keys as ``skewed_like``.
    A profile also scales the partition count with the table, keeping task size bounded.
    """
    if is_broadcastable(lookup):
        return plain_join(rows, lookup, keys, how, where=where, nulls_equal=nulls_equal)
    if is_broadcastable(rows):
        # Prefilter the large lookup table by the small batch's keys to avoid shuffling all of it.
        lookup = plain_join(
            lookup,
            rows.select(*keys).distinct(),
            keys,
            "left_semi",
            nulls_equal=nulls_equal,
        )
        return plain_join(rows, lookup, keys, how, where=where, nulls_equal=nulls_equal)
    if hot_keys := _resolve_hot_keys(
        rows if skewed_like is None else skewed_like, keys
    ):
        rows = hot_keys.scatter(rows, "_slice")
        lookup = hot_keys.copy(lookup, "_slice")
        keys = [*keys, "_slice"]
    if isinstance(skewed_like, KeyProfile):
        rows = skewed_like.spread(rows, keys)
        lookup = skewed_like.spread(lookup, keys)
    return plain_join(
        rows, lookup, keys, how, where=where, nulls_equal=nulls_equal
    ).drop("_slice")


def select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys for a semi or anti join. Skip deduplication for a broadcast, where duplicates are harmless."""
    key_rows = rows.select(*keys)
    return key_rows if is_broadcastable(key_rows) else key_rows.distinct()


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    within: RangeCondition | None = None,
    skewed_like: DataFrame | KeyProfile | None = None,
    right_profile: KeyProfile | None = None,
) -> DataFrame:
    """Perform an inner or left join where either or both sides may have unbounded rows per key.

    ``within`` is evaluated for every row pair sharing a key; use ``interval_join`` if both sides have many.
    """
    where = (
        col(within.day).between(col(within.start), col(within.end)) if within else None
    )
    if is_broadcastable(right):
        return plain_join(
            _rebalance_fanout_rows(left, right, keys), right, keys, how, where=where
        )
    right_hot_keys = _resolve_hot_keys(
        right_profile or right.filter(all_not_null(*keys)), keys
    )
    if not right_hot_keys:
        return lookup_join(left, right, keys, how, where=where, skewed_like=skewed_like)

    # A replicated left row may be unmatched in one salt bucket but matched in another. Use an inner
    # join for hot keys, then recover their unmatched rows with a separate anti join.
    is_hot = right_hot_keys.is_hot()
    non_hot_joined = lookup_join(
        left.filter(~is_hot),
        right.filter(~is_hot),
        keys,
        how,
        where=where,
        skewed_like=skewed_like,
    )
    left, right = stage(left.filter(is_hot)), right.filter(is_hot)
    hot_joined = _grid_join(left, right, keys, where, right_hot_keys)
    if how == "inner":
        return non_hot_joined.unionByName(hot_joined)
    right_lookup = right.select(
        *keys, *[name for name in within or () if name in right.columns]
    ).distinct()
    unmatched = lookup_join(left, right_lookup, keys, "left_anti", where=where)
    return non_hot_joined.unionByName(hot_joined).unionByName(
        unmatched, allowMissingColumns=True
    )


def interval_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], within: RangeCondition
) -> DataFrame:
    """Left join on ``keys`` where a date on one side falls within a period on the other.

    Each period is first joined to the distinct dates for its key, at most one per calendar day however
    long the period is. The date is then added to the join key, so only matching rows are paired.
    """
    in_range = col(within.day).between(col(within.start), col(within.end))
    keys_and_day = [*keys, within.day]

    def expand_periods(periods: DataFrame, points: DataFrame, how: str) -> DataFrame:
        days = (
            points.select(*keys_and_day).filter(all_not_null(*keys_and_day)).distinct()
        )
        return stage(lookup_join(periods, days, keys, how, where=in_range))

    if within.day in left.columns:
        return fanout_join(left, expand_periods(right, left, "inner"), keys_and_day)
    return fanout_join(expand_periods(left, right, "left"), right, keys_and_day)


def _rebalance_fanout_rows(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Evenly repartition the ``left`` rows that have many matches in the broadcast table ``right``."""
    hash_sql = _key_hash_sql(right, keys)
    num_partitions = estimate_num_partitions(right, COUNTED_BYTES_PER_TASK)
    hashes = right.filter(all_not_null(*keys)).select(expr(hash_sql).alias("digest"))
    key_counts = (
        (
            hashes.repartition(num_partitions, "digest")
            if num_partitions > 1
            else hashes.coalesce(1)
        )
        .groupBy("digest")
        .count()
    )
    hot_hashes = [
        key for key, _ in key_counts.filter(col("count") > MANY_PARTNERS).collect()
    ]
    if not hot_hashes:
        return left
    is_hot = _is_in(hash_sql, hot_hashes)
    return left.filter(~is_hot).unionByName(
        left.filter(is_hot).repartition(get_shuffle_partitions(left))
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column | None,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Inner join with two-sided salting, so each task joins one left bucket to one right bucket."""
    if is_broadcastable(left):
        return plain_join(
            left,
            right.repartition(get_shuffle_partitions(right)),
            keys,
            "inner",
            where=where,
        )
    left_hot_keys = HotKeys.find(left, keys)
    left = right_hot_keys.copy(left, "_column")
    right = right_hot_keys.scatter(right, "_column")
    salt_cols = ["_column"]
    if left_hot_keys:
        left = left_hot_keys.scatter(left, "_row")
        right = left_hot_keys.copy(right, "_row")
        salt_cols.append("_row")
    return plain_join(left, right, [*keys, *salt_cols], "inner", where=where).drop(
        *salt_cols
    )
