"""Operations on date intervals per key, with both bounds inclusive.

Each operator first reduces its input to one row per key and date. Window partition size is therefore
bounded by the number of calendar days, regardless of how many versions a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from martkit.functions.values import all_not_null
from martkit.operators.skew import lookup_join


def is_valid_period(start_col: str, end_col: str) -> Column:
    """Check that both bounds are non-null and the start is on or before the end. Never evaluates to null."""
    return coalesce(col(start_col) <= col(end_col), lit(False))


def period_contains(day: Column, start_col: str, end_col: str) -> Column:
    return day.between(col(start_col), col(end_col))


def consecutive_days_id(keys: Sequence[str], date_col: str) -> Column:
    """Return a gaps-and-islands group id for consecutive dates. Requires one row per key and date."""
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )


def end_before_next_start(
    versions: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    close_gaps: bool,
    only: DataFrame | None = None,
) -> DataFrame:
    """End-date each version on the day before its key's next distinct start date, if there is one.

    Without ``close_gaps``, end dates are only moved earlier or filled in when null. ``only``
    restricts the update to its distinct keys. Rows with a null key or start pass through unchanged.
    """
    start_dates = (
        versions.select(*keys, start_col)
        .filter(all_not_null(*keys, start_col))
        .distinct()
    )
    if only is not None:
        start_dates = start_dates.join(only, list(keys), "left_semi")
    day_before_next = date_sub(
        lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col)), 1
    )
    end_limits = start_dates.withColumn("_limit", day_before_next).filter(
        all_not_null("_limit")
    )
    new_end = coalesce("_limit", end_col) if close_gaps else least("_limit", end_col)
    return (
        lookup_join(versions, end_limits, [*keys, start_col])
        .withColumn(end_col, new_end)
        .drop("_limit")
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent periods per key, with the input row count in ``merged_rows``.

    Invalid periods are dropped.
    """
    periods_by_start = (
        periods.filter(is_valid_period(start_col, end_col))
        .groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col), count("*").alias("_rows"))
    )
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_by_start.withColumn(
            "_after_gap", datediff(start_col, max_previous_end) > 1
        )
        .withColumn("_stretch", count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum("_rows").alias("merged_rows"),
        )
        .drop("_stretch")
    )


def compute_coverage(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    **conditions: Column,
) -> DataFrame:
    """Split the range from each key's first to last covered date into disjoint intervals.

    Each entry in ``conditions`` becomes a column counting the periods that cover the interval and
    satisfy that condition. Gaps appear as intervals with counts of 0.
    """
    boundary_events = array(
        struct(col(start_col).alias("_day"), lit(1).alias("_sign")),
        struct(date_add(end_col, 1).alias("_day"), lit(-1).alias("_sign")),
    )
    delta_exprs = [
        F.sum(when(condition, col("_sign")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    daily_deltas = (
        periods.filter(is_valid_period(start_col, end_col))
        .select("*", inline(boundary_events))
        .groupBy(*keys, "_day")
        .agg(*delta_exprs)
    )
    key_window = Window.partitionBy(*keys).orderBy("_day")
    return daily_deltas.select(
        *keys,
        col("_day").alias(start_col),
        date_sub(lead("_day").over(key_window), 1).alias(end_col),
        *[F.sum(name).over(key_window).alias(name) for name in conditions],
    ).filter(all_not_null(end_col))
