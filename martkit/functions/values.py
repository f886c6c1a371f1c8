"""Predicates and aggregates with explicit null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_not_null(*column_names: str) -> Column:
    """Return true where none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(isnotnull(name) for name in column_names)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate: return the exact sum of monetary amounts, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast("decimal(28,2)")


def mean(amount: Column) -> Column:
    """Aggregate: return the mean amount as a double from the exact sum, or null if there are no non-null values."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def has_multiple_values(column_name: str) -> Column:
    """Aggregate: return whether a column has multiple distinct values in the group, counting null as a value."""
    non_null_count = count(column_name)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(column_name) != F.max(column_name))
    )


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
