"""Table definitions: schema, logical key and partitioning."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import DataType, StructField, StructType

Periods = list[date | None]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class PartitionSpec:
    """Daily or monthly partitioning of a table. Each partition can be read and replaced independently.

    A partition's value, or period, is its first day. Rows with a null date belong to the period ``None``.
    """

    unit: Literal["day", "month"]
    column: str

    def period(self) -> Column:
        return col(self.column) if self.unit == "day" else trunc(self.column, "month")

    def periods_of(self, df: DataFrame) -> Periods:
        """Collect the distinct partition values of ``df``. The result is small: at most one per day or month."""
        return [row[0] for row in df.select(self.period()).distinct().collect()]

    def predicate(self, periods: Iterable[date | None], quote: str = "`") -> str:
        """Build a SQL predicate for ``periods`` from plain date ranges, which any source can push down."""
        periods = set(periods)
        ranges: list[list[date]] = []
        for period_start in sorted(periods - {None}):
            if not ranges or (period_start - ranges[-1][1]).days > 1:
                ranges.append([period_start, period_start])
            ranges[-1][1] = self._last_day(period_start)
        quoted_col = f"{quote}{self.column}{quote}"
        conditions = [
            f"{quoted_col} BETWEEN CAST('{start}' AS DATE) AND CAST('{end}' AS DATE)"
            for start, end in ranges
        ]
        if None in periods:
            conditions.append(f"{quoted_col} IS NULL")
        return " OR ".join(conditions) or "1 = 0"

    def _last_day(self, period_start: date) -> date:
        if self.unit == "day":
            return period_start
        return period_start.replace(
            day=calendar.monthrange(period_start.year, period_start.month)[1]
        )


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` is the intended grain and is not enforced. A table with ``starts_empty`` is populated
    by this library and reads as empty until then; reading any other missing table is an error.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    starts_empty: bool = False
    layout: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def types(self, *names: str) -> dict[str, DataType]:
        """Return the data types of the named columns (all by default), for defining a derived table."""
        return {name: self.schema[name].dataType for name in names or self.columns}

    def stored_by(self, unit: Literal["day", "month"], column: str) -> Table:
        return replace(self, layout=PartitionSpec(unit, column))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to the declared types."""
        return df.select(*self.columns).to(self.schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
