"""The warehouse interface used by jobs: table reads and atomic write transactions, called steps.

A step may change several tables::

    with warehouse.step("load deals") as step:
        step.append(DEAL, new_deals)
        step.append(journal_of(DEAL), entries)
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.operators.skew import KeyProfile
from martkit.sources.table import Periods, Table, columns

log = logging.getLogger(__name__)


class MissingInput(LookupError):
    """Raised when a required table, column, folder or file is missing. ``name`` is the table, folder or file."""

    def __init__(self, message: str, name: str):
        super().__init__(message)
        self.name = name


class StepFailed(RuntimeError):
    """Raised when a step fails without committing any changes. Earlier steps stay committed."""


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table. ``periods`` limits a replace to those partitions."""

    action: Literal["append", "replace", "delete", "update"]
    table: Table
    rows: DataFrame
    periods: Periods | None = None
    skewed_like: KeyProfile | None = None

    @property
    def matched_on(self) -> Sequence[str]:
        """The join key columns that a delete or update uses to match rows."""
        return {"delete": self.rows.columns, "update": self.table.key}.get(
            self.action, ()
        )


@dataclass
class Step:
    """A set of changes committed atomically. Reads inside a step don't see its uncommitted changes."""

    state_at_start: Any = None
    changes: list[TableChange] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)

    def append(self, table: Table, df: DataFrame) -> None:
        self.changes.append(TableChange("append", table, table.conform(df)))

    def replace(
        self, table: Table, df: DataFrame, periods: Periods | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``periods``, which must cover all rows of ``df``."""
        self._add_first(TableChange("replace", table, table.conform(df), periods))

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns. Nulls never match."""
        self._add_first(TableChange("delete", table, keys_df))

    def update(
        self, table: Table, updates_df: DataFrame, key_profile: KeyProfile | None = None
    ) -> None:
        """Update the rows that match on the table's key. ``updates_df`` must have one row per key and no nulls.

        Pass ``key_profile`` to avoid rescanning the table for hot keys.
        """
        self._add_first(
            TableChange("update", table, updates_df, skewed_like=key_profile)
        )

    def remember(self, name: str, value: Any) -> None:
        """Record a job's progress as a small JSON-serializable value."""
        self.progress[name] = value

    def _add_first(self, change: TableChange) -> None:
        if any(pending.table.name == change.table.name for pending in self.changes):
            raise ValueError(
                f"only an append can follow another change to {change.table.name}"
            )
        self.changes.append(change)


class Warehouse(ABC):
    """A set of named tables that supports one writer application at a time and any number of readers."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, table: Table, periods: Periods | None = None) -> DataFrame:
        """Read the committed rows of ``table`` with its declared schema, optionally limited to ``periods``."""
        df = self._read(table, periods)
        if df is not None:
            return df
        if table.starts_empty:
            return table.empty(self.spark)
        raise MissingInput(f"the warehouse has no table {table.name}", table.name)

    def as_stored(self, table: Table) -> Table:
        """Return ``table`` with the columns found in storage, so that a rewrite preserves undeclared columns."""
        stored_schema = self._stored_schema(table)
        if stored_schema is None:
            return table
        declared_types = table.types()
        return replace(
            table,
            schema=columns(
                **{
                    c.name: declared_types.get(c.name, c.dataType)
                    for c in stored_schema
                }
            ),
        )

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Collect changes and commit them when the block exits. On failure, log and raise ``StepFailed``."""
        try:
            step = Step(self._state())
            yield step
            if step.changes or step.progress:
                self._commit(step)
        except Exception as error:
            log.error("step '%s' failed and changed nothing: %s", name, error)
            raise StepFailed(f"{name}: {error}") from error
        log.info("step '%s' is done", name)

    def lay_out(self, table: Table) -> None:
        """Physically partition ``table``, on backends where that makes partition overwrites cheaper."""

    @abstractmethod
    def progress(self, name: str) -> Any:
        """Return the value last committed with ``Step.remember``, or None."""

    def _state(self) -> Any:
        """What a commit compares with to notice another writer, unless the storage sees to that itself."""

    def _require_columns(self, table: Table, stored_schema: StructType) -> None:
        if missing_columns := [
            name for name in table.columns if name not in stored_schema.names
        ]:
            raise MissingInput(
                f"table {table.name} has no column {', '.join(missing_columns)}",
                table.name,
            )

    @abstractmethod
    def _stored_schema(self, table: Table) -> StructType | None:
        """Return the schema found in storage, or None if none is available."""

    @abstractmethod
    def _read(self, table: Table, periods: Periods | None) -> DataFrame | None:
        """Return the stored rows, or None if the table does not exist."""

    @abstractmethod
    def _commit(self, step: Step) -> None:
        """Commit all of the step's changes atomically."""
