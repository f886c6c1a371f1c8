"""Merge-on-read tables, whose write cost scales with the micro-batch size rather than the table size.

Each batch only appends its new rows and deleted keys to a changelog, with an increasing batch number. Reads
merge the changelog with the base table, and a separate step periodically compacts it into the base table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martkit.functions.values import all_not_null
from martkit.operators.merge import ChangeSet
from martkit.operators.skew import lookup_join
from martkit.sources.table import Periods, Table, columns
from martkit.sources.warehouse import Step, Warehouse
from martkit.tables import COUNT, FLAG


@dataclass(frozen=True)
class MergeOnReadTable:
    """A compacted base table (``folded``) and a changelog of subsequent inserts and deletes by ``key``."""

    folded: Table
    key: tuple[str, ...]

    @property
    def log(self) -> Table:
        """The changelog. An entry inserts a row (``adds``), deletes its key from prior batches (``withdraws``), or both."""
        schema = columns(
            **self.folded.types(), batch_no=COUNT, adds=FLAG, withdraws=FLAG
        )
        return Table(f"{self.folded.name}_log", schema, starts_empty=True)

    def read(
        self,
        warehouse: Warehouse,
        periods: Periods | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. ``periods`` (of a date column in the key) and ``key_filter`` apply before the merge."""
        base_df = warehouse.read(self.folded, periods)
        log_df = warehouse.read(self.log)
        if periods is not None:
            log_df = log_df.filter(self.folded.layout.predicate(periods))
        if key_filter:
            base_df = key_filter(base_df)
            log_df = key_filter(log_df)
        df = base_df.withColumn("batch_no", lit(0)).unionByName(
            log_df.filter("adds").drop("adds", "withdraws")
        )
        deletes_df = (
            log_df.filter("withdraws")
            .groupBy(*self.key)
            .agg(F.max("batch_no").alias("withdrawn_in"))
        )
        is_deleted = col("batch_no") < col("withdrawn_in")
        return lookup_join(
            df, deletes_df, self.key, "left_anti", where=is_deleted, nulls_equal=True
        ).drop("batch_no")

    def upsert(self, warehouse: Warehouse, step: Step, df: DataFrame) -> None:
        """Upsert ``df`` by key, using null-safe key equality."""
        self._append(
            warehouse, step, _to_changelog_entries(df, adds=True, withdraws=True)
        )

    def revise(self, warehouse: Warehouse, step: Step, changes: ChangeSet) -> None:
        inserts_df = _to_changelog_entries(changes.added, adds=True, withdraws=False)
        deletes_df = _to_changelog_entries(
            changes.withdrawn_keys.filter(all_not_null(*self.key)),
            adds=False,
            withdraws=True,
        )
        self._append(
            warehouse,
            step,
            inserts_df.unionByName(deletes_df, allowMissingColumns=True),
        )

    def fold(self, warehouse: Warehouse) -> None:
        """Compact the changelog into the base table and truncate the log. Readers see the same rows before and after."""
        with warehouse.step(f"fold the changes of {self.folded.name}") as step:
            log_df = warehouse.read(self.log)
            spec = self.folded.layout
            if log_df.isEmpty():
                return
            periods = (
                spec.periods_of(log_df) if spec and spec.column in self.key else None
            )
            step.replace(self.folded, self.read(warehouse, periods), periods)
            step.replace(self.log, self.log.empty(warehouse.spark))

    def _append(self, warehouse: Warehouse, step: Step, entries_df: DataFrame) -> None:
        batch_no = (warehouse.progress(self.log.name) or 0) + 1
        step.append(self.log, entries_df.withColumn("batch_no", lit(batch_no)))
        step.remember(self.log.name, batch_no)


def _to_changelog_entries(df: DataFrame, **flags: bool) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in flags.items()})
