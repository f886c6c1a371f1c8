"""A Parquet-backed warehouse with atomic, manifest-based commits.

Spark's overwrite mode deletes the old data before the new data is committed. Every write therefore goes
to a new folder, and a step commits by adding a small manifest that lists the active folders. A failed
step writes no manifest, and a DataFrame is a snapshot of the table at the time it was read.
A replace, delete or update fails if another step has modified the same table since its own step began.
"""

import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.operators import merge
from martkit.runtime.session import map_concurrently
from martkit.runtime.storage import Folder
from martkit.sources.table import PartitionSpec, Periods, Table, columns
from martkit.sources.warehouse import TableChange, MissingInput, Step, Warehouse

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePart(NamedTuple):
    """One data folder of a table. ``path`` is relative to the root, or a full location for ``original`` data.

    A daily or monthly partition of the column ``split_on`` has a Hive-style name such as ``day=2024-03-01``.
    """

    path: str
    original: bool = False
    split_on: str | None = None

    @property
    def layout(self) -> PartitionSpec | None:
        return (
            PartitionSpec(self.path.split("/")[-1].split("=")[0], self.split_on)
            if self.split_on
            else None
        )

    @property
    def period(self) -> str:
        return self.path.split("=")[-1]


class ParquetWarehouse(Warehouse):
    """A warehouse that stores its tables as Parquet under ``root``.

    ``locations`` maps table names to existing Parquet data. A table is read from there until a
    step replaces it; those files are never modified.

    A partitioned table stays partitioned, and deletes and updates that match on its partition
    column rewrite only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self.locations = {name: str(path) for name, path in (locations or {}).items()}
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._newest = 0, json.dumps({"number": 0, "tables": {}, "progress": {}})
        self._publishing = threading.Lock()
        self._schemas: dict[str, StructType] = {}

    def progress(self, name: str):
        return self._state()["progress"].get(name)

    def folders(self, table: Table) -> list[str]:
        """Return the current data locations of ``table``, for readers that don't use this library."""
        return [self._location(part) for part in self._parts(table) or []]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by superseded versions and failed steps.

        They are never deleted automatically, since only an operator knows when no job or reader is using them.
        """
        referenced = {
            tuple(path.split("/")[:2])
            for parts in self._state()["tables"].values()
            for path, *_ in parts
        }
        return [
            f"{self.root}/{table_name}/{write_folder}"
            for table_name in Folder(self.spark, self.root).names("*")
            for write_folder in Folder(self.spark, f"{self.root}/{table_name}").names(
                "write-*"
            )
            if (table_name, write_folder) not in referenced
        ]

    def lay_out(self, table: Table) -> None:
        if any(part.layout != table.layout for part in self._parts(table) or []):
            with self.step(f"store {table.name} by {table.layout.unit}") as step:
                stored_table = self.as_stored(table)
                step.replace(stored_table, self.read(stored_table))

    def _read(self, table: Table, periods: Periods | None) -> DataFrame | None:
        parts = self._parts(table)
        if parts is None:
            return None
        if periods is None:
            return self._scan(table, parts)
        pruned_parts = set(_get_parts_outside_periods(periods, table.layout, parts))
        df = self._scan(table, [part for part in parts if part not in pruned_parts])
        return df.filter(table.layout.predicate(periods))

    def _scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        dfs = []
        for location in (part.path for part in parts if part.original):
            stored_schema = self._schema_at(location)
            # An older mart may lack columns, which are read as null. In a source table, that is an error.
            if not table.starts_empty:
                self._require_columns(table, stored_schema)
            dfs.append(
                self.spark.read.schema(table.schema).parquet(location).to(table.schema)
            )
        if managed_paths := [
            self._location(part) for part in parts if not part.original
        ]:
            dfs.append(
                self.spark.read.schema(table.schema).parquet(
                    *managed_paths, recursiveFileLookup=True
                )
            )
        return reduce(DataFrame.unionByName, dfs) if dfs else table.empty(self.spark)

    def _stored_schema(self, table: Table) -> StructType | None:
        folders = self.folders(table)
        sampled_schemas = [
            self._schema_at(folder) for folder in folders[:1] + folders[-1:]
        ]
        return (
            columns(
                **{c.name: c.dataType for schema in sampled_schemas for c in schema}
            )
            if folders
            else None
        )

    def _schema_at(self, location: str) -> StructType:
        if location not in self._schemas:
            if not Folder(self.spark, location).exists():
                raise MissingInput(f"there is no table at {location}", location)
            self._schemas[location] = self.spark.read.parquet(location).schema
        return self._schemas[location]

    def _commit(self, step: Step) -> None:
        write_results = map_concurrently(self.spark, self._carry_out, step.changes)
        with self._publishing:
            manifest = self._state()
            for table in (
                change.table for change in step.changes if change.action != "append"
            ):
                if self._parts(table, manifest) != self._parts(
                    table, step.state_at_start
                ):
                    raise RuntimeError(
                        f"another writer changed {table.name} in the meantime"
                    )
            for change, (removed, added) in zip(step.changes, write_results):
                parts = self._parts(change.table, manifest) or []
                manifest["tables"][change.table.name] = [
                    part for part in parts if part not in removed
                ] + added
            manifest["progress"] |= step.progress
            manifest["number"] += 1
            self._manifests.create_text(
                _manifest_name(manifest["number"]), json.dumps(manifest)
            )

    def _carry_out(self, change: TableChange) -> tuple[set[TablePart], list[TablePart]]:
        """Write the data files for a change and return the parts to remove from and add to the manifest."""
        parts = self._parts(change.table) or []
        table, df, periods = change.table, change.rows, change.periods
        if parts and table.layout is None:
            table = replace(table, layout=parts[-1].layout)
        if change.action == "append":
            return set(), self._write(table, df)
        if change.action in ("delete", "update"):
            table = self.as_stored(table)
            if table.layout and table.layout.column in change.matched_on:
                periods = table.layout.periods_of(df)
            existing_df = self.read(table, periods)
            if change.action == "delete":
                df = merge.delete_matching(existing_df, df)
            else:
                df = merge.update_matching(
                    existing_df, df, table.key, change.skewed_like
                )
        if periods is None:
            return set(parts), self._write(table, df)

        # A part that spans several partitions is rewritten in full, so preserve its rows outside ``periods``.
        mixed_df = self._scan(
            table, [part for part in parts if part.layout != table.layout]
        )
        df = df.unionByName(
            mixed_df.filter(f"({table.layout.predicate(periods)}) IS NOT TRUE")
        )
        return set(parts) - set(
            _get_parts_outside_periods(periods, table.layout, parts)
        ), self._write(table, df)

    def _write(self, table: Table, df: DataFrame) -> list[TablePart]:
        folder = f"{table.name}/write-{uuid.uuid4().hex}"
        spec = table.layout
        location = f"{self.root}/{folder}"
        if spec is None:
            df.write.parquet(location)
            self._schemas[location] = df.schema
            return [TablePart(folder)]
        # Rebalance to write one file per small partition and split large partitions across tasks.
        df = df.withColumn(spec.unit, spec.period()).hint("rebalance", spec.unit)
        df.write.partitionBy(spec.unit).parquet(location)
        partition_names = Folder(self.spark, location).names(f"{spec.unit}=*")
        return [
            TablePart(f"{folder}/{name}", split_on=spec.column)
            for name in partition_names
        ]

    def _state(self) -> dict:
        """Return the latest manifest. Versions are consecutive, so exponential search finds it in a few probes."""
        cached_version, manifest_json = self._newest
        version, stride = cached_version, 1
        while self._manifests.holds(_manifest_name(version + stride)):
            version, stride = version + stride, stride * 2
        while stride := stride // 2:
            version += stride * self._manifests.holds(_manifest_name(version + stride))
        if version > cached_version:
            manifest_json = self._manifests.read_text(_manifest_name(version))
            self._newest = version, manifest_json
        return json.loads(manifest_json)

    def _parts(
        self, table: Table, manifest: dict | None = None
    ) -> list[TablePart] | None:
        committed_tables = (manifest or self._state())["tables"]
        if table.name in committed_tables:
            return [TablePart(*part) for part in committed_tables[table.name]]
        if table.name in self.locations:
            return [TablePart(self.locations[table.name], original=True)]
        return None

    def _location(self, part: TablePart) -> str:
        return part.path if part.original else f"{self.root}/{part.path}"


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_parts_outside_periods(
    periods: Periods, spec: PartitionSpec, parts: list[TablePart]
) -> list[TablePart]:
    """Return the parts that can be pruned because they cannot contain rows in ``periods``."""
    partition_values = {str(period or NULL_PARTITION) for period in periods}
    return [
        part
        for part in parts
        if part.layout == spec and part.period not in partition_values
    ]
