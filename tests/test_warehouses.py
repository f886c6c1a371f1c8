"""Contract tests for both warehouse backends. The database is Spark's embedded Derby, which needs no server."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from martkit.runtime.storage import Folder
from martkit.sources.parquet import ParquetWarehouse
from martkit.sources.table import Table, columns
from martkit.sources.warehouse import MissingInput, StepFailed
from martkit.tables import DAY, ID, TEXT
from tests.support import collect_multiset, day, make_df, make_warehouse

NOTES = Table("notes", columns(id=ID, written=DAY, text=TEXT), key=("id",))
MONTHLY_NOTES = NOTES.stored_by("month", "written")
LOG = Table("log", NOTES.schema, starts_empty=True)
ROWS = [
    (1, day(1, 1), "один"),
    (1, day(1, 31), None),
    (2, day(2, 1), "b"),
    (None, None, "c"),
]


def test_read_raises_on_missing_column(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, {NOTES: ROWS})
    with pytest.raises(MissingInput, match="no column author"):
        warehouse.read(Table("notes", columns(id=ID, author=TEXT)))


def test_writes_preserve_reader_snapshots_and_source_files(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, {NOTES: ROWS})
    original_bytes = Path(warehouse.locations["notes"]).read_bytes()
    with warehouse.step("double") as step:
        step.append(NOTES, warehouse.read(NOTES))
    snapshot_df = warehouse.read(NOTES)
    with warehouse.step("empty") as step:
        step.replace(NOTES, NOTES.empty(spark))
    assert collect_multiset(snapshot_df) == Counter(ROWS * 2)
    assert ParquetWarehouse(spark, warehouse.root).read(NOTES).isEmpty()
    assert Path(warehouse.locations["notes"]).read_bytes() == original_bytes


def test_replace_fails_on_write_conflict(spark, tmp_path):
    concurrent_writer = make_warehouse(spark, tmp_path, {NOTES: ROWS})

    class WriteConflictWarehouse(ParquetWarehouse):
        def _write(self, table, df):
            with concurrent_writer.step("be quicker") as step:
                step.replace(NOTES, make_df(spark, NOTES, ROWS[:1]))
            return super()._write(table, df)

    with pytest.raises(StepFailed, match="another writer"):
        with WriteConflictWarehouse(
            spark, concurrent_writer.root, concurrent_writer.locations
        ).step("be slower") as step:
            step.replace(NOTES, make_df(spark, NOTES, ROWS[1:]))
    assert collect_multiset(concurrent_writer.read(NOTES)) == Counter(ROWS[:1])


def test_concurrent_append_is_not_lost(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, {NOTES: ROWS[:1]})
    with pytest.raises(StepFailed, match="another writer"), warehouse.step(
        "rewrite"
    ) as step:
        stale_df = warehouse.read(NOTES)
        with warehouse.step("append meanwhile") as concurrent_step:
            concurrent_step.append(NOTES, make_df(spark, NOTES, ROWS[1:]))
        step.replace(NOTES, stale_df)
    assert collect_multiset(warehouse.read(NOTES)) == Counter(ROWS)


def test_latest_manifest_lookup_has_logarithmic_probe_count(
    spark, tmp_path, monkeypatch
):
    writer = ParquetWarehouse(spark, tmp_path)
    probes = []
    original_holds = Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda folder, name: probes.append(name) or original_holds(folder, name),
    )
    monkeypatch.delattr(Folder, "names")
    for version in range(1, 70):
        with writer.step("count") as step:
            step.remember("count", version)
        probes.clear()
        assert ParquetWarehouse(spark, tmp_path).progress("count") == version
        assert len(probes) <= 2 * version.bit_length() + 1


def test_only_replaced_folders_are_unused(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, {})
    with warehouse.step("fill") as step:
        step.append(NOTES, make_df(spark, NOTES, ROWS))
    replaced_folders = warehouse.folders(NOTES)
    warehouse.lay_out(MONTHLY_NOTES)
    assert warehouse.unused_folders() == replaced_folders
