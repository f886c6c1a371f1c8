from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from martkit.runtime.scratch import (
    scratch_folder,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_with_metrics,
)
from martkit.runtime.session import map_concurrently
from martkit.runtime.sizing import is_broadcastable
from martkit.runtime.storage import Folder
from tests.support import settings


def test_stage_writes_to_shared_folder(spark):
    staged_df = stage(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


@pytest.mark.parametrize("rows", [0, 5])
def test_metrics_are_collected_during_staging(spark, rows):
    staged_df, metrics = stage_with_metrics(
        spark.range(9).filter(f"id < {rows}").distinct(), rows=count("*")
    )
    assert metrics == {"rows": rows} and staged_df.count() == rows


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *map_concurrently(spark, scratch_folder, [spark]),
        ]
    assert Folder(spark, unscoped_folder).exists()
    assert not any(Folder(spark, folder).exists() for folder in scoped_folders)


def test_local_mode_gets_shared_folder_without_modifying_context():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert get_shared_folder(session) == get_shared_folder(session) and not session.conf


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("limit", "small"),
    [("8000", True), ("7999b", False), ("8k", True), ("1MB", True), ("-1", False)],
)
def test_is_broadcastable_respects_broadcast_threshold(spark, limit, small):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert is_broadcastable(spark.range(1000)) == small


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: row_counts.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(row_counts) == [2, 3]
