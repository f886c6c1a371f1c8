"""Staging of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martkit.runtime.sizing import is_broadcastable
from martkit.runtime.storage import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a one-machine session may omit it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='martkit-')}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the current ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running streams don't leak storage."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    location = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and collect aggregate ``metrics`` during the write, avoiding an extra Spark job."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return staged_df, observation.get


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` unless it is small enough to broadcast, in which case it is cheap to recompute."""
    return rows if is_broadcastable(rows) else stage(rows)
