"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from martkit.runtime.scratch import scratch_folder
from martkit.runtime.session import map_concurrently
from martkit.sources.table import Table
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import Feed

NUM_BATCHES = 3


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into batches covering equal intervals of ``timestamp_col``, earliest first."""
    min_ts = F.min(timestamp_col)
    max_ts = F.max(timestamp_col)
    cutoff_exprs = [
        (min_ts + (max_ts - min_ts) * (i / num_batches)).cast("string")
        for i in range(1, num_batches)
    ]
    batches = []
    for cutoff in df.agg(*cutoff_exprs).first():
        is_before_cutoff = col(timestamp_col) < lit(cutoff).cast(
            df.schema[timestamp_col].dataType
        )
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]


def split_by_hash(df: DataFrame, num_batches: int = NUM_BATCHES) -> list[DataFrame]:
    """Split rows by a hash of all columns, so that rows with the same key are spread across batches."""
    batch_index = pmod(xxhash64(*df.columns), lit(num_batches))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    job: Callable[[Warehouse, Feed], StreamingQuery],
    warehouse: Warehouse,
    batches_by_table: dict[Table, list[DataFrame]],
) -> None:
    """Write one input batch per table at a time, restarting ``job`` from its checkpoint for each round."""
    scratch_dir = scratch_folder(warehouse.spark)
    config = Feed(inbox=f"{scratch_dir}/inbox", checkpoint=f"{scratch_dir}/checkpoint")

    def write_batch(table_batch: tuple[Table, DataFrame]) -> None:
        table, batch_df = table_batch
        batch_df.write.mode("append").parquet(config.folder(table))

    for batches in zip(*batches_by_table.values(), strict=True):
        map_concurrently(warehouse.spark, write_batch, zip(batches_by_table, batches))
        job(warehouse, config).awaitTermination()
