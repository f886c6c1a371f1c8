"""Stream Parquet files into a warehouse, committing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martkit.runtime.scratch import scratch_scope
from martkit.sources.table import Table
from martkit.sources.warehouse import Step, Warehouse
from martkit.streaming.changes import MergeOnReadTable


@dataclass(frozen=True)
class Feed:
    """Source, checkpoint and trigger settings for a stream.

    Each table's files arrive in the subdirectory of ``inbox`` named after the table. Without a trigger
    ``interval``, such as '10 minutes', the stream processes the available files and stops. ``max_files``
    limits the files per micro-batch. A stream with a change log compacts it every ``fold_every`` batches.
    """

    inbox: str
    checkpoint: str
    interval: str | None = None
    max_files: int | None = None
    fold_every: int = 100

    def folder(self, table: Table) -> str:
        return f"{self.inbox}/{table.name}"

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.folder(table))


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    config: Feed,
    process_batch: Callable[[Step, DataFrame], None],
    table_to_compact: MergeOnReadTable | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream_df`` as a single warehouse step.

    Spark retries any batch whose completion it didn't checkpoint. The batch ID is committed with the
    batch's changes, so retries are idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_marker = {"stream": query_id, "batch": batch_id}
        with scratch_scope():
            if warehouse.progress(name) != commit_marker:
                with warehouse.step(f"{name}, batch {batch_id}") as step:
                    process_batch(step, batch_df)
                    step.remember(name, commit_marker)
            if table_to_compact and (batch_id + 1) % config.fold_every == 0:
                table_to_compact.fold(warehouse)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{config.checkpoint}/{name}")
