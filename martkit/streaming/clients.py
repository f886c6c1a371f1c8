"""Streaming deduplication of client versions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martkit.operators import dedup
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage
from martkit.sources.table import Table, columns
from martkit.sources.warehouse import Step, Warehouse
from martkit.streaming import runner
from martkit.streaming.changes import MergeOnReadTable
from martkit.tables import CLIENT, COUNT, VALID_FROM, VALID_TO

_LATEST_CLIENTS_BASE = Table(
    "dm_client_latest",
    columns(**CLIENT.types(), rows_seen=COUNT),
    CLIENT.key,
    starts_empty=True,
)
LATEST_CLIENTS = MergeOnReadTable(
    _LATEST_CLIENTS_BASE.stored_by("month", VALID_FROM), CLIENT.key
)


def keep_latest_versions(warehouse: Warehouse, feed: runner.Feed) -> StreamingQuery:
    """Upsert the latest row per client and start date into ``LATEST_CLIENTS``, with a count of rows seen.

    The table is the stream's only state, and each micro-batch writes one row per affected key.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return dedup.keep_latest(df, CLIENT.key, VALID_TO, count_as="rows_seen")

    def upsert_batch(step: Step, batch_df: DataFrame) -> None:
        incoming_df = stage(deduplicate(batch_df))

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                incoming_df.select(*CLIENT.key),
                CLIENT.key,
                "left_semi",
                nulls_equal=True,
            )

        existing_df = LATEST_CLIENTS.read(
            warehouse,
            LATEST_CLIENTS.folded.layout.periods_of(incoming_df),
            filter_to_batch_keys,
        )
        LATEST_CLIENTS.upsert(
            warehouse, step, deduplicate(existing_df.unionByName(incoming_df))
        )

    return runner.start(
        "client_versions",
        feed.read(warehouse.spark, CLIENT),
        warehouse,
        feed,
        upsert_batch,
        LATEST_CLIENTS,
    )
