"""Broadcast and partitioning heuristics based on Spark's size estimates. None of them scans any data."""

import re

from pyspark.sql import DataFrame

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark would broadcast it."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(df) <= max(int(number), 0) * 1024 ** _BYTE_UNITS.index(
        unit
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count for work that costs far more per byte than AQE partition coalescing assumes."""
    return min(
        estimate_size_bytes(df) // bytes_per_task + 1, get_shuffle_partitions(df)
    )
