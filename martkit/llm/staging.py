"""Limit the peak disk usage of a multi-step operator to that of its largest step."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from martkit.runtime.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialise its result in the shared scratch folder and delete its intermediate files.

    Each step ends in a staged table that lost work can be recomputed from, so its shuffle files are
    deleted immediately.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        output_path = f"{scratch_folder(spark)}/rows"
        previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                result = operator(*args, **kwargs)
                result.write.parquet(output_path)
        finally:
            if previous_conf is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper
