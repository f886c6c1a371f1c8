"""Registry of all queries in this package, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.queries import (
    accounts,
    balance_mart,
    balances,
    clients,
    files,
    loan_mart,
    loans,
    models,
    streams,
    warehouse,
)

AREAS = (
    clients,
    files,
    loan_mart,
    balances,
    balance_mart,
    accounts,
    loans,
    warehouse,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in AREAS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
