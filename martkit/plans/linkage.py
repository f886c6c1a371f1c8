"""Client record linkage: related borrower groups and identity resolution."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, translate, trim, when

from martkit.functions.values import all_not_null
from martkit.operators.components import resolve_linked_groups, shared_value_links
from martkit.tables import VALID_FROM


def borrower_groups(deals: DataFrame) -> DataFrame:
    """Group borrowers by shared agreements or accounts, labeling each with its group's minimum id and size."""
    borrowers = deals.select("client_rk").filter(all_not_null("client_rk")).distinct()
    links = shared_value_links(deals, "client_rk", ["agreement_rk", "account_rk"])
    groups = resolve_linked_groups(borrowers, "client_rk", links, order=[])
    return groups.withColumnsRenamed({"head": "group_rk", "size": "group_size"})


def identity_clusters(clients: DataFrame) -> DataFrame:
    """Cluster clients by shared document number or email, labeling each with its cluster's master id.

    The master is the earliest registered client; clients without a start date sort last.
    """
    identifiers = {
        name: _normalize_identifier(name) for name in ("document_num", "email")
    }
    links = shared_value_links(
        clients.withColumns(identifiers), "client_rk", list(identifiers)
    )
    registration_dates = (
        clients.filter(all_not_null("client_rk"))
        .groupBy("client_rk")
        .agg(F.min(VALID_FROM).alias("since"))
        .withColumn("undated", isnull("since"))
    )
    clusters = resolve_linked_groups(
        registration_dates, "client_rk", links, order=["undated", "since"]
    )
    return clusters.withColumnsRenamed({"head": "master_rk", "size": "cluster_size"})


def _normalize_identifier(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    trimmed = trim(column)
    return when(
        trimmed != "",
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase),
    )
