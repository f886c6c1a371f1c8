"""Client version queries: deduplication, cleanup, history and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martkit.jobs.clients import (
    clean_clients,
    repair_client_validity,
    restore_purged_clients,
    set_aside,
)
from martkit.operators import dedup
from martkit.operators.skew import lookup_join
from martkit.plans import clients, linkage
from martkit.queries.exports import read, read_all, create_scratch_warehouse
from martkit.tables import CLIENT, DEAL, VALID_TO


def client_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client table after purging all rows of clients that have a duplicate version key."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    clean_clients(warehouse, "purge")
    return warehouse.read(CLIENT)


def client_purge_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client table after a purge, with non-duplicate versions restored and flagged ``restored``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    clean_clients(warehouse, "purge", keep_previous=True)
    restore_purged_clients(warehouse)
    purged_clients = (
        warehouse.read(set_aside())
        .select("client_rk", lit(True).alias("restored"))
        .distinct()
    )
    return lookup_join(warehouse.read(CLIENT), purged_clients, ["client_rk"]).fillna(
        {"restored": False}
    )


def client_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the client table by key, keeping the row with the latest end date so no client is lost."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    clean_clients(warehouse, "keep_latest")
    return warehouse.read(CLIENT)


def client_validity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client table with each version end-dated the day before the client's next version starts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    repair_client_validity(warehouse)
    return warehouse.read(CLIENT)


def client_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (client, start date) keys with their row counts."""
    return dedup.find_duplicate_keys(read(spark, data_dir, CLIENT), CLIENT.key)


def client_version_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client rows within each key by descending end date; ranks above 1 are duplicates."""
    return dedup.rank_versions(read(spark, data_dir, CLIENT), CLIENT.key, VALID_TO)


def client_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate key as exact copies, resolvable by latest end date, or ambiguous."""
    return dedup.duplicate_conflicts(
        read(spark, data_dir, CLIENT), CLIENT.key, VALID_TO
    )


def client_purge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the purge and return the clients it would delete, with their row and deal counts."""
    return clients.purge_impact(*read_all(spark, data_dir, CLIENT, DEAL))


def client_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact client history by merging adjacent or overlapping versions with identical attributes."""
    return clients.compact_history(read(spark, data_dir, CLIENT))


def deal_client_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deal row to its client's segment as of the row's effective start date."""
    return clients.deals_with_segment(*read_all(spark, data_dir, DEAL, CLIENT))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client a master ID shared by all clients linked to it by document or email."""
    return linkage.identity_clusters(read(spark, data_dir, CLIENT))


def connected_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each borrower to a related-party group based on shared agreements or accounts."""
    return linkage.borrower_groups(read(spark, data_dir, DEAL))
