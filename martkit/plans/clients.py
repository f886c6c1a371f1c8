"""Client history (SCD Type 2): purge impact, validity period cleanup and point-in-time lookups for deals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from martkit.functions.values import zero_if_null, all_not_null
from martkit.operators import day_sets, intervals
from martkit.tables import CLIENT, VALID_FROM, VALID_TO


def purge_impact(clients: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per client that a purge would delete, with counts of deleted rows and orphaned deals."""
    row_count = col("rows")
    clients_to_purge = (
        clients.filter(all_not_null("client_rk"))
        .groupBy(*CLIENT.key)
        .agg(count("*").alias("rows"))
        .groupBy("client_rk")
        .agg(
            F.sum(row_count).alias("rows_deleted"),
            F.sum(row_count - 1).alias("surplus_rows"),
            count_if(row_count == 1).alias("unrepeated_rows"),
        )
        .filter(col("surplus_rows") > 0)
    )
    deal_counts = deals.groupBy("client_rk").agg(
        count_distinct("deal_rk").alias("deals_orphaned")
    )
    return clients_to_purge.join(deal_counts, "client_rk", "left").withColumn(
        "deals_orphaned", zero_if_null("deals_orphaned")
    )


def make_history_contiguous(clients: DataFrame) -> DataFrame:
    """End each client version the day before the next one starts, removing overlaps and gaps."""
    return intervals.end_before_next_start(
        clients, ["client_rk"], VALID_FROM, VALID_TO, close_gaps=True
    )


def compact_history(clients: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping client versions that have identical attributes.

    ``merged_rows`` counts the source rows in each result. Rows with a null client key or an invalid
    period pass through unchanged.
    """
    group_keys = [
        name for name in clients.columns if name not in (VALID_FROM, VALID_TO)
    ]
    is_mergeable = all_not_null("client_rk") & intervals.is_valid_period(
        VALID_FROM, VALID_TO
    )
    merged = intervals.merge_periods(
        clients.filter(is_mergeable), group_keys, VALID_FROM, VALID_TO
    )
    return (
        clients.filter(~is_mergeable)
        .withColumn("merged_rows", lit(1))
        .unionByName(merged)
    )


def deals_with_segment(deals: DataFrame, clients: DataFrame) -> DataFrame:
    """Enrich each deal row with its client's segment as of the row's valid-from date.

    If several client versions match, prefer the latest start, then the latest end, then the highest segment code.
    """
    facts = deals.select("deal_rk", VALID_FROM, "client_rk", "deal_sum")
    enriched = day_sets.version_as_of(
        facts,
        clients.select("client_rk", VALID_FROM, VALID_TO, "segment_cd"),
        keys=["client_rk"],
        day=VALID_FROM,
        validity=(VALID_FROM, VALID_TO),
        priority=[VALID_FROM, VALID_TO, "segment_cd"],
    )
    return enriched.select(
        *facts.columns,
        col("candidates").alias("client_versions"),
        col("version")[VALID_FROM].alias("client_from_date"),
        "version.segment_cd",
    )
