"""Streaming jobs for account balances.

Arbitrarily late rows must be processed, so a watermark could never evict state. These jobs keep state in
date-partitioned tables instead; each micro-batch reads only the affected partitions and appends its changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    isnull,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.values import zero_if_null, all_not_null, total
from martkit.jobs.balances import mart_rows
from martkit.operators import reconcile
from martkit.operators.dedup import greatest_per_key
from martkit.operators.skew import select_join_keys, lookup_join
from martkit.plans.accounts import current_accounts
from martkit.plans.balance_series import (
    CLOSING,
    DATE,
    KEY,
    OPENING,
    filter_complete_rows,
    latest_daily_balances,
    expand_to_adjacent_days,
    previous_day_value,
)
from martkit.runtime.scratch import stage
from martkit.sources.table import Table, columns
from martkit.sources.warehouse import Step, Warehouse
from martkit.streaming import runner
from martkit.streaming.changes import MergeOnReadTable
from martkit.tables import (
    ACCOUNT,
    BALANCE,
    BALANCE_MART,
    COUNT,
    DAY,
    FLAG,
    TIMESTAMP,
    MONEY,
    TEXT,
    TOTAL,
)

SEEN_BALANCES = Table(
    "balance_seen", columns(**BALANCE.types(), load_date=DAY), starts_empty=True
).stored_by("month", "load_date")

_REPAIRED_SCHEMA = columns(**BALANCE.types(), reported_in_sum=MONEY, repaired=FLAG)
REPAIRED_BALANCES = MergeOnReadTable(
    Table("balance_repaired", _REPAIRED_SCHEMA, starts_empty=True).stored_by(
        "day", DATE
    ),
    KEY,
)

_BALANCE_WITH_CURRENCY_SCHEMA = columns(**BALANCE.types(), currency_cd=TEXT)
ON_TIME_BALANCES = Table(
    "balance_timely", _BALANCE_WITH_CURRENCY_SCHEMA, starts_empty=True
).stored_by("day", DATE)
LATE_BALANCES = Table("balance_late", _BALANCE_WITH_CURRENCY_SCHEMA, starts_empty=True)
DAILY_POSITIONS = Table(
    "daily_position",
    columns(
        effective_date=DAY,
        currency_cd=TEXT,
        accounts=COUNT,
        closing_total=TOTAL,
        late_rows=COUNT,
    ),
    key=(DATE, "currency_cd"),
    starts_empty=True,
)


def feed_balance_mart(warehouse: Warehouse, feed: runner.Feed) -> StreamingQuery:
    """Append incoming balances to the mart, dropping exact duplicates of previously ingested rows."""

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(all_not_null("account_rk", OPENING, CLOSING))
        valid_df = valid_df.withColumn("load_date", to_date("loaded_at"))
        # Exact duplicates share the same ``loaded_at``, so only rows in the batch's time range can match.
        months, min_ts, max_ts = valid_df.agg(
            collect_set(SEEN_BALANCES.layout.period()),
            F.min("loaded_at").cast("string"),
            F.max("loaded_at").cast("string"),
        ).first()
        in_time_range = col("loaded_at").between(
            lit(min_ts).cast(TIMESTAMP), lit(max_ts).cast(TIMESTAMP)
        )
        seen_df = warehouse.read(SEEN_BALANCES, months).filter(in_time_range)
        comparison_df = reconcile.compare_by_key(valid_df, seen_df, valid_df.columns)
        new_df = stage(
            comparison_df.filter(col("status") == "missing").select(*valid_df.columns)
        )
        step.append(SEEN_BALANCES, new_df)
        step.append(BALANCE_MART, mart_rows(warehouse, new_df))

    return runner.start(
        "balance_mart",
        feed.read(warehouse.spark, BALANCE),
        warehouse,
        feed,
        process_batch,
    )


def repair_arriving_balances(warehouse: Warehouse, feed: runner.Feed) -> StreamingQuery:
    """Upsert account-days into ``REPAIRED_BALANCES``, setting each opening balance to the previous day's closing.

    The reported opening balance is also stored, so that a late or restated day can change or revert a repair.
    A batch writes at most two rows per incoming account-day: that day and the next.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        valid_df = filter_complete_rows(batch_df)
        lookup_keys_df = stage(expand_to_adjacent_days(valid_df))
        days = REPAIRED_BALANCES.folded.layout.periods_of(lookup_keys_df)
        existing_df = REPAIRED_BALANCES.read(
            warehouse,
            days,
            lambda df: lookup_join(df, lookup_keys_df, KEY, "left_semi"),
        )
        candidates_df = existing_df.unionByName(
            valid_df.withColumn("reported_in_sum", col(OPENING)),
            allowMissingColumns=True,
        )
        # ``repaired`` is null for incoming rows. A row whose previous day wasn't read keeps its opening balance.
        changed_df = (
            greatest_per_key(
                candidates_df,
                KEY,
                ["loaded_at", CLOSING, "reported_in_sum", "repaired"],
            )
            .withColumn("due", coalesce(previous_day_value(CLOSING), OPENING))
            .filter(isnull("repaired") | (col("due") != col(OPENING)))
            .withColumns(
                {OPENING: col("due"), "repaired": col("due") != col("reported_in_sum")}
            )
        )
        REPAIRED_BALANCES.upsert(warehouse, step, changed_df)

    stream_df = feed.read(warehouse.spark, BALANCE)
    return runner.start(
        "balance_repair", stream_df, warehouse, feed, process_batch, REPAIRED_BALANCES
    )


def close_daily_positions(
    warehouse: Warehouse, feed: runner.Feed, grace_days: int = 3
) -> StreamingQuery:
    """Maintain the daily closing total per currency in ``DAILY_POSITIONS``.

    A day is finalized ``grace_days`` after it ends. Rows loaded later don't change its total: they are
    counted and stored in ``LATE_BALANCES``. Lateness is based on ``loaded_at``, not processing time, so
    batch boundaries and restarts don't affect it.
    """
    group_cols = DAILY_POSITIONS.key

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        accounts_df = lookup_join(
            warehouse.read(ACCOUNT),
            select_join_keys(batch_df, ["account_rk"]),
            ["account_rk"],
            "left_semi",
        )
        currencies_df = current_accounts(accounts_df).select(
            "account_rk", "currency_cd"
        )
        enriched_df = stage(
            lookup_join(
                filter_complete_rows(batch_df), currencies_df, ["account_rk"], "inner"
            )
        )
        is_late = datediff(to_date("loaded_at"), DATE) > grace_days
        late_df = enriched_df.filter(is_late)
        on_time_df = enriched_df.filter(~is_late)

        affected_days = ON_TIME_BALANCES.layout.periods_of(on_time_df)
        latest_df = latest_daily_balances(
            warehouse.read(ON_TIME_BALANCES, affected_days).unionByName(on_time_df)
        )
        existing_df = warehouse.read(DAILY_POSITIONS)
        partial_dfs = [
            existing_df.filter(
                f"NOT ({ON_TIME_BALANCES.layout.predicate(affected_days)})"
            ).drop("late_rows"),
            latest_df.select(
                *group_cols,
                lit(1).alias("accounts"),
                col(CLOSING).alias("closing_total"),
            ),
            late_df.select(*group_cols, lit(1).alias("late_rows")),
        ]
        combined_df = existing_df.select(*group_cols, "late_rows")
        for df in partial_dfs:
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        positions_df = combined_df.groupBy(*group_cols).agg(
            zero_if_null(F.sum("accounts")).alias("accounts"),
            total("closing_total").alias("closing_total"),
            zero_if_null(F.sum("late_rows")).alias("late_rows"),
        )
        step.replace(DAILY_POSITIONS, positions_df)
        step.append(ON_TIME_BALANCES, on_time_df)
        step.append(LATE_BALANCES, late_df)

    return runner.start(
        "daily_position",
        feed.read(warehouse.spark, BALANCE),
        warehouse,
        feed,
        process_batch,
    )
