"""Detect and repair continuity breaks and gaps in each account's daily balance time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from martkit.functions.dates import count_days_inclusive
from martkit.functions.values import zero_if_null, all_not_null, has_multiple_values
from martkit.operators import continuity
from martkit.operators.dedup import greatest_per_key
from martkit.operators.intervals import consecutive_days_id
from martkit.operators.merge import update_matching
from martkit.operators.skew import KeyProfile, lookup_join
from martkit.tables import BALANCE, TOTAL

KEY = BALANCE.key
DATE = "effective_date"
OPENING = "account_in_sum"
CLOSING = "account_out_sum"
SERIES = continuity.Series(
    keys=("account_rk",), day=DATE, opening=OPENING, closing=CLOSING
)

# Deduplication order: for each account-day, keep the row that sorts highest on these columns.
PRECEDENCE = ("loaded_at", CLOSING, OPENING)


def filter_complete_rows(balances: DataFrame) -> DataFrame:
    """Keep rows whose account, date and both amounts are non-null."""
    return balances.filter(all_not_null(*KEY, OPENING, CLOSING))


def latest_daily_balances(balances: DataFrame) -> DataFrame:
    """Return the latest complete row for each account-day.

    Deduplication leaves each account one row per day however often it reports, which protects windows
    and joins on the account key from skew.
    """
    return greatest_per_key(filter_complete_rows(balances), KEY, PRECEDENCE)


def movement() -> Column:
    return col(CLOSING) - col(OPENING)


def account_day_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by date."""
    return Window.partitionBy("account_rk").orderBy(DATE)


def previous_day_value(col_name: str) -> Column:
    """Return a column's value on the previous calendar day, or null if that day has no row."""
    is_consecutive = datediff(DATE, F.lag(DATE).over(account_day_window())) == 1
    return when(is_consecutive, F.lag(col_name).over(account_day_window()))


def expand_to_adjacent_days(balances: DataFrame) -> DataFrame:
    """Return the account-days whose continuity these rows affect: their own dates and the adjacent ones."""
    affected_dates = explode(
        array(*[date_add(DATE, offset) for offset in (-1, 0, 1)])
    ).alias(DATE)
    account_days = balances.filter(all_not_null(*KEY)).select(
        "account_rk", affected_dates
    )
    return account_days.filter(
        year(DATE).between(date.min.year, date.max.year)
    ).distinct()


def continuity_breaks(balances: DataFrame) -> DataFrame:
    """Find account-days whose opening balance differs from the previous day's closing, and by how much."""
    return continuity.breaks(balances, SERIES).select(
        *KEY, "broken_pairs", "largest_difference"
    )


def account_profile(balances: DataFrame) -> KeyProfile:
    """Profile the size and hot accounts of ``balances`` for reuse by every step that shuffles it."""
    return KeyProfile(balances, SERIES.keys)


def repaired(balances: DataFrame, profile: KeyProfile | None = None) -> DataFrame:
    """Return all rows with opening and then closing balance corrections applied in a single join."""
    profile = profile or account_profile(balances)
    return update_matching(
        balances, opening_and_closing_corrections(balances, profile), KEY, profile
    )


def repair_audit_log(balances: DataFrame) -> DataFrame:
    """Return one row for each amount that ``repaired`` overwrites, with its old and new values."""
    profile = account_profile(balances)
    corrections = opening_and_closing_corrections(balances, profile).select(
        *KEY, struct(OPENING, CLOSING).alias("new")
    )
    entries = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in (OPENING, CLOSING)
    ]
    return (
        lookup_join(balances, corrections, KEY, "inner", skewed_like=profile)
        .select(*KEY, "loaded_at", inline(array(*entries)))
        .filter(all_not_null("new_value") & ~equal_null("old_value", "new_value"))
    )


def opening_and_closing_corrections(
    balances: DataFrame, profile: KeyProfile | None = None
) -> DataFrame:
    """Compute corrected opening and closing balances per account-day. Null means the amount is unchanged."""
    return continuity.combined_corrections(
        continuity.breaks(balances, SERIES, profile), SERIES, profile
    )


def calendar_gaps(balances: DataFrame) -> DataFrame:
    """Find ranges of missing days within each series, with the balance change across each gap."""
    candidate_gaps = latest_daily_balances(balances).select(
        "account_rk",
        date_add(F.lag(DATE).over(account_day_window()), 1).alias("gap_start"),
        date_sub(DATE, 1).alias("gap_end"),
        (col(OPENING) - F.lag(CLOSING).over(account_day_window())).alias(
            "unexplained_change"
        ),
    )
    return candidate_gaps.filter(col("gap_start") <= col("gap_end")).select(
        "account_rk",
        "gap_start",
        "gap_end",
        count_days_inclusive("gap_start", "gap_end").alias("missing_days"),
        "unexplained_change",
    )


def closing_validity_periods(balances: DataFrame) -> DataFrame:
    """Return the latest daily balances with ``held_until``, the last date each closing balance is valid."""
    day_before_next = date_sub(lead(DATE).over(account_day_window()), 1)
    return latest_daily_balances(balances).withColumn(
        "held_until", coalesce(day_before_next, DATE)
    )


def forward_fill_gaps(balances: DataFrame) -> DataFrame:
    """Forward-fill missing days with the last closing balance, flagging the added rows as ``carried``."""
    is_filled = col("days_later") > 0
    day_offset = explode(sequence(lit(0), datediff("held_until", DATE)))
    return (
        closing_validity_periods(balances)
        .withColumn("days_later", day_offset)
        .select(
            "account_rk",
            date_add(DATE, "days_later").alias(DATE),
            when(is_filled, col(CLOSING)).otherwise(col(OPENING)).alias(OPENING),
            CLOSING,
            is_filled.alias("carried"),
        )
    )


def roll_balances_forward(balances: DataFrame) -> DataFrame:
    """Remove continuity breaks by offsetting subsequent daily balances in each run of consecutive days.

    Daily movements are preserved, so ``adjustment`` is the cumulative sum of the breaks within the run.
    """
    daily_balances = latest_daily_balances(balances).withColumns(
        {
            "run": consecutive_days_id(["account_rk"], DATE),
            "jump": previous_day_value(CLOSING) - col(OPENING),
        }
    )
    cumulative_window = Window.partitionBy("account_rk", "run").orderBy(DATE)
    adjustment = col("adjustment")
    return daily_balances.withColumn(
        "adjustment", zero_if_null(F.sum("jump").over(cumulative_window))
    ).select(
        *KEY,
        *[
            (col(name) + adjustment).cast(TOTAL).alias(name)
            for name in (OPENING, CLOSING)
        ],
        adjustment.cast(TOTAL),
    )


def arrival_lag(
    balances: DataFrame, lag_thresholds: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Count the account-days per date whose final row arrived within each of ``lag_thresholds`` days.

    This shows how long to wait for late data. An account-day is ``restated`` if its closing balances differ.
    """
    lag = col("lag")
    return (
        filter_complete_rows(balances)
        .groupBy(*KEY)
        .agg(
            datediff(to_date(F.max("loaded_at")), DATE).alias("lag"),
            has_multiple_values(CLOSING).alias("restated"),
        )
        .groupBy(DATE)
        .agg(
            count("*").alias("account_days"),
            *[
                count_if(lag <= days).alias(f"final_within_{days}d")
                for days in lag_thresholds
            ],
            F.max(lag).cast("long").alias("longest_lag"),
            count_if("restated").alias("restated"),
        )
    )
