"""Loan portfolio snapshots, movements and exposure over time.

Each deal is counted once per day, using the valid version that starts latest. Ties go to the largest ``deal_sum``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    greatest,
    last_day,
    least,
    lit,
    unix_date,
    when,
)

from martkit.functions.dates import month_from_number, month_number
from martkit.functions.values import zero_if_null, all_not_null, total
from martkit.operators import day_sets
from martkit.operators.dedup import greatest_per_key
from martkit.operators.intervals import period_contains
from martkit.operators.skew import lookup_join
from martkit.plans.balance_series import CLOSING, DATE, PRECEDENCE, filter_complete_rows
from martkit.plans.holidays import paused_periods
from martkit.tables import OPEN_END_DATE, VALID_FROM, VALID_TO

DEAL_PRECEDENCE = (VALID_FROM, "deal_sum")


def month_end_book(deals: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return month-end deal counts and debt per department and deal type for a range of months."""
    group_cols = ["department_rk", "deal_type_cd"]
    loan_book = _aggregate_book_per_slot(
        _month_end_validity_masks(deals, first_month, last_month), group_cols
    )
    month_end = last_day(month_from_number("slot")).alias("month_end")
    return loan_book.select(month_end, *group_cols, "deals", "deal_total")


def monthly_movement(deals: DataFrame) -> DataFrame:
    """Break down the month-over-month change in debt for every month with a change.

    A deal is new if it was inactive at the previous month end, and closed if it is no longer active. A version
    ending on or after ``OPEN_END_DATE`` never closes. Only months with a version change are evaluated.
    """
    versions = deals.filter(all_not_null("deal_rk", VALID_FROM, VALID_TO))
    is_open = col(VALID_TO) >= OPEN_END_DATE
    first_month = month_number(VALID_FROM)
    closing_month = when(~is_open, month_number(date_add(VALID_TO, 1)))
    (last_change,) = versions.agg(
        zero_if_null(F.max(greatest(first_month, closing_month)))
    ).first()
    validity_masks = day_sets.spread(
        versions, first_month, coalesce(closing_month - 1, lit(last_change))
    )
    active_masks = day_sets.winners(validity_masks, ["deal_rk"], DEAL_PRECEDENCE)
    debt = zero_if_null("deal_sum")
    before = col("before")
    after = col("after")
    start_events = day_sets.expand(day_sets.run_starts(active_masks)).select(
        "deal_rk", "slot", debt.alias("after")
    )
    end_events = day_sets.expand(day_sets.run_ends(active_masks)).select(
        "deal_rk", (col("slot") + 1).alias("slot"), debt.alias("before")
    )
    return (
        start_events.unionByName(end_events, allowMissingColumns=True)
        .filter(col("slot") <= last_change)
        .groupBy("deal_rk", "slot")
        .agg(F.max(before).alias("before"), F.max(after).alias("after"))
        .filter(~before.eqNullSafe(after))
        .groupBy(last_day(month_from_number("slot")).alias("month_end"))
        .agg(
            count_if(before.isNull()).alias("new_deals"),
            count_if(after.isNull()).alias("closed_deals"),
            total(when(before.isNull(), after)).alias("new_total"),
            total(when(after > before, after - before)).alias("raised_total"),
            total(when(after < before, before - after)).alias("repaid_total"),
            total(when(after.isNull(), before)).alias("closed_total"),
            total(zero_if_null(after) - zero_if_null(before)).alias("net_change"),
        )
    )


def _month_end_validity_masks(
    deals: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each deal version with bitmasks of the month ends in the range on which it is valid."""
    first_slot = greatest(month_number(VALID_FROM), month_number(lit(first_month)))
    last_slot = least(
        month_number(date_add(VALID_TO, 1)) - 1, month_number(lit(last_month))
    )
    return day_sets.spread(
        deals.filter(all_not_null("deal_rk", VALID_FROM, VALID_TO)),
        first_slot,
        last_slot,
    )


def daily_holiday_exposure(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the count and debt of deals on repayment holiday per day and department."""
    periods = day_sets.spread(
        paused_periods(holidays), unix_date("start_date"), unix_date("end_date")
    )
    holiday_masks = day_sets.union(periods, ["deal_rk"])
    versions = deals.select(
        "deal_rk", VALID_FROM, VALID_TO, "deal_sum", "department_rk"
    )
    validity_masks = day_sets.intersect(
        versions, holiday_masks, ["deal_rk"], VALID_FROM, VALID_TO
    )
    loan_book = _aggregate_book_per_slot(validity_masks, ["department_rk"])
    calendar_date = date_from_unix_date("slot").alias("calendar_date")
    return loan_book.select(calendar_date, "department_rk", "deals", "deal_total")


def _aggregate_book_per_slot(
    validity_masks: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Aggregate deals per slot, counting each once. Identical bitmasks are pre-aggregated before expansion."""
    totals_by_mask = (
        day_sets.winners(validity_masks, ["deal_rk"], [*DEAL_PRECEDENCE, *group_cols])
        .groupBy(*group_cols, "block", "bits")
        .agg(count("*").alias("deals"), F.sum("deal_sum").alias("deal_sum"))
    )
    return (
        day_sets.expand(totals_by_mask)
        .groupBy("slot", *group_cols)
        .agg(F.sum("deals").alias("deals"), total("deal_sum").alias("deal_total"))
    )


def borrower_exposure(
    clients: DataFrame,
    deals: DataFrame,
    holidays: DataFrame,
    balances: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each borrower's segment, debt, debt on holiday and overdrawn account count on ``as_of``."""
    day = lit(as_of)
    is_valid = period_contains(day, VALID_FROM, VALID_TO)
    precedence = [*DEAL_PRECEDENCE, "client_rk", "account_rk"]
    valid_versions = deals.filter(is_valid & all_not_null("deal_rk")).select(
        "deal_rk", *precedence
    )
    holiday_deals = (
        paused_periods(holidays)
        .filter(period_contains(day, "start_date", "end_date"))
        .select("deal_rk", lit(True).alias("paused"))
        .distinct()
    )
    debts = (
        greatest_per_key(valid_versions, ["deal_rk"], precedence)
        .filter(all_not_null("client_rk"))
        .join(holiday_deals, "deal_rk", "left")
        .groupBy("client_rk", "account_rk")
        .agg(
            count("*").alias("deals"),
            F.sum("deal_sum").alias("owed"),
            F.sum(when(col("paused"), col("deal_sum"))).alias("suspended"),
        )
    )
    balances_to_date = filter_complete_rows(balances).filter(col(DATE) <= day)
    overdrawn = (
        greatest_per_key(balances_to_date, ["account_rk"], [DATE, *PRECEDENCE])
        .filter(col(CLOSING) < 0)
        .select("account_rk", lit(True).alias("overdrawn"))
    )
    exposure = (
        lookup_join(debts, overdrawn, ["account_rk"], skewed_like=valid_versions)
        .groupBy("client_rk")
        .agg(
            F.sum("deals").alias("deals"),
            total("owed").alias("deal_total"),
            total("suspended").alias("holiday_total"),
            count("overdrawn").alias("overdrawn_accounts"),
        )
    )
    segments = (
        clients.filter(is_valid)
        .groupBy("client_rk")
        .agg(F.max("segment_cd").alias("segment_cd"))
    )
    return exposure.join(segments, "client_rk", "left").select(
        *segments.columns, *exposure.columns[1:]
    )
