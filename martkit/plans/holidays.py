"""Repayment holiday analytics: validation, duration, uptake and effect on account balances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from martkit.functions.dates import (
    count_days_inclusive,
    month_from_number,
    month_number,
)
from martkit.functions.values import mean, names_where, zero_if_null, all_not_null
from martkit.operators import day_sets, intervals
from martkit.operators.dedup import greatest_per_key
from martkit.operators.skew import lookup_join
from martkit.plans.balance_series import (
    CLOSING,
    DATE,
    filter_complete_rows,
    latest_daily_balances,
)
from martkit.runtime.scratch import stage
from martkit.tables import VALID_FROM, VALID_TO

START = "loan_holiday_start_date"
PLANNED_FINISH = "loan_holiday_finish_date"
ACTUAL_FINISH = "loan_holiday_fact_finish_date"


def paused_periods(holidays: DataFrame) -> DataFrame:
    """Return valid holiday periods, ending on the actual finish date or, if null, the planned one."""
    periods = holidays.select(
        "deal_rk",
        col(START).alias("start_date"),
        coalesce(ACTUAL_FINISH, PLANNED_FINISH).alias("end_date"),
    )
    return periods.filter(
        all_not_null("deal_rk") & intervals.is_valid_period("start_date", "end_date")
    )


def deal_start_dates(deals: DataFrame) -> DataFrame:
    """Return one row per deal, with its earliest start date as ``began``."""
    keyed_deals = deals.filter(all_not_null("deal_rk"))
    return keyed_deals.groupBy("deal_rk").agg(F.min("deal_start_date").alias("began"))


def first_holidays(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each deal with a known start date and its ``first_holiday`` on or after that date, if any."""
    holiday_starts = holidays.select("deal_rk", START).distinct()
    return (
        deal_start_dates(deals)
        .filter(all_not_null("began"))
        .join(holiday_starts, "deal_rk", "left")
        .groupBy("deal_rk", "began")
        .agg(F.min(when(col(START) >= col("began"), col(START))).alias("first_holiday"))
    )


def with_violations(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Add an array of failed validation rules to each holiday row. Comparisons with a null date pass."""
    start = col(START)
    latest_finish = greatest(PLANNED_FINISH, ACTUAL_FINISH)
    rules = {
        "unknown_deal": isnull("known"),
        "missing_date": ~all_not_null(START, PLANNED_FINISH),
        "finish_before_start": least(PLANNED_FINISH, ACTUAL_FINISH) < start,
        "past_last_possible": latest_finish > col("loan_holiday_last_possible_date"),
        "before_deal": start < col("began"),
        "flag_mismatch": col("loan_holiday_finish_flg") != all_not_null(ACTUAL_FINISH),
    }
    deal_lookup = deal_start_dates(deals).withColumn("known", lit(True))
    joined = lookup_join(holidays, deal_lookup, ["deal_rk"])
    return joined.select(*holidays.columns, names_where(rules).alias("violations"))


def merge_holiday_episodes(holidays: DataFrame) -> DataFrame:
    """Merge each deal's holidays into contiguous episodes, with distinct period counts and gap lengths."""
    periods = paused_periods(holidays).distinct()
    previous_end = lag("end_date").over(
        Window.partitionBy("deal_rk").orderBy("start_date")
    )
    return intervals.merge_periods(
        periods, ["deal_rk"], "start_date", "end_date"
    ).select(
        *periods.columns,
        count_days_inclusive("start_date", "end_date").alias("paused_days"),
        col("merged_rows").alias("holidays"),
        (datediff("start_date", previous_end) - 1)
        .cast("long")
        .alias("days_since_previous"),
    )


def uptake_by_product(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Count distinct deals per product: in total, with a holiday, and with multiple holiday start dates."""
    product_deals = deals.select("product_rk", "deal_rk").filter(
        all_not_null("deal_rk")
    )
    holiday_flags = holidays.groupBy("deal_rk").agg(
        lit(True).alias("took"), (F.min(START) != F.max(START)).alias("returned")
    )
    uptake = (
        lookup_join(
            product_deals.distinct(),
            holiday_flags,
            ["deal_rk"],
            skewed_like=product_deals,
        )
        .groupBy("product_rk")
        .agg(
            count("*").alias("deals"),
            count("took").alias("holiday_deals"),
            count_if("returned").alias("repeat_deals"),
        )
    )
    latest_products = greatest_per_key(
        products, ["product_rk"], [VALID_FROM, "product_name"]
    )
    return uptake.join(latest_products, "product_rk", "left").select(
        "product_rk",
        "product_name",
        "deals",
        "holiday_deals",
        "repeat_deals",
        (col("holiday_deals") / col("deals")).alias("uptake"),
    )


def vintage_curve(deals: DataFrame, holidays: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative holiday uptake by origination month and months on book, up to ``as_of``."""
    cohort = month_number("began")
    last_month = month_number(lit(as_of))
    counts_by_age = (
        first_holidays(deals, holidays)
        .filter(cohort <= last_month)
        .groupBy(
            cohort.alias("cohort"),
            (month_number("first_holiday") - cohort).alias("age"),
        )
        .count()
    )
    months_on_book = explode(sequence(lit(0).cast("long"), last_month - col("cohort")))
    holiday_deal_count = when(col("age") <= col("months_on_book"), col("count"))
    return (
        counts_by_age.withColumn("months_on_book", months_on_book)
        .groupBy(month_from_number("cohort").alias("cohort_month"), "months_on_book")
        .agg(
            F.sum("count").alias("cohort_deals"),
            zero_if_null(F.sum(holiday_deal_count)).alias("holiday_deals"),
        )
        .withColumn("uptake", col("holiday_deals") / col("cohort_deals"))
    )


def balance_effect(
    holidays: DataFrame, deals: DataFrame, balances: DataFrame, days: int = 30
) -> DataFrame:
    """Average the repayment account's closing balance over the ``days`` before and after each holiday start.

    The start date belongs to the "after" window. Holidays too far outside the balance date range and
    accounts without a holiday are filtered out first. Averages are then computed once per account and
    start date, regardless of how many deals share them.
    """
    start, day = unix_date(START), unix_date(DATE)
    earliest, latest = balances.agg(F.min(day) - days, F.max(day) + days).first()
    holiday_accounts = stage(
        _paying_accounts(holidays.filter(start.between(earliest, latest)), deals)
    )
    account_starts = holiday_accounts.select("account_rk", START).distinct()
    account_balances = lookup_join(
        filter_complete_rows(balances),
        holiday_accounts.select("account_rk").distinct(),
        ["account_rk"],
        "left_semi",
    )
    closings = latest_daily_balances(account_balances).withColumn(
        "block", day_sets.block_of(day)
    )

    before = when(day < start, col(CLOSING))
    after = when(day >= start, col(CLOSING))
    averages = (
        day_sets.spread(account_starts, start - days, start + days - 1)
        .join(closings, ["account_rk", "block"])
        .filter(day_sets.holds(day))
        .groupBy(*account_starts.columns)
        .agg(
            count(before).alias("days_before"),
            count(after).alias("days_after"),
            mean(before).alias("average_before"),
            mean(after).alias("average_after"),
        )
    )
    return lookup_join(holiday_accounts, averages, account_starts.columns, "inner")


def _paying_accounts(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the distinct accounts referenced by the deal versions valid on each holiday start date."""
    start_masks = day_sets.of_points(holidays, ["deal_rk"], unix_date(START))
    versions = deals.select("deal_rk", "account_rk", VALID_FROM, VALID_TO).filter(
        all_not_null("account_rk")
    )
    valid_versions = day_sets.intersect(
        versions, start_masks, ["deal_rk"], VALID_FROM, VALID_TO
    )
    holiday_accounts = day_sets.expand(
        day_sets.union(valid_versions, ["deal_rk", "account_rk"])
    )
    return holiday_accounts.select(
        "deal_rk", date_from_unix_date("slot").alias(START), "account_rk"
    )
