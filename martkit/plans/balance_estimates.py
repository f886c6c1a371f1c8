"""Approximate metrics across all accounts, using mergeable sketches to avoid sorts and self-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
)

from martkit.functions.dates import month_start
from martkit.operators import sketches
from martkit.plans.accounts import current_accounts
from martkit.plans.balance_series import (
    CLOSING,
    DATE,
    OPENING,
    filter_complete_rows,
    latest_daily_balances,
)
from martkit.tables import MONEY

PERCENTILES = (5, 50, 95, 99)
ACTIVITY_SPANS = (1, 7, 30)

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def closing_quantiles(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate percentiles of daily closing balances per month and currency.

    The sketch stores integer cents, so each result is an actual balance with no floating-point precision loss.
    """
    cents = (col(CLOSING) * 100).cast("long")
    monthly_sketches = (
        latest_daily_balances(balances)
        .join(current_accounts(accounts), "account_rk")
        .groupBy(month_start(DATE).alias("month_start"), "currency_cd")
        .agg(
            count("*").alias("account_days"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(rank: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank / 100))
        return (quantile_cents.cast("decimal(20,0)") / 100).cast(MONEY)

    return monthly_sketches.withColumns(
        {f"p{rank:02d}": estimate_percentile(rank) for rank in PERCENTILES}
    ).drop("sketch")


def active_accounts(balances: DataFrame) -> DataFrame:
    """For each day with activity, estimate the distinct accounts with a movement in the last 1, 7 and 30 days.

    Balances are scanned once to build one sketch per day; only the sketches are replicated.
    """
    active_rows = filter_complete_rows(balances).filter(col(OPENING) != col(CLOSING))
    daily_sketches = active_rows.groupBy(DATE).agg(
        sketches.distinct_sketch("account_rk").alias("sketch")
    )
    age = col("age")
    estimates = [
        sketches.distinct_estimate(when(age < window_days, col("sketch"))).alias(
            f"active_{window_days}d"
        )
        for window_days in ACTIVITY_SPANS
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_SPANS) - 1)))
        )
        .groupBy(date_add(DATE, age).alias(DATE))
        .agg(*estimates)
        .filter(col("active_1d") > 0)
    )
