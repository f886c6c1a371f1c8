"""Account statements and positions, built from the latest complete row for each account-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    last_day,
    lead,
    least,
    lit,
    ltrim,
    max_by,
    min_by,
    row_number,
    sequence,
    trim,
    unix_date,
    when,
)

from martkit.functions.dates import (
    count_days_inclusive,
    month_from_number,
    month_number,
    month_start,
)
from martkit.functions.values import (
    zero_if_null,
    all_not_null,
    total,
    has_multiple_values,
)
from martkit.operators.dedup import greatest_per_key
from martkit.operators.intervals import period_contains, consecutive_days_id
from martkit.operators.skew import lookup_join, plain_join
from martkit.plans.balance_mart import UNKNOWN_CURRENCY_NAME
from martkit.plans.balance_series import (
    CLOSING,
    DATE,
    KEY,
    OPENING,
    PRECEDENCE,
    filter_complete_rows,
    latest_daily_balances,
    account_day_window,
    closing_validity_periods,
    movement,
)
from martkit.tables import ACCOUNT, TOTAL, VALID_FROM, VALID_TO


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts, keeping the row with the highest department key, then currency code."""
    valid_accounts = accounts.select(*ACCOUNT.columns).filter(
        all_not_null("account_rk")
    )
    return greatest_per_key(
        valid_accounts, ACCOUNT.key, ["department_rk", "currency_cd"]
    )


def with_repaired_currency_codes(
    accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add ``mended_cd``, the reference code that matches after stripping surrounding spaces and leading zeros.

    The column is null if the account's code already matches exactly or the match is ambiguous.
    """
    trimmed = trim("currency_cd")
    normalized_code = when(trimmed != "", ltrim(trimmed, lit("0"))).alias("stem")
    code_lookup = currencies.groupBy(normalized_code).agg(
        F.min("currency_cd").alias("mended_cd"),
        has_multiple_values("currency_cd").alias("vague"),
    )
    matched = lookup_join(
        accounts.select("*", normalized_code),
        code_lookup.filter(~col("vague")),
        ["stem"],
    )
    repaired_code = when(col("mended_cd") != col("currency_cd"), col("mended_cd"))
    return matched.select(*accounts.columns, repaired_code.alias("mended_cd"))


def monthly_turnover(balances: DataFrame) -> DataFrame:
    """Compute each account's monthly opening balance, inflow, outflow and closing balance.

    ``unexplained`` is the part of the monthly change not accounted for by daily movements.
    """
    opening = min_by(OPENING, DATE)
    closing = max_by(CLOSING, DATE)
    return (
        latest_daily_balances(balances)
        .groupBy("account_rk", month_start(DATE).alias("month_start"))
        .agg(
            count("*").alias("days_reported"),
            opening.alias("opening_sum"),
            total(when(movement() > 0, movement())).alias("inflow"),
            total(when(movement() < 0, -movement())).alias("outflow"),
            closing.alias("closing_sum"),
        )
        .withColumn(
            "unexplained",
            expr("closing_sum - opening_sum - inflow + outflow").cast(TOTAL),
        )
    )


def monthly_average_balance(balances: DataFrame) -> DataFrame:
    """Compute each account's monthly average and minimum closing balance, forward-filling missing days."""
    months = explode(sequence(month_number(DATE), month_number("held_until")))
    overlap_start = greatest(DATE, "month_start")
    overlap_end = least("held_until", last_day("month_start"))
    return (
        closing_validity_periods(balances)
        .withColumn("month", months)
        .withColumn("month_start", month_from_number("month"))
        .withColumn("days", count_days_inclusive(overlap_start, overlap_end))
        .groupBy("account_rk", "month_start")
        .agg(
            F.sum("days").alias("days_held"),
            total(col(CLOSING) * col("days")).alias("balance_days"),
            F.min(CLOSING).alias("lowest_balance"),
        )
        .withColumn(
            "average_balance", col("balance_days").cast("double") / col("days_held")
        )
    )


def daily_position(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Sum daily opening and closing balances by currency and department, with a rollup per currency."""
    currency_keys = [DATE, "currency_cd"]
    department_keys = [*currency_keys, "department_rk"]
    department_totals = (
        latest_daily_balances(balances)
        .join(current_accounts(accounts), "account_rk")
        .groupBy(*department_keys)
        .agg(
            count("*").alias("accounts"),
            *[F.sum(c).alias(c) for c in (OPENING, CLOSING)],
        )
    )
    # Roll up and join currency names on the small aggregate rather than on every account-day.
    positions = department_totals.groupingSets(
        [department_keys, currency_keys], *department_keys
    ).agg(
        (grouping("department_rk") == 1).alias("is_total"),
        F.sum("accounts").alias("accounts"),
        total(OPENING).alias("opening_total"),
        total(CLOSING).alias("closing_total"),
    )
    is_valid_on_date = period_contains(col(DATE), VALID_FROM, VALID_TO)
    return (
        plain_join(positions, currencies, ["currency_cd"], where=is_valid_on_date)
        .groupBy(*positions.columns)
        .agg(
            coalesce(F.max("currency_name"), lit(UNKNOWN_CURRENCY_NAME)).alias(
                "currency_name"
            )
        )
        .select(
            *department_keys,
            "is_total",
            "currency_name",
            "accounts",
            "opening_total",
            "closing_total",
        )
    )


def top_accounts(
    balances: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top positive month-end balances per department and currency, with their share of the total."""
    group_keys = ["month_start", "department_rk", "currency_cd"]
    monthly = filter_complete_rows(balances).withColumn(
        "month_start", month_start(DATE)
    )
    positive_balances = (
        greatest_per_key(monthly, ["account_rk", "month_start"], [DATE, *PRECEDENCE])
        .filter(col(CLOSING) > 0)
        .join(current_accounts(accounts), "account_rk")
        .select(*group_keys, "account_rk", col(CLOSING).alias("closing_sum"))
    )
    # Spark pushes the rank limit below the shuffle, so even a large department
    # shuffles only ``top_n`` rows per task for each window partition.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("closing_sum"), "account_rk"
    )
    top_balances = positive_balances.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    group_totals = positive_balances.groupBy(*group_keys).agg(
        F.sum("closing_sum").cast("double").alias("funds")
    )
    return plain_join(
        top_balances, group_totals, group_keys, "inner", nulls_equal=True
    ).select(
        *group_keys,
        col("place").cast("long"),
        "account_rk",
        "closing_sum",
        (col("closing_sum") / col("funds")).alias("funds_share"),
    )


def overdrafts(balances: DataFrame) -> DataFrame:
    """Find runs of consecutive days closing below zero. A run is ``cleared`` if the next day has a complete row."""
    has_next_day = datediff(lead(DATE).over(account_day_window()), DATE).eqNullSafe(1)
    return (
        latest_daily_balances(balances)
        .withColumn("followed", has_next_day)
        .filter(col(CLOSING) < 0)
        .withColumn("run", consecutive_days_id(["account_rk"], DATE))
        .groupBy("account_rk", "run")
        .agg(
            F.min(DATE).alias("start_date"),
            F.max(DATE).alias("end_date"),
            count("*").alias("overdrawn_days"),
            F.min(CLOSING).alias("lowest_balance"),
            bool_and("followed").alias("cleared"),
        )
        .drop("run")
    )


def movement_outliers(
    balances: DataFrame,
    lookback_days: int = 30,
    min_history: int = 10,
    factor: int = 10,
) -> DataFrame:
    """Find days whose absolute movement exceeds ``factor`` times its mean over the previous ``lookback_days``."""
    account_window = Window.partitionBy("account_rk").orderBy("day_number")

    def aggregate_over_lookback(aggregate: Column) -> Column:
        # Subtract two running totals, because Spark recomputes a sliding frame for every row.
        before_current_day = account_window.rangeBetween(Window.unboundedPreceding, -1)
        before_lookback = account_window.rangeBetween(
            Window.unboundedPreceding, -lookback_days - 1
        )
        return zero_if_null(aggregate.over(before_current_day)) - zero_if_null(
            aggregate.over(before_lookback)
        )

    daily_movements = latest_daily_balances(balances).select(
        *KEY, movement().alias("movement"), unix_date(DATE).alias("day_number")
    )
    abs_movement = F.abs("movement")
    history_days = col("history_days")
    history_total = col("moved")
    return (
        daily_movements.withColumns(
            {
                "history_days": aggregate_over_lookback(count("*")),
                "moved": aggregate_over_lookback(F.sum(abs_movement)),
            }
        )
        .filter(
            (history_days >= min_history)
            & (history_total > 0)
            & (abs_movement * history_days > history_total * factor)
        )
        .select(
            *KEY,
            "movement",
            history_days,
            (history_total.cast("double") / history_days).alias("usual_movement"),
        )
    )
