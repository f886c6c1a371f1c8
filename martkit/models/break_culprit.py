"""Determine which side of a balance break is wrong, instead of always trusting the closing balance.

Each candidate amount, if correct, implies a movement for the previous day and for the current day.
The likelihood of each pair of movements is estimated from the account's days without breaks: how often
the balance is unchanged, rises or falls, and by how much. Breaks with decisive evidence then provide a
bank-wide prior for which side is wrong, with and without a blank amount. No labels are needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count_if,
    exp,
    lead,
    lit,
    log,
    log1p,
    sqrt,
    var_pop,
    when,
)

from martkit.functions.values import zero_if_null
from martkit.plans.balance_series import (
    CLOSING,
    KEY,
    OPENING,
    latest_daily_balances,
    account_day_window,
    movement,
    previous_day_value,
)
from martkit.runtime.scratch import stage

# Absolute log-odds above which the evidence for a break is considered decisive.
DECISIVE_THRESHOLD = 4.0
# Prior standard deviation of an account's log movement sizes, and the prior's weight in days of history.
ASSUMED_SPREAD, ASSUMED_DAYS = 1.5, 3


def attribute_breaks(balances: DataFrame) -> DataFrame:
    """Return one row per daily balance whose opening differs from the previous day's closing.

    ``culprit`` is 'opening' or 'closing', ``opening_wrong`` is the probability that the opening is
    wrong, and ``suggested_sum`` is the amount from the side considered correct.
    """
    breaks = stage(_score_breaks(balances))
    evidence = col("evidence")
    decisive_counts = breaks.groupBy("blank").agg(
        count_if(evidence > DECISIVE_THRESHOLD),
        count_if(evidence < -DECISIVE_THRESHOLD),
    )
    prior = lit(0.0)
    for blank_side, opening_errors, closing_errors in decisive_counts.collect():
        prior = when(
            col("blank") == blank_side,
            math.log((opening_errors + 1) / (closing_errors + 1)),
        ).otherwise(prior)

    is_opening_wrong = col("opening_wrong") >= 0.5
    return breaks.withColumn("opening_wrong", 1 / (1 + exp(-evidence - prior))).select(
        *KEY,
        "previous_closing",
        OPENING,
        "opening_wrong",
        when(is_opening_wrong, "opening").otherwise("closing").alias("culprit"),
        when(is_opening_wrong, col("previous_closing"))
        .otherwise(col(OPENING))
        .alias("suggested_sum"),
    )


def _score_breaks(balances: DataFrame) -> DataFrame:
    """Return each break with its ``blank`` side and the log-likelihood ratio in favour of a wrong opening."""
    opening, closing = col(OPENING), col(CLOSING)
    previous_opening = col("previous_opening")
    previous_closing = col("previous_closing")
    is_continuous = (previous_day_value(CLOSING) == opening) & (
        lead(opening).over(account_day_window()) == closing
    )
    valid_movement = col("sound_move")
    account_window = Window.partitionBy("account_rk")
    breaks = (
        latest_daily_balances(balances)
        .withColumns(
            {
                "previous_opening": previous_day_value(OPENING),
                "previous_closing": previous_day_value(CLOSING),
                "sound_move": when(is_continuous, movement().cast("double")),
            }
        )
        .withColumns(
            {
                "still_days": count_if(valid_movement == 0).over(account_window),
                "rises": count_if(valid_movement > 0).over(account_window),
                "falls": count_if(valid_movement < 0).over(account_window),
                "usual_size": avg(_log_cents(valid_movement)).over(account_window),
                "size_variance": var_pop(_log_cents(valid_movement)).over(
                    account_window
                ),
            }
        )
        .filter(previous_closing != opening)
    )

    def score_candidate(candidate_balance: Column) -> Column:
        implied_movements = array(
            candidate_balance - previous_opening, closing - candidate_balance
        ).cast("array<double>")
        return aggregate(
            implied_movements, lit(0.0), lambda acc, delta: acc + _log_likelihood(delta)
        )

    blank_side = (
        when(opening == 0, "opening")
        .when(previous_closing == 0, "closing")
        .otherwise("neither")
    )
    evidence = score_candidate(previous_closing) - score_candidate(opening)
    return breaks.select(
        *KEY,
        previous_closing,
        opening,
        blank_side.alias("blank"),
        evidence.alias("evidence"),
    )


def _log_cents(delta: Column) -> Column:
    return when(delta != 0, log(F.abs(delta) * 100))


def _log_likelihood(delta: Column) -> Column:
    """Return the log-likelihood of this exact movement, up to a constant. Log sizes are logistic to allow for outliers."""
    active_days = col("rises") + col("falls")
    sum_of_squares = (
        zero_if_null("size_variance") * active_days + ASSUMED_SPREAD**2 * ASSUMED_DAYS
    )
    scale = sqrt(3 * sum_of_squares / (active_days + ASSUMED_DAYS)) / math.pi
    distance = F.abs(zero_if_null(_log_cents(delta) - col("usual_size"))) / scale
    log_density = -distance - 2 * log1p(exp(-distance)) - log(scale) - _log_cents(delta)
    same_direction_days = when(delta > 0, col("rises")).otherwise(col("falls"))
    return when(delta == 0, log1p("still_days")).otherwise(
        log1p(same_direction_days) + log_density
    )
