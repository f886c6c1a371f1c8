"""Forecast a day's closing balance as a fallback for late or missing data.

Candidate movements for the day are derived from each account's history, and a least-squares fit
across all accounts learns a weight for each of these features:

- ``pull``: reversion to the account's mean balance, at its historical reversion rate;
- ``recurring``: a movement that recurs on this day of the month, such as a salary payment;
- ``*_break``: a correction to the previous closing, where the opening differs and is likely wrong;
- ``gap_break``: a correction to the last closing before a date gap, where only the opening is an outlier.

History includes only days whose opening matches the previous closing, so bad amounts don't bias it.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sqrt,
    stddev,
    try_divide,
    variance,
    when,
)

from martkit.functions.values import zero_if_null
from martkit.plans.balance_series import (
    CLOSING,
    DATE,
    KEY,
    OPENING,
    latest_daily_balances,
    account_day_window,
    movement,
    previous_day_value,
)
from martkit.runtime.scratch import stage

BREAK_KINDS = ("blank", "small", "large", "alien")
CANDIDATE_FEATURES = (
    "pull",
    "recurring",
    *(f"{kind}_break" for kind in BREAK_KINDS),
    "gap_break",
)

# Assume this many prior days without mean reversion, to stabilise estimates for short histories.
PULL_PRIOR_DAYS = 15
# A monthly movement gets half weight when its mean is this many times its standard deviation.
RECURRING_SIGNAL = 5
# A break is "small" within this many typical movements. An opening is "alien" beyond this many standard
# deviations from the mean balance, which suggests the row belongs to another account.
SMALL_BREAK, ALIEN_LEVEL = 3, 6
# A single-digit typo can't inflate an amount by more than this factor, so larger openings aren't corrected.
SLIP_FACTOR = 11
# Training clips movements at this multiple of their expected size and requires a minimum account history.
OUTLIER_LIMIT, MIN_PAST_DAYS = 5, 7


@dataclass(frozen=True)
class ClosingModel:
    weights: dict[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "ClosingModel":
        """Fit ridge regression on ``with_candidate_features`` in one aggregation, normalising for account size."""
        scale = sqrt(
            sum(
                (col(name) ** 2 for name in CANDIDATE_FEATURES),
                col("usual_movement") ** 2,
            )
        )
        scaled_df = features_df.filter(
            (col("past_days") >= MIN_PAST_DAYS) & (col("usual_movement") > 0)
        ).select(
            *[(col(name) / scale).alias(name) for name in CANDIDATE_FEATURES],
            greatest(
                least(col("moved") / scale, lit(OUTLIER_LIMIT)), lit(-OUTLIER_LIMIT)
            ).alias("moved"),
        )
        moment_exprs = [
            f"coalesce(sum({a} * {b}), 0)"
            for a in CANDIDATE_FEATURES
            for b in scaled_df.columns
        ]
        moments = np.reshape(
            scaled_df.selectExpr(*moment_exprs).first(), (len(CANDIDATE_FEATURES), -1)
        )
        weights = np.linalg.solve(
            moments[:, :-1] + np.eye(len(CANDIDATE_FEATURES)), moments[:, -1]
        )
        return cls(dict(zip(CANDIDATE_FEATURES, weights.round(6).tolist())))

    def closing(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            col(OPENING).cast("double"),
        )


def forecast_closings(balances: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on daily balances before ``cutoff_date`` and predict closing balances from that date onwards."""
    features_df = stage(with_candidate_features(balances))
    model = ClosingModel.fit(features_df.filter(col(DATE) < cutoff_date))
    return features_df.filter(col(DATE) >= cutoff_date).select(
        *KEY, OPENING, CLOSING, model.closing().alias("predicted_out_sum")
    )


def with_candidate_features(balances: DataFrame) -> DataFrame:
    """Return daily balances with ``CANDIDATE_FEATURES``, using only each day's opening, date and prior history."""
    preceding_frame = (Window.unboundedPreceding, -1)
    history_window = account_day_window().rowsBetween(*preceding_frame)
    monthly_window = (
        Window.partitionBy("account_rk", "day_of_month")
        .orderBy(DATE)
        .rowsBetween(*preceding_frame)
    )
    is_continuous = col("jump") == 0
    opening = col("opening")
    valid_movement = col("sound_move")
    valid_opening = col("sound_opening")
    offset_to_mean = col("below_level")
    rms_movement = col("usual_movement")

    daily_stats = (
        latest_daily_balances(balances)
        .withColumns(
            {
                "opening": col(OPENING).cast("double"),
                "moved": movement().cast("double"),
                "day_of_month": dayofmonth(DATE),
                "jump": (previous_day_value(CLOSING) - col(OPENING)).cast("double"),
                "to_last_closing": (
                    lag(CLOSING).over(account_day_window()) - col(OPENING)
                ).cast("double"),
            }
        )
        .withColumns(
            {
                "sound_move": when(is_continuous, col("moved")),
                "sound_opening": when(is_continuous, opening),
            }
        )
        .withColumns(
            {
                "past_days": count(valid_movement).over(history_window),
                "usual_movement": sqrt(avg(valid_movement**2).over(history_window)),
                "below_level": avg(valid_opening).over(history_window) - opening,
                "level_spread": stddev(valid_opening).over(history_window),
                "doubt": _opening_anomaly_score(
                    avg(F.abs(valid_movement)).over(history_window)
                ),
            }
        )
    )
    reversion_rate = try_divide(
        F.sum(valid_movement * offset_to_mean).over(history_window),
        F.sum(when(is_continuous, offset_to_mean**2)).over(history_window)
        + PULL_PRIOR_DAYS * rms_movement**2,
    )
    monthly_mean = avg(valid_movement).over(monthly_window)
    monthly_variance = variance(valid_movement).over(monthly_window)
    opening_in_range = F.abs(offset_to_mean) <= ALIEN_LEVEL * col("level_spread")
    last_closing_in_range = F.abs(
        offset_to_mean - col("to_last_closing")
    ) <= ALIEN_LEVEL * col("level_spread")
    is_mean_reverting = (
        (zero_if_null("jump") == 0) & opening_in_range & (reversion_rate > 0)
    )
    break_kind = (
        when(opening == 0, "blank")
        .when(F.abs("jump") <= SMALL_BREAK * rms_movement, "small")
        .when(opening_in_range, "large")
        .when(F.abs(opening) <= SLIP_FACTOR * F.abs(opening + col("jump")), "alien")
    )
    return (
        daily_stats.withColumn(
            "pull",
            when(is_mean_reverting, least(reversion_rate, lit(1)) * offset_to_mean),
        )
        .withColumn(
            "recurring",
            try_divide(
                monthly_mean**3,
                monthly_mean**2 + RECURRING_SIGNAL**2 * monthly_variance,
            ),
        )
        .withColumns(
            {
                f"{name}_break": when(break_kind == name, col("jump") * col("doubt"))
                for name in BREAK_KINDS
            }
        )
        .withColumn(
            "gap_break",
            when(
                isnull("jump") & last_closing_in_range & ~opening_in_range,
                col("to_last_closing"),
            ),
        )
        .select(
            *KEY,
            OPENING,
            CLOSING,
            "moved",
            "past_days",
            rms_movement,
            *[zero_if_null(name).alias(name) for name in CANDIDATE_FEATURES],
        )
    )


def _opening_anomaly_score(mean_movement: Column) -> Column:
    """Score from 0 to 1 how far today's opening is from yesterday's, relative to yesterday's movement.

    The score is null if yesterday is missing or also opened with a break.
    """
    closing_delta = previous_day_value("moved")
    opening_delta = closing_delta - col("jump")
    score = try_divide(
        opening_delta**2 + mean_movement**2,
        opening_delta**2 + closing_delta**2 + 2 * mean_movement**2,
    )
    return when(zero_if_null(previous_day_value("jump")) == 0, score)
