"""Queries that train and apply machine learning models on the exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.models import break_culprit, closing_forecast, holiday_propensity, segments
from martkit.queries.exports import read, read_all
from martkit.tables import BALANCE, DEAL, HOLIDAY

FIRST_SCORED_DEAL = date(2023, 1, 1)
FIRST_FORECAST_DAY = date(2024, 3, 1)


def holiday_propensity_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DEAL
) -> DataFrame:
    """Predict the probability of a holiday in the first 180 days for loans originated on or after ``first_day``."""
    return holiday_propensity.score_new_deals(
        *read_all(spark, data_dir, DEAL, HOLIDAY), first_day
    )


def account_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five segments by how often its balance rises, falls and is negative."""
    return segments.segment_accounts(read(spark, data_dir, BALANCE))


def balance_closing_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each account's daily closing balance from ``first_day`` on, using its opening balance and history."""
    return closing_forecast.forecast_closings(read(spark, data_dir, BALANCE), first_day)


def balance_break_culprit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which side of each balance break is incorrect and suggest a corrected amount."""
    return break_culprit.attribute_breaks(read(spark, data_dir, BALANCE))
