"""Predict the probability that a new loan needs a repayment holiday within a given horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lit,
    log,
    rint,
    trim,
    upper,
    when,
)

from martkit.functions.values import zero_if_null, all_not_null
from martkit.operators.dedup import least_per_key
from martkit.plans.holidays import first_holidays
from martkit.runtime.scratch import scratch_folder, stage
from martkit.tables import VALID_FROM

FEATURES = ["deal_type", "department", "has_sum", "log_sum"]

# Deal amounts are encoded as the log of their ratio to this value, rounded to the nearest 0.25.
TYPICAL_SUM = 250_000
# Inverse variance of the prior on each coefficient, which shrinks small departments towards the mean.
PRIOR_STRENGTH = 10.0


def deal_outcomes(
    deals: DataFrame, holidays: DataFrame, horizon_days: int
) -> DataFrame:
    """Return one row per deal with ``began``, ``FEATURES`` and whether it ``took_holiday`` within the horizon.

    Features come from the deal's earliest version, the only one available for a new loan.
    """
    deal_versions = deals.filter(all_not_null("deal_rk")).select(
        "deal_rk",
        VALID_FROM,
        isnull(VALID_FROM).alias("undated"),
        "deal_type_cd",
        "department_rk",
        "deal_sum",
    )
    log_sum = when(
        col("deal_sum") > 0,
        rint(4 * log(col("deal_sum").cast("double") / TYPICAL_SUM)) / 4,
    )
    return (
        first_holidays(deals, holidays)
        .join(
            least_per_key(deal_versions, ["deal_rk"], ["undated", VALID_FROM]),
            "deal_rk",
        )
        .select(
            "deal_rk",
            "began",
            (datediff("first_holiday", "began") <= horizon_days)
            .eqNullSafe(True)
            .alias("took_holiday"),
            upper(trim("deal_type_cd")).alias("deal_type"),
            col("department_rk").cast("string").alias("department"),
            log_sum.isNotNull().alias("has_sum"),
            zero_if_null(log_sum).alias("log_sum"),
        )
    )


def score_new_deals(
    deals: DataFrame, holidays: DataFrame, cutoff_date: date, horizon_days: int = 180
) -> DataFrame:
    """Train on deals that began before ``cutoff_date`` and predict a ``probability`` for the rest.

    Deals are pre-aggregated by features and label, so the logistic regression iterates over a few
    thousand weighted rows regardless of the number of loans.
    """
    outcomes = stage(deal_outcomes(deals, holidays, horizon_days))
    train_df = outcomes.filter(col("began") < cutoff_date)
    scoring_df = outcomes.filter(col("began") >= cutoff_date)
    label = col("took_holiday").cast("double").alias("label")
    weighted_df = stage(
        train_df.groupBy(*FEATURES, label)
        .count()
        .sortWithinPartitions(*FEATURES, "label")
    )
    num_examples, num_positives = weighted_df.agg(
        zero_if_null(F.sum("count")), zero_if_null(F.sum(col("count") * col("label")))
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return scoring_df.select(
            "deal_rk",
            "took_holiday",
            lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
        )

    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    model = _without_summary(
        deals.sparkSession, regression.fit(hasher.transform(weighted_df))
    )
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        "deal_rk",
        "took_holiday",
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which can't be serialised for tasks once it has used an ``Observation``.
    """
    model_path = f"{scratch_folder(spark)}/model"
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)
