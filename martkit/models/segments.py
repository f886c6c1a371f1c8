"""Cluster accounts by balance behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from martkit.plans.balance_series import CLOSING, OPENING, latest_daily_balances
from martkit.runtime.scratch import stage
from martkit.runtime.session import map_concurrently

SHARES = ("rise_share", "fall_share", "negative_share")

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)


def behaviour_shares(balances: DataFrame) -> DataFrame:
    """Return the fractions of each account's daily balances that rose, fell and closed below zero."""
    opening, closing = col(OPENING), col(CLOSING)
    conditions = zip(SHARES, (closing > opening, closing < opening, closing < 0))
    share_exprs = [
        (count_if(condition) / count("*")).alias(name) for name, condition in conditions
    ]
    return latest_daily_balances(balances).groupBy("account_rk").agg(*share_exprs)


def segment_accounts(balances: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return ``behaviour_shares`` with each account's k-means cluster as ``segment``.

    Many accounts have identical shares, so the model is trained on distinct points weighted by count.
    """
    accounts = stage(behaviour_shares(balances))
    features = array_to_vector(array(*SHARES))
    weighted_points = stage(
        accounts.groupBy(*SHARES).count().sortWithinPartitions(*SHARES)
    )
    if weighted_points.count() < 2:
        return accounts.withColumn("segment", lit(0).cast("long"))

    def fit_kmeans(seed: int):
        kmeans = KMeans(
            k=num_segments, weightCol="count", maxIter=50, tol=1e-3, seed=seed
        )
        return kmeans.fit(weighted_points.withColumn("features", features))

    models = map_concurrently(balances.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(accounts.withColumn("features", features))
    return predictions.select(
        *accounts.columns, col("prediction").cast("long").alias("segment")
    )
