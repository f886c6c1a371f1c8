"""Tests that evaluate the models on held-out data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from martkit.models import break_culprit, closing_forecast, holiday_propensity, segments
from martkit.queries import exports, models
from martkit.queries.shared_sql import DEDUPLICATED_BALANCES
from martkit.runtime.scratch import stage_with_metrics
from martkit.tables import BALANCE, DEAL, HOLIDAY
from tests.support import assert_matches_sql, connect_duckdb, make_df

DEAL_START_DATES = "(SELECT deal_rk, min(deal_start_date) AS began FROM rd_deal WHERE deal_rk IS NOT NULL GROUP BY ALL)"


def test_propensity_scores_every_new_deal(spark, any_dir):
    scored_df = models.holiday_propensity_model(spark, any_dir)
    expected_sql = f"""
        SELECT deal_rk, EXISTS (FROM rd_loan_holiday WHERE deal_rk = d.deal_rk
                                AND loan_holiday_start_date - began BETWEEN 0 AND 180) AS took_holiday
        FROM {DEAL_START_DATES} d WHERE began >= '2023-01-01'"""
    assert_matches_sql(scored_df.drop("probability"), expected_sql, any_dir)
    assert all(0 < row.probability < 1 for row in scored_df.collect())


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    matured_pdf = (
        connect_duckdb(sample_dir)
        .sql(f"FROM {DEAL_START_DATES} WHERE began < '2023-10-01'")
        .df()
    )
    scored_pdf = (
        models.holiday_propensity_model(spark, sample_dir).toPandas().merge(matured_pdf)
    )
    positives, negatives = (
        scored_pdf.probability[scored_pdf.took_holiday == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.62
    assert abs(scored_pdf.probability.mean() - scored_pdf.took_holiday.mean()) <= 0.07


def test_propensity_has_no_label_leakage_from_scored_deals(spark, sample_dir):
    deals_df, holidays_df = exports.read_all(spark, sample_dir, DEAL, HOLIDAY)
    scored_df = holiday_propensity.score_new_deals(
        deals_df, holidays_df, models.FIRST_SCORED_DEAL
    )
    train_holidays_df = holidays_df.join(scored_df, "deal_rk", "left_anti")
    rescored_df = holiday_propensity.score_new_deals(
        deals_df, train_holidays_df, models.FIRST_SCORED_DEAL
    )
    expected, actual = (
        dict(df.select("deal_rk", "probability").collect())
        for df in (scored_df, rescored_df)
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_propensity_scores_in_session_with_observed_metrics(spark):
    stage_with_metrics(spark.range(3), rows=count("*"))
    train_date = date(2022, 1, 1)
    score_date = date(2023, 6, 1)
    deals = [
        {
            "deal_rk": n,
            "deal_start_date": train_date if n < 40 else score_date,
            "deal_type_cd": "AB"[n % 2],
        }
        for n in range(42)
    ]
    holidays = [
        {"deal_rk": n, "loan_holiday_start_date": train_date} for n in range(0, 40, 2)
    ]
    scored_df = holiday_propensity.score_new_deals(
        make_df(spark, DEAL, deals), make_df(spark, HOLIDAY, holidays), score_date
    )
    probabilities = dict(scored_df.select("deal_rk", "probability").collect())
    assert (
        set(probabilities) == {40, 41} and probabilities[40] > 0.5 > probabilities[41]
    )


def test_segments_report_exact_shares(spark, any_dir):
    expected_sql = f"""
        SELECT account_rk, avg((movement > 0)::INT) AS rise_share, avg((movement < 0)::INT) AS fall_share,
               avg((account_out_sum < 0)::INT) AS negative_share
        FROM {DEDUPLICATED_BALANCES} GROUP BY ALL"""
    assert_matches_sql(
        models.account_behaviour_segments(spark, any_dir).drop("segment"),
        expected_sql,
        any_dir,
    )


def test_segments_are_compact_and_converged(spark, sample_dir):
    accounts_pdf = models.account_behaviour_segments(spark, sample_dir).toPandas()
    features = accounts_pdf[list(segments.SHARES)].to_numpy()
    centroids = accounts_pdf.groupby("segment")[list(segments.SHARES)].mean()
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), accounts_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_segments_with_fewer_points_than_segments(spark):
    rows = [
        (account_rk, date(2024, 1, 1), 1, 2, datetime(2024, 1, 2))
        for account_rk in (1, 2)
    ]
    assert [
        row.segment
        for row in segments.segment_accounts(make_df(spark, BALANCE, rows)).collect()
    ] == [0, 0]


def test_forecast_covers_every_holdout_day(spark, any_dir):
    forecast_df = models.balance_closing_forecast(spark, any_dir)
    expected_sql = f"SELECT * EXCLUDE (loaded_at, movement) FROM {DEDUPLICATED_BALANCES} WHERE effective_date >= '2024-03-01'"
    assert_matches_sql(forecast_df.drop("predicted_out_sum"), expected_sql, any_dir)
    assert np.isfinite([row.predicted_out_sum for row in forecast_df.collect()]).all()


def test_forecast_beats_opening_balance_baseline(spark, sample_dir):
    sse_exprs = [
        f"sum(pow({estimate} - account_out_sum, 2))"
        for estimate in ("predicted_out_sum", "account_in_sum")
    ]
    model_sse, baseline_sse = (
        models.balance_closing_forecast(spark, sample_dir)
        .selectExpr(*sse_exprs)
        .first()
    )
    assert model_sse <= 0.95 * baseline_sse


@pytest.mark.parametrize(
    ("scale", "lost"), [("sf0.01", 0), ("sf0.01", 1), ("sf0.01", 2), ("sf0.1", 0)]
)
def test_forecast_beats_baseline_with_one_third_of_days_missing(
    spark, data_root, scale, lost
):
    balances_df = exports.read(spark, str(data_root / scale), BALANCE)
    sampled_df = balances_df.where(pmod(xxhash64(*BALANCE.key), lit(3)) != lost)
    sse_exprs = [
        f"sum(pow({estimate} - account_out_sum, 2))"
        for estimate in ("predicted_out_sum", "account_in_sum")
    ]
    forecast_df = closing_forecast.forecast_closings(
        sampled_df, models.FIRST_FORECAST_DAY
    )
    row_count, model_sse, baseline_sse = forecast_df.selectExpr(
        "count(*)", *sse_exprs
    ).first()
    assert row_count >= 2000 and model_sse <= 0.95 * baseline_sse


def test_forecast_has_no_target_or_lookahead_leakage(spark, sample_dir):
    is_target_day = col("effective_date") == date(2024, 3, 12)
    balances_df = closing_forecast.latest_daily_balances(
        exports.read(spark, sample_dir, BALANCE)
    )
    masked_df = balances_df.where(
        col("effective_date") <= date(2024, 3, 12)
    ).withColumn(
        "account_out_sum", when(is_target_day, 0).otherwise(col("account_out_sum"))
    )
    forecasts = [
        closing_forecast.forecast_closings(df, models.FIRST_FORECAST_DAY)
        for df in (balances_df, masked_df)
    ]
    expected, actual = (
        dict(
            df.where(is_target_day).select("account_rk", "predicted_out_sum").collect()
        )
        for df in forecasts
    )
    assert expected and actual == expected


def test_culprit_model_covers_every_break(spark, any_dir):
    attributed_df = models.balance_break_culprit_model(spark, any_dir)
    expected_sql = f"""
        SELECT b.account_rk, b.effective_date, a.account_out_sum AS previous_closing, b.account_in_sum
        FROM {DEDUPLICATED_BALANCES} a JOIN {DEDUPLICATED_BALANCES} b USING (account_rk)
        WHERE b.effective_date = a.effective_date + 1 AND b.account_in_sum != a.account_out_sum"""
    assert_matches_sql(
        attributed_df.select(*attributed_df.columns[:4]), expected_sql, any_dir
    )
    assert all(0 <= row.opening_wrong <= 1 for row in attributed_df.collect())


def test_culprit_model_detects_injected_errors(spark):
    rng, rows, ground_truth = random.Random(7), [], {}
    for account_rk in range(60):
        scale = 10 ** rng.uniform(3, 7)
        activity_rate = rng.uniform(0.2, 0.9)
        true_balances = [int(20 * scale)]
        for _ in range(90):
            true_balances.append(
                true_balances[-1]
                + (int(rng.gauss(0, scale)) if rng.random() < activity_rate else 0)
            )
        amounts = {"opening": list(true_balances), "closing": list(true_balances)}
        dates = [date(2024, 1, 1) + timedelta(n) for n in range(90)]
        for n in range(5, 90, 17):
            side = rng.choice(list(amounts))
            amounts[side][n] += rng.choice([-1, 1]) * int(
                1 + scale * rng.expovariate(0.5)
            )
            ground_truth[account_rk, dates[n]] = (side, Decimal(true_balances[n]) / 100)
        for n, effective_date in enumerate(dates):
            opening = Decimal(amounts["opening"][n]) / 100
            closing = Decimal(amounts["closing"][n + 1]) / 100
            rows.append(
                (account_rk, effective_date, opening, closing, datetime(2024, 4, 1))
            )

    attributions = break_culprit.attribute_breaks(
        make_df(spark, BALANCE, rows)
    ).collect()
    is_correct = [
        ground_truth[row.account_rk, row.effective_date]
        == (row.culprit, row.suggested_sum)
        for row in attributions
    ]
    assert len(attributions) == len(ground_truth)
    assert np.mean(is_correct) >= 0.9
