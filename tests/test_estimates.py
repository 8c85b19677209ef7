"""Tests comparing sketches with exact results and model predictions with held-out outcomes."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.models.anomalies import score_trading_days
from tallyhouse.models.cancellations import score_system_cancellations
from tallyhouse.models.forecast import forecast_daily_volume
from tallyhouse.models.segments import FEATURES, segment_users
from tallyhouse.operators import sketches
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.queries import estimates
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    CLEAN_STATUS,
    GRAINS,
    LAYER_CTES,
    month,
    period,
)
from tests.support import assert_same_rows, at, collect_sorted_rows, run_sql

ACTIVE_FACTS_SQL = (
    "(SELECT * FROM facts WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL)"
)
FACT_SCHEMA = f"user_id long, transaction_date timestamp, amount_usd double, {LEVEL_COLUMN} string"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return run_sql(f"{LAYER_CTES} {query}", data_dir)[1]


def pair_with_exact_rows(approx_df, exact_rows: list[tuple], num_exact_cols: int):
    """Assert that the leading columns match, then pair the rest as (approximate, exact) per row."""
    rows = collect_sorted_rows(approx_df)
    assert [row[:num_exact_cols] for row in rows] == [
        row[:num_exact_cols] for row in exact_rows
    ]
    return [
        (row[num_exact_cols:], exact_row[num_exact_cols:])
        for row, exact_row in zip(rows, exact_rows, strict=True)
    ]


def assert_count_close(estimate: int, exact_count: int) -> None:
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_quantile_close(
    estimate: float, sorted_values: list[float], quantile: float
) -> None:
    min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.005) * len(sorted_values)), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def compute_roc_auc(scored_pdf: pd.DataFrame) -> float:
    num_positives = scored_pdf.label.sum()
    num_negatives = (1 - scored_pdf.label).sum()
    rank_sum = scored_pdf.score.rank()[scored_pdf.label == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_approx_active_users_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        f"""SELECT grain, {period("grain")}, {LEVEL_COLUMN}, count(*), count(DISTINCT user_id)
            FROM {ACTIVE_FACTS_SQL}, {GRAINS} GROUP BY ALL""",
        data_dir,
    )
    for (estimate,), (exact_count,) in pair_with_exact_rows(
        estimates.approx_active_users(spark, data_dir), exact_rows, 4
    ):
        assert_count_close(estimate, exact_count)


def test_approx_rolling_active_users_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        f""", visits AS (
                SELECT CAST(transaction_date AS DATE) AS seen, user_id, count(*) AS n
                FROM {ACTIVE_FACTS_SQL} GROUP BY ALL
            ), calendar AS (
                SELECT CAST(unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY)) AS DATE)
                    AS day
                FROM visits
            )
            SELECT day, coalesce(sum(n) FILTER (seen = day), 0),
                   count(DISTINCT user_id) FILTER (seen > day - 7), count(DISTINCT user_id)
            FROM calendar LEFT JOIN visits ON seen BETWEEN day - 29 AND day GROUP BY day""",
        data_dir,
    )
    for row, exact_row in pair_with_exact_rows(
        estimates.approx_rolling_active_users(spark, data_dir), exact_rows, 2
    ):
        for estimate, exact_count in zip(row, exact_row, strict=True):
            assert_count_close(estimate, exact_count)
            assert (estimate == 0) == (exact_count == 0)


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        f"""SELECT {month()}, {LEVEL_COLUMN}, count(*), list(amount_usd ORDER BY amount_usd)
            FROM facts WHERE amount_usd IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row, (amounts,) in pair_with_exact_rows(
        estimates.approx_amount_quantiles(spark, data_dir), exact_rows, 3
    ):
        for estimate, quantile in zip(row, (0.5, 0.9, 0.99), strict=True):
            assert_quantile_close(estimate, amounts, quantile)


def test_approx_load_delay_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        """SELECT CAST(loaded_at AS DATE), count(*), count(*) FILTER (delay > 86400),
                  list(delay ORDER BY delay)
           FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS delay
                 FROM raw_transactions)
           WHERE delay IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row, (delays,) in pair_with_exact_rows(
        estimates.approx_load_delay(spark, data_dir), exact_rows, 3
    ):
        for estimate, quantile in zip(row, (0.5, 0.99), strict=True):
            assert_quantile_close(estimate, delays, quantile)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 1_000_000, col("id")
    user_id = (
        when(row_id % 1000 == 1, -1)
        .when(row_id % 2500 == 2, -2)
        .when(row_id % 4 == 0, -3)
        .otherwise(row_id)
    )
    transactions_df = spark.range(total).select(
        user_id.alias("user_id"), lit(at("2024-01-05")).alias("transaction_date")
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            sketches.find_heavy_hitters(transactions_df),
            "user_id",
            "approx_transactions",
        )
    )
    assert heavy_hitters == pytest.approx(
        {-1: total / 1000, -3: total / 4}, abs=0.0005 * total
    )


def test_approx_heavy_users_within_error_bounds(spark, data_dir):
    exact_rows = query_exact_rows(
        f"""SELECT {month()} AS month, user_id, sum(count(*)) OVER (PARTITION BY month), count(*)
            FROM {ACTIVE_FACTS_SQL} GROUP BY month, user_id""",
        data_dir,
    )
    heavy_hitters = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_heavy_users(spark, data_dir))
    }
    for period_start, user_id, total, exact_count in exact_rows:
        estimate = heavy_hitters.pop((period_start, user_id, total), None)
        if estimate is None:
            assert exact_count * 1000 < total
        else:
            assert exact_count * 2000 >= total >= abs(estimate - exact_count) * 2000
    assert not heavy_hitters


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, data_root, scale
):
    dataset_dir = str(data_root / scale)
    scored_pdf = estimates.system_cancel_model(spark, dataset_dir).toPandas()
    expected_counts = query_exact_rows(
        f"""SELECT count(*), count(*) FILTER ({CLEAN_STATUS} = 'canceled_by_system') FROM enriched
            WHERE transaction_date >= '2024-05-01'
              AND {CLEAN_STATUS} IN ('completed', 'canceled', 'canceled_by_system')""",
        dataset_dir,
    )
    assert [(len(scored_pdf), scored_pdf.label.sum())] == expected_counts
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf) >= 0.68
    assert abs(scored_pdf.score.mean() - scored_pdf.label.mean()) <= 0.02


def test_cancellation_model_has_no_label_leakage(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    cutoff = estimates.CANCELLATIONS_SCORED_FROM
    labeled_df = inputs.enriched().where(
        col("status").isin("completed", "canceled_by_system")
    )
    is_holdout = col("transaction_date") >= lit(cutoff)
    relabeled_df = labeled_df.withColumn(
        "status", when(is_holdout, "canceled").otherwise(col("status"))
    )
    before_df, after_df = (
        score_system_cancellations(df, inputs.rates(), cutoff).drop("label")
        for df in (labeled_df, relabeled_df)
    )
    assert_same_rows(before_df, after_df, tolerance=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_upgrade_model_scores_eligible_users_and_meets_auc_threshold(
    spark, data_root, scale
):
    dataset_dir = str(data_root / scale)
    scored_pdf = estimates.kyc_upgrade_model(spark, dataset_dir).toPandas()
    candidates = query_exact_rows(
        """SELECT user_id, last(kyc_level ORDER BY valid_from)
                               FILTER (valid_from <= '2024-04-01') AS held,
                  last(kyc_level ORDER BY valid_from) FILTER (valid_from <= '2024-05-31')
           FROM history GROUP BY user_id HAVING held IN ('L0', 'L1')""",
        dataset_dir,
    )
    expected = [
        (id_, old, int(new in ("L1", "L2") and new > old))
        for id_, old, new in candidates
    ]
    assert_same_rows(
        scored_pdf[["user_id", "kyc_level", "label"]].to_numpy().tolist(), expected
    )
    assert scored_pdf.score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf) >= 0.6


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, data_root, scale
):
    dataset_dir = str(data_root / scale)
    users_pdf = estimates.user_segments(spark, dataset_dir).toPandas()
    expected_features = query_exact_rows(
        """SELECT user_id, ln(count(*)), avg(ln(amount_usd)),
                  avg(CAST(code IN ('USD', 'USDT') AS INT))
           FROM facts WHERE user_id IS NOT NULL AND amount_usd > 0 GROUP BY user_id""",
        dataset_dir,
    )
    assert_same_rows(
        list(users_pdf[["user_id", *FEATURES]].itertuples(index=False)),
        expected_features,
    )

    points = users_pdf[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert ((points - centroids[users_pdf.segment]) ** 2).sum() <= 0.5 * (
        points**2
    ).sum()


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 50.0]])
def test_users_with_identical_features_share_a_segment(spark, amounts):
    rows = [(index, amount, "USD") for index, amount in enumerate(amounts * 4)]
    facts_df = spark.createDataFrame(
        rows, "user_id long, amount_usd double, source_currency string"
    )
    assert len(set(collect_sorted_rows(segment_users(facts_df), "segment"))) == len(
        amounts
    )


def test_two_tight_clusters_leave_no_empty_segments(spark):
    rows = [
        (index, (5.0, 5000.0)[index % 2] * (1 + index / 1e6), "USD")
        for index in range(200)
    ]
    facts_df = spark.createDataFrame(
        rows, "user_id long, amount_usd double, source_currency string"
    )
    assert set(collect_sorted_rows(segment_users(facts_df), "segment")) == set(
        zip(range(5))
    )


@pytest.mark.parametrize(
    ("weeks", "share"), [(1, 0.0), (3, 0.49), (4, 0.71), (13, 0.99)]
)
def test_forecast_trend_weight_increases_with_training_weeks(spark, weeks, share):
    weeks_ago_by_day = {
        at("2024-06-03") - timedelta(offset + 1): offset // 7
        for offset in range(7 * weeks)
    }
    rows = [
        (1, day, 1000.0 - 70 * weeks_ago, None)
        for day, weeks_ago in weeks_ago_by_day.items()
    ]
    forecast_df = forecast_daily_volume(
        spark.createDataFrame(rows, FACT_SCHEMA), date(2024, 6, 3), 2
    )
    (_, first_day_usd), (_, second_day_usd) = collect_sorted_rows(
        forecast_df, "day", "forecast_usd"
    )
    assert second_day_usd - first_day_usd == pytest.approx(10 * share, abs=0.1)


def test_forecast_outperforms_training_mean_baseline(spark, large_dir):
    forecast_pdf = (
        estimates.daily_volume_forecast(spark, large_dir).toPandas().sort_values("day")
    )
    daily_totals = query_exact_rows(
        """SELECT CAST(transaction_date AS DATE) AS day, count(*), sum(amount_usd) FROM facts
           WHERE day IS NOT NULL GROUP BY day""",
        large_dir,
    )
    training_rows = daily_totals[:-30]
    holdout_rows = daily_totals[-30:]
    assert_same_rows(
        forecast_pdf[["day", "actual_count", "actual_usd"]].itertuples(index=False),
        holdout_rows,
    )
    for col_index, measure in enumerate(["count", "usd"], start=1):
        actual = forecast_pdf[f"actual_{measure}"]
        baseline = np.mean([row[col_index] for row in training_rows])
        mae = (forecast_pdf[f"forecast_{measure}"] - actual).abs().mean()
        assert mae <= 0.7 * (baseline - actual).abs().mean()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    days = [at("2024-04-01") + timedelta(offset) for offset in range(70)]
    rows = [(1, day, 10.0 if day.weekday() < 5 else 4.0, None) for day in days]
    rows += [(1, at("2024-04-17"), 1e6, None), (1, at("2024-06-04"), 1e9, None)]
    rows += [(1, at("1970-01-01"), 5.0, None)]
    forecast_df = forecast_daily_volume(
        spark.createDataFrame(rows, FACT_SCHEMA), date(2024, 6, 3), 7
    )
    expected = [10.0] * 5 + [4.0] * 2
    assert [
        usd for _, usd in collect_sorted_rows(forecast_df, "day", "forecast_usd")
    ] == pytest.approx(expected)


def test_flags_day_only_if_anomalous_for_both_user_and_kyc_level(spark):
    days = [at("2024-01-01") + timedelta(offset) for offset in range(40)]
    rows = [
        (user_id, day, 90.0 + day.day, "L1") for user_id in range(2, 60) for day in days
    ]
    rows += [(1, day, 1e6, "L1") for day in days]
    rows += [(2, days[9], 1e6, "L1"), *[(3, days[20], None, "L1")] * 50]
    scored_df = score_trading_days(spark.createDataFrame(rows, FACT_SCHEMA))
    assert scored_df.where(col("score") >= 0).count() == 59 * 40
    anomalies = collect_sorted_rows(scored_df.where("is_unusual"), "user_id", "day")
    assert anomalies == [(2, days[9].date()), (3, days[20].date())]
