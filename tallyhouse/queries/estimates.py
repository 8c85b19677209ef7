"""Queries that return estimates from sketches and statistical models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.anomalies import score_trading_days
from tallyhouse.models.cancellations import score_system_cancellations
from tallyhouse.models.forecast import forecast_daily_volume
from tallyhouse.models.segments import segment_users
from tallyhouse.models.upgrades import score_upgrades
from tallyhouse.operators import sketches
from tallyhouse.operators.enrichment import filter_completed
from tallyhouse.queries.inputs import Inputs

CANCELLATIONS_SCORED_FROM = datetime(2024, 5, 1, tzinfo=UTC)
UPGRADES_LEARNED_AT = datetime(2024, 2, 1, tzinfo=UTC)
UPGRADES_SCORED_AT = datetime(2024, 4, 1, tzinfo=UTC)
FORECAST_FROM = date(2024, 6, 1)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users with completed transactions per level by day, month and quarter."""
    return sketches.estimate_active_users(
        filter_completed(Inputs(spark, data_dir).levelled())
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's rolling 7- and 30-day count of users with a completed transaction."""
    return sketches.estimate_rolling_active_users(
        filter_completed(Inputs(spark, data_dir).dated())
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile USD amount per month and KYC level."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).facts())


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily transaction load delays, to size the lookback window for late rows."""
    return sketches.estimate_load_delays(
        Inputs(spark, data_dir).read("raw_transactions")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with at least 0.1% of a month's completed transactions."""
    return sketches.find_heavy_hitters(
        filter_completed(Inputs(spark, data_dir).dated())
    )


def system_cancel_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CANCELLATIONS_SCORED_FROM
) -> DataFrame:
    """Predict the system cancellation probability of each transaction from `cutoff` onward."""
    inputs = Inputs(spark, data_dir)
    return score_system_cancellations(inputs.enriched(), inputs.rates(), cutoff)


def kyc_upgrade_model(
    spark: SparkSession,
    data_dir: str,
    learn_at: datetime = UPGRADES_LEARNED_AT,
    score_at: datetime = UPGRADES_SCORED_AT,
) -> DataFrame:
    """Predict the probability that each L0/L1 user has a higher level 60 days after `score_at`."""
    inputs = Inputs(spark, data_dir)
    return score_upgrades(
        inputs.transactions(), inputs.stored_history(), learn_at, score_at
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by trading frequency, volume and source currencies."""
    return segment_users(Inputs(spark, data_dir).priced_completed())


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast 30 days of completed transaction counts and USD volume, alongside actuals."""
    return forecast_daily_volume(Inputs(spark, data_dir).priced_completed(), first_day)


def unusual_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per user and trading day against user and KYC level baselines."""
    return score_trading_days(Inputs(spark, data_dir).facts())
