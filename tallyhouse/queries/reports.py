"""Queries that report on completed transaction volume."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import volume_reports
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    GRAINS,
    LAYER_CTES,
    VOLUME_AGGREGATES,
    code,
    month,
    period,
)


def volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed USD volume by day, month and quarter."""
    return volume_reports.aggregate_by_period(
        Inputs(spark, data_dir).priced_completed()
    )


VOLUME_BY_PERIOD_SQL = f"""{LAYER_CTES}
SELECT grain, {period("grain")} AS period_start, {VOLUME_AGGREGATES} FROM facts, {GRAINS} GROUP BY ALL"""


def completed_by_kyc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed transactions and USD volume by month and point-in-time KYC level."""
    return volume_reports.aggregate_by_level(Inputs(spark, data_dir).facts())


COMPLETED_BY_KYC_SQL = f"""{LAYER_CTES}
SELECT {month()} AS month, kyc_level_at_transaction, {VOLUME_AGGREGATES} FROM facts GROUP BY ALL"""


def currency_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed volume and distinct users by quarter and ordered currency pair."""
    return volume_reports.aggregate_by_currency_pair(
        Inputs(spark, data_dir).priced_completed()
    )


CURRENCY_PAIR_VOLUME_SQL = f"""{LAYER_CTES}
SELECT {period("'quarter'")} AS quarter, code AS source_currency,
       {code("destination_currency")} AS destination_currency,
       count(DISTINCT user_id) AS num_users, {VOLUME_AGGREGATES}
FROM facts GROUP BY 1, 2, 3"""


def top_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by completed USD volume for each month and KYC level."""
    return volume_reports.get_top_users(Inputs(spark, data_dir).facts())


TOP_USERS_BY_MONTH_SQL = f"""{LAYER_CTES}
SELECT month, kyc_level_at_transaction,
       CAST(row_number() OVER (PARTITION BY month, kyc_level_at_transaction
                               ORDER BY round(total_amount_usd, 6) DESC, user_id)
            AS INT) AS user_rank,
       user_id, num_transactions, total_amount_usd
FROM (SELECT {month()} AS month, kyc_level_at_transaction, user_id, {VOLUME_AGGREGATES} FROM facts
      WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount_usd IS NOT NULL
      GROUP BY ALL)
QUALIFY user_rank <= 10"""


def user_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's KYC level and rolling 24-hour and 30-day completed volume at each trade."""
    inputs = Inputs(spark, data_dir)
    return volume_reports.compute_rolling_user_volume(
        inputs.priced_completed(), inputs.stored_history()
    )


USER_ROLLING_VOLUME_SQL = f"""{LAYER_CTES}, instants AS (
    SELECT user_id, transaction_date, kyc_level_at_transaction, {VOLUME_AGGREGATES} FROM facts
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT user_id, transaction_date, kyc_level_at_transaction,
       CAST(sum(num_transactions) OVER one_day AS BIGINT) AS count_24h,
       sum(total_amount_usd) OVER one_day AS usd_24h,
       CAST(sum(num_transactions) OVER thirty_days AS BIGINT) AS count_30d,
       sum(total_amount_usd) OVER thirty_days AS usd_30d
FROM instants
WINDOW one_day AS (PARTITION BY user_id ORDER BY epoch_us(transaction_date)
                   RANGE 86399999999 PRECEDING),
       thirty_days AS (PARTITION BY user_id ORDER BY epoch_us(transaction_date)
                       RANGE 2591999999999 PRECEDING)"""


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily volume with a seven-day moving average and period-to-date totals."""
    return volume_reports.compute_daily_trend(
        Inputs(spark, data_dir).priced_completed()
    )


DAILY_VOLUME_TREND_SQL = f"""{LAYER_CTES}, calendar AS (
    SELECT CAST(unnest(generate_series(CAST(min(transaction_date) AS DATE),
                                       max(transaction_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM facts
), series AS (
    SELECT day, count(transaction_id) AS num_transactions, coalesce(sum(amount_usd), 0) AS usd
    FROM calendar LEFT JOIN facts ON CAST(transaction_date AS DATE) = day GROUP BY day
)
SELECT day, num_transactions, usd AS total_amount_usd,
       avg(usd) OVER (ORDER BY day ROWS 6 PRECEDING) AS avg_7d_usd,
       sum(usd) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_to_date_usd,
       sum(usd) OVER (PARTITION BY date_trunc('quarter', day) ORDER BY day) AS quarter_to_date_usd
FROM series"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly active users and volume for each sign-up month cohort."""
    inputs = Inputs(spark, data_dir)
    return volume_reports.aggregate_by_cohort(
        inputs.priced_completed(), inputs.read("raw_users")
    )


COHORT_ACTIVITY_SQL = f"""{LAYER_CTES}, cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_id, {month("min(created_at)")} AS cohort_month FROM raw_users
          WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id)
)
SELECT cohort_month, {month()} AS month, cohort_size, count(DISTINCT user_id) AS active_users,
       {VOLUME_AGGREGATES}
FROM facts JOIN cohorts USING (user_id) WHERE transaction_date IS NOT NULL GROUP BY ALL"""
