"""Queries that build the KYC history and report on it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import enrichment, kyc_reports
from tallyhouse.plans.dimensions import snapshot_export, snapshot_extracts
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    CLEAN_STATUS,
    LAYER_CTES,
    USER_DEDUP_ORDER,
    VOLUME_AGGREGATES,
    month,
)

LOOK_BACK_TO = datetime(2024, 1, 1, tzinfo=UTC)


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user extract into the SCD2 history table in order and return the result."""
    inputs = Inputs(spark, data_dir)
    history_table = inputs.history_table()
    snapshot_extracts(history_table, inputs.extracts())
    return history_table.read()


SCD2_SNAPSHOT_SQL = f"{LAYER_CTES} SELECT * FROM snapshotted"


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD2 history from all extracts, including out-of-order versions."""
    return Inputs(spark, data_dir).history()


SCD2_BACKFILL_SQL = f"{LAYER_CTES} SELECT * FROM history"


def scd2_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current user export into the history and return each version with its action."""
    inputs = Inputs(spark, data_dir)
    history_table = inputs.history_table()
    history_table.replace(inputs.history())
    return snapshot_export(history_table, inputs.users())


MERGED_HISTORY = f"""accepted AS (
    SELECT * FROM (SELECT * FROM users WHERE updated_at IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY user_id
                                              ORDER BY {USER_DEDUP_ORDER}) = 1) u
    WHERE NOT EXISTS (SELECT 1 FROM history h
                      WHERE h.user_id = u.user_id AND h.updated_at >= u.updated_at)
), merged AS (
    SELECT h.* EXCLUDE (valid_to), coalesce(valid_to, a.updated_at) AS valid_to,
           if(a.user_id IS NULL, 'kept', 'closed') AS action
    FROM history h LEFT JOIN accepted a ON a.user_id = if(h.valid_to IS NULL, h.user_id, NULL)
    UNION ALL
    SELECT *, updated_at, NULL, 'inserted' FROM accepted
)"""
SCD2_MERGE_CURRENT_SQL = f"{LAYER_CTES}, {MERGED_HISTORY} SELECT * FROM merged"


def kyc_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = LOOK_BACK_TO
) -> DataFrame:
    """Return each user's KYC level at `as_of` and their current level."""
    return kyc_reports.get_levels_as_of(Inputs(spark, data_dir).history(), as_of)


KYC_AS_OF_SQL = f"""{LAYER_CTES}
SELECT user_id, past.kyc_level AS kyc_level_as_of, past.valid_from, past.valid_to,
       latest.kyc_level AS current_kyc_level,
       (SELECT count(*) FROM history h
        WHERE h.user_id = past.user_id AND h.valid_from > '2024-01-01') AS num_later_versions
FROM history past JOIN history latest USING (user_id)
WHERE past.valid_from <= '2024-01-01' AND coalesce(past.valid_to, 'infinity') > '2024-01-01'
  AND latest.valid_to IS NULL"""


def kyc_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly KYC level transitions and the average time at the previous level."""
    return kyc_reports.summarize_level_transitions(Inputs(spark, data_dir).history())


KYC_TRANSITIONS_SQL = f"""{LAYER_CTES}, runs AS (
    SELECT user_id, valid_from, kyc_level AS to_level,
           lag(kyc_level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level
    FROM history WHERE kyc_level IN ('L0', 'L1', 'L2')
    QUALIFY from_level IS DISTINCT FROM to_level
), moves AS (
    SELECT *, lag(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS since FROM runs
)
SELECT {month("valid_from")} AS month, from_level, to_level, count(*) AS num_moves,
       count(DISTINCT user_id) AS num_users,
       avg((epoch_us(valid_from) - epoch_us(since)) / 86400e6) AS avg_days_waited
FROM moves WHERE from_level IS NOT NULL GROUP BY ALL"""


def kyc_population_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per KYC level at the start of each day in the extracts' date range."""
    inputs = Inputs(spark, data_dir)
    date_range = (
        inputs.read("user_extracts")
        .agg(F.min("extract_date"), F.max("extract_date"))
        .first()
    )
    return kyc_reports.count_daily_users_by_level(inputs.history(), *date_range)


KYC_POPULATION_DAILY_SQL = f"""{LAYER_CTES}, midnights AS (
    SELECT unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)) AS midnight
    FROM user_extracts
)
SELECT CAST(midnight AS DATE) AS day, kyc_level, count(*) AS num_users
FROM midnights
JOIN history ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
GROUP BY ALL"""


def kyc_then_vs_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume reattributed by using current instead of point-in-time KYC levels."""
    inputs = Inputs(spark, data_dir)
    history = inputs.stored_history()
    facts = enrichment.with_level_at_transaction(inputs.priced_completed(), history)
    return kyc_reports.compare_historical_to_current_levels(facts, history)


KYC_THEN_VS_NOW_SQL = f"""{LAYER_CTES}
SELECT kyc_level_at_transaction, kyc_level AS current_kyc_level,
       count(DISTINCT f.user_id) AS num_users, {VOLUME_AGGREGATES}
FROM facts f
LEFT JOIN history h ON h.user_id = CAST(f.user_id AS VARCHAR) AND valid_to IS NULL
GROUP BY ALL"""


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts and cancellation rates by month and point-in-time KYC level."""
    return kyc_reports.compute_outcome_rates(Inputs(spark, data_dir).levelled())


CANCELLATION_RATES_SQL = f"""{LAYER_CTES}
SELECT {month()} AS month, kyc_level_at_transaction,
       count(*) FILTER ({CLEAN_STATUS} = 'completed') AS num_completed,
       count(*) FILTER ({CLEAN_STATUS} = 'canceled') AS num_canceled,
       count(*) FILTER ({CLEAN_STATUS} = 'canceled_by_system') AS num_canceled_by_system,
       count(*) - num_completed - num_canceled - num_canceled_by_system AS num_other,
       (num_canceled + num_canceled_by_system) / count(*) AS cancel_rate
FROM enriched GROUP BY 1, 2"""


def kyc_upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a user's completed transactions in the 30 days before and after each KYC upgrade."""
    inputs = Inputs(spark, data_dir)
    return kyc_reports.compute_upgrade_effect(
        inputs.priced_completed(), inputs.history()
    )


KYC_UPGRADE_EFFECT_SQL = f"""{LAYER_CTES}, upgrades AS (
    SELECT user_id, valid_from AS upgraded_at,
           lag(kyc_level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level,
           kyc_level AS to_level
    FROM history
    QUALIFY from_level IN ('L0', 'L1') AND to_level IN ('L1', 'L2') AND from_level < to_level
)
SELECT u.*, count(*) FILTER (transaction_date < upgraded_at) AS count_before,
       count(*) FILTER (transaction_date >= upgraded_at) AS count_after,
       sum(amount_usd) FILTER (transaction_date < upgraded_at) AS usd_before,
       sum(amount_usd) FILTER (transaction_date >= upgraded_at) AS usd_after
FROM upgrades u
LEFT JOIN facts f ON CAST(f.user_id AS VARCHAR) = u.user_id
    AND transaction_date >= upgraded_at - INTERVAL 720 HOUR
    AND transaction_date < upgraded_at + INTERVAL 720 HOUR
GROUP BY ALL"""
