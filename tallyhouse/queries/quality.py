"""Queries that run data quality checks on the inputs and audit the reported volume."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.cleaning import STATUSES
from tallyhouse.operators import audits, checks
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    IS_COMPLETED,
    TRANSACTION_DEDUP_ORDER,
    LAYER_CTES,
    code,
    finite_or_null_sql,
    month,
)

FRESHNESS_CHECKED_AT = datetime(2024, 7, 1, tzinfo=UTC)


def _union_findings(**findings: DataFrame) -> DataFrame:
    """Union the findings of two tables, adding `table_name` as the first column."""
    first, second = (
        df.select(lit(name).alias("table_name"), "*") for name, df in findings.items()
    )
    return first.unionByName(second, allowMissingColumns=True)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null transaction ID, user ID or KYC level."""
    read_table = Inputs(spark, data_dir).read
    return _union_findings(
        raw_transactions=checks.find_missing_values(
            read_table("raw_transactions"), ["txn_id", "user_id"]
        ),
        raw_users=checks.find_missing_values(
            read_table("raw_users"), ["user_id", "kyc_level"]
        ),
    ).select("table_name", "column_name", "txn_id", "user_id", "created_at")


CHECK_NOT_NULL_SQL = """
SELECT 'raw_transactions' AS table_name, 'txn_id' AS column_name, txn_id, user_id, created_at
FROM raw_transactions WHERE txn_id IS NULL
UNION ALL SELECT 'raw_transactions', 'user_id', txn_id, user_id, created_at
FROM raw_transactions WHERE user_id IS NULL
UNION ALL SELECT 'raw_users', 'user_id', NULL, user_id, created_at
FROM raw_users WHERE user_id IS NULL
UNION ALL SELECT 'raw_users', 'kyc_level', NULL, user_id, created_at
FROM raw_users WHERE kyc_level IS NULL"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction IDs and user IDs."""
    read_table = Inputs(spark, data_dir).read
    return _union_findings(
        raw_transactions=checks.find_duplicate_values(
            read_table("raw_transactions"), "txn_id"
        ),
        raw_users=checks.find_duplicate_values(read_table("raw_users"), "user_id"),
    )


CHECK_UNIQUE_SQL = """
SELECT table_name, unique_field, count(*) AS n_records
FROM (SELECT 'raw_transactions' AS table_name, txn_id AS unique_field FROM raw_transactions
      UNION ALL SELECT 'raw_users', user_id FROM raw_users)
WHERE unique_field IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each status that does not exactly match an accepted value."""
    return checks.find_unaccepted_values(
        Inputs(spark, data_dir).transactions(), "status", STATUSES
    )


CHECK_ACCEPTED_VALUES_SQL = f"""{LAYER_CTES}
SELECT status AS value_field, count(*) AS n_records FROM transactions
WHERE status NOT IN ('completed', 'canceled', 'canceled_by_system') GROUP BY status"""


def check_user_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose user is missing from the KYC history."""
    inputs = Inputs(spark, data_dir)
    unmatched = checks.find_unknown_users(
        inputs.transactions(), inputs.read("user_extracts")
    )
    return unmatched.select("transaction_id", "user_id", "created_at", "status")


CHECK_USER_RELATIONSHIP_SQL = f"""{LAYER_CTES}
SELECT transaction_id, user_id, created_at, status FROM transactions
WHERE user_id IS NOT NULL AND CAST(user_id AS VARCHAR) NOT IN (SELECT user_id FROM history)"""


def check_currency_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose source currency is missing from the rates table."""
    inputs = Inputs(spark, data_dir)
    unmatched = checks.find_currencies_without_rates(
        inputs.transactions(), inputs.rates()
    )
    return unmatched.select(
        "transaction_id", "source_currency", "expected_symbol", "created_at"
    )


CHECK_CURRENCY_RELATIONSHIP_SQL = f"""{LAYER_CTES}
SELECT transaction_id, source_currency, code || 'USDT' AS expected_symbol,
       transaction_date AS created_at
FROM coded
WHERE code NOT IN ('USD', 'USDT') AND code || 'USDT' NOT IN (SELECT symbol FROM rates)"""


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Report the age of each symbol's latest rate at `as_of`, flagging those over a day old."""
    return checks.check_rate_freshness(Inputs(spark, data_dir).read("raw_rates"), as_of)


CHECK_FRESHNESS_SQL = """
SELECT symbol, max(close_time) FILTER (isfinite(close)) AS last_close_time,
       (epoch_us(TIMESTAMP '2024-07-01') - epoch_us(last_close_time)) / 1e6 AS age_seconds,
       coalesce(age_seconds > 86400, true) AS is_stale
FROM raw_rates WHERE symbol IS NOT NULL GROUP BY symbol"""


def check_kyc_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose KYC level is null or is not L0, L1 or L2."""
    return checks.find_invalid_levels(Inputs(spark, data_dir).users()).drop(
        "created_at"
    )


CHECK_KYC_LEVELS_SQL = f"""{LAYER_CTES}
SELECT user_id, kyc_level, updated_at, if(kyc_level IS NULL, 'missing', 'invalid') AS problem
FROM users WHERE coalesce(kyc_level, '') NOT IN ('L0', 'L1', 'L2')"""


def check_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw candles per symbol that are duplicated, inconsistent or invalid for pricing."""
    return checks.count_candle_defects(Inputs(spark, data_dir).read("raw_rates"))


CHECK_CANDLES_SQL = f"""
WITH candles AS (
    SELECT symbol, open_time, {finite_or_null_sql("open")} AS o, {finite_or_null_sql("high")} AS h, {finite_or_null_sql("low")} AS l,
           {finite_or_null_sql("close")} AS c
    FROM raw_rates
), compared AS (
    SELECT *, count(*) OVER same_time AS copies, count(DISTINCT c) OVER same_time AS closes
    FROM candles WINDOW same_time AS (PARTITION BY symbol, open_time)
)
SELECT symbol, count(*) AS num_rows, count(*) - count(c) AS num_no_close,
       count(*) FILTER (c <= 0) AS num_nonpositive,
       count(*) FILTER (o > h OR o < l OR c > h OR c < l) AS num_out_of_range,
       count(*) - count(*) FILTER (open_time = date_trunc('hour', open_time)) AS num_off_hour,
       count(DISTINCT open_time) FILTER (copies > 1) AS num_repeated_times,
       count(DISTINCT open_time) FILTER (closes > 1) AS num_conflicting_times
FROM compared GROUP BY symbol"""


def check_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes between consecutive extracts that a timestamp-based snapshot silently misses."""
    inputs = Inputs(spark, data_dir)
    return checks.find_untracked_changes(
        inputs.extracts(), inputs.read("user_extracts")
    )


CHECK_EXTRACT_CHANGES_SQL = f"""{LAYER_CTES}, successions AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM user_extracts GROUP BY extract_date
)
SELECT a.user_id, next_date AS extract_date,
       CASE WHEN b.user_id IS NULL THEN 'vanished'
            WHEN b.updated_at < a.updated_at THEN 'time_went_back'
            WHEN b.updated_at = a.updated_at AND b.kyc_level IS DISTINCT FROM a.kyc_level
            THEN 'silent_change' END AS problem,
       a.kyc_level AS old_level, b.kyc_level AS new_level, a.updated_at AS old_updated_at,
       b.updated_at AS new_updated_at
FROM extract_states a JOIN successions USING (extract_date)
LEFT JOIN extract_states b ON b.user_id = a.user_id AND b.extract_date = next_date
WHERE next_date IS NOT NULL AND problem IS NOT NULL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw transaction rows against the reported volume, with exclusion reasons."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile(inputs.read("raw_transactions"), inputs.rates())


LAYER_RECONCILIATION_SQL = f"""{LAYER_CTES}, outcomes AS (
    SELECT transaction_date, amount_usd,
           CASE WHEN ({IS_COMPLETED}) IS NOT TRUE THEN 'not_completed'
                WHEN source_amount IS NULL THEN 'no_amount'
                WHEN close_rate_to_usd IS NOT NULL THEN 'priced'
                WHEN code IS NULL OR code = '' THEN 'no_currency'
                WHEN transaction_date IS NULL THEN 'no_time' ELSE 'no_rate' END AS outcome
    FROM priced
    UNION ALL SELECT created_at, NULL, 'no_id' FROM raw_transactions WHERE txn_id IS NULL
)
SELECT {month()} AS month, outcome, count(*) AS num_rows,
       sum(amount_usd) FILTER (outcome = 'priced') AS total_amount_usd
FROM outcomes GROUP BY ALL"""


def volume_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume known at month end with final volume after late arrivals and corrections."""
    inputs = Inputs(spark, data_dir)
    return audits.compare_reported_to_final(inputs.transactions(), inputs.rates())


VOLUME_AS_REPORTED_SQL = f"""{LAYER_CTES}, months AS (
    SELECT DISTINCT {month()} AS month FROM priced WHERE transaction_date IS NOT NULL
), states AS (
    SELECT * FROM months, (VALUES (true), (false)) kinds(is_final), priced
    WHERE is_final OR loaded_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, is_final, transaction_id
                               ORDER BY {TRANSACTION_DEDUP_ORDER}) = 1
)
SELECT month, count(*) FILTER (NOT is_final) AS reported_count,
       count(*) FILTER (is_final) AS final_count,
       sum(amount_usd) FILTER (NOT is_final) AS reported_usd,
       sum(amount_usd) FILTER (is_final) AS final_usd
FROM months
LEFT JOIN (SELECT * FROM states WHERE {IS_COMPLETED} AND {month()} = month) USING (month)
GROUP BY month"""


def off_market_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions whose source and destination USD values differ by over 10%."""
    inputs = Inputs(spark, data_dir)
    return audits.find_off_market_transactions(inputs.transactions(), inputs.rates())


OFF_MARKET_TRANSACTIONS_SQL = f"""{LAYER_CTES}
SELECT transaction_id, user_id, transaction_date, source_currency, destination_currency,
       amount_usd AS source_usd,
       destination_amount * if(received IN ('USD', 'USDT'), 1, close_price) AS destination_usd,
       destination_usd / nullif(source_usd, 0) AS value_ratio
FROM (SELECT *, {code("destination_currency")} AS received FROM priced WHERE {IS_COMPLETED})
LEFT JOIN closes ON symbol = received || 'USDT' AND open_time = date_trunc('hour', transaction_date)
WHERE source_usd > 0 AND destination_usd > 0 AND round(value_ratio, 9) NOT BETWEEN 0.9 AND 1.1"""
