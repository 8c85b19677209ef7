"""Queries that enrich transactions with a KYC level, a USD amount, or both."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import pricing
from tallyhouse.operators.audits import compare_pricing_methods
from tallyhouse.operators.enrichment import LEVEL_COLUMN, with_current_level
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    CANDLE_DEDUP_ORDER,
    ENRICHED_COLUMNS,
    IS_COMPLETED,
    LAYER_CTES,
    month,
)

_IDENTITY = ("transaction_id", "user_id", "transaction_date")


def kyc_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's KYC level as of the transaction time."""
    return (
        Inputs(spark, data_dir)
        .levelled()
        .select(*_IDENTITY, LEVEL_COLUMN, "kyc_valid_from")
    )


KYC_AT_TRANSACTION_SQL = f"""{LAYER_CTES}
SELECT transaction_id, user_id, transaction_date, kyc_level_at_transaction, kyc_valid_from
FROM enriched"""


def kyc_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's current KYC level."""
    inputs = Inputs(spark, data_dir)
    return with_current_level(inputs.dated().select(*_IDENTITY), inputs.history())


KYC_CURRENT_SQL = f"""{LAYER_CTES}
SELECT transaction_id, t.user_id, transaction_date, kyc_level AS current_kyc_level,
       valid_from AS kyc_valid_from
FROM coded t LEFT JOIN history h ON h.user_id = CAST(t.user_id AS VARCHAR) AND valid_to IS NULL"""


def rate_join_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each transaction at the close of the hourly candle covering its timestamp."""
    inputs = Inputs(spark, data_dir)
    priced = pricing.price_hourly(inputs.transactions(), inputs.rates())
    return priced.select(*pricing.PRICED_COLUMNS)


RATE_JOIN_HOURLY_SQL = f"""{LAYER_CTES}
SELECT transaction_id, transaction_date, source_currency, source_amount, close_rate_to_usd,
       amount_usd
FROM priced"""


def rate_join_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each transaction with an as-of join to the last closed candle, avoiding look-ahead."""
    inputs = Inputs(spark, data_dir)
    priced = pricing.price_as_of(inputs.transactions(), inputs.rates())
    return priced.select(*pricing.PRICED_COLUMNS, "rate_close_time")


_PRICED_AS_OF = f"""closed AS (
    SELECT symbol, close_time, close_price FROM rates WHERE close_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, close_time ORDER BY {CANDLE_DEDUP_ORDER}) = 1
), priced_as_of AS (
    SELECT priced.*, code IN ('USD', 'USDT') AS is_dollar,
           close_time >= transaction_date - INTERVAL 24 HOUR AS is_recent,
           CASE WHEN is_dollar THEN 1 WHEN is_recent THEN close_price END AS as_of_rate,
           CASE WHEN is_recent AND NOT is_dollar THEN close_time END AS rate_close_time
    FROM priced ASOF LEFT JOIN closed ON symbol = code || 'USDT' AND close_time <= transaction_date
)"""
RATE_JOIN_ASOF_SQL = f"""{LAYER_CTES}, {_PRICED_AS_OF}
SELECT transaction_id, transaction_date, source_currency, source_amount,
       as_of_rate AS close_rate_to_usd, source_amount * as_of_rate AS amount_usd, rate_close_time
FROM priced_as_of"""


def rate_join_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each transaction at the last close of its day."""
    inputs = Inputs(spark, data_dir)
    priced = pricing.price_at_daily_close(inputs.transactions(), inputs.rates())
    return priced.select(*pricing.PRICED_COLUMNS)


RATE_JOIN_DAILY_CLOSE_SQL = f"""{LAYER_CTES}
SELECT transaction_id, transaction_date, source_currency, source_amount,
       CASE WHEN code IN ('USD', 'USDT') THEN 1 ELSE close_price END AS close_rate_to_usd,
       source_amount * close_rate_to_usd AS amount_usd
FROM coded
LEFT JOIN daily_closes ON symbol = code || 'USDT' AND day = CAST(transaction_date AS DATE)"""


def pricing_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volume across the three pricing methods."""
    inputs = Inputs(spark, data_dir)
    return compare_pricing_methods(inputs.transactions(), inputs.rates())


PRICING_METHOD_COMPARISON_SQL = f"""{LAYER_CTES}, {_PRICED_AS_OF}, valued AS (
    SELECT transaction_date, amount_usd AS hourly, source_amount * as_of_rate AS as_of,
           source_amount * if(is_dollar, 1, close_price) AS daily
    FROM priced_as_of
    LEFT JOIN daily_closes ON symbol = code || 'USDT' AND day = CAST(transaction_date AS DATE)
    WHERE {IS_COMPLETED}
)
SELECT {month()} AS month, count(*) AS num_transactions, count(hourly) AS hourly_priced,
       sum(hourly) AS hourly_usd, count(as_of) AS as_of_priced, sum(as_of) AS as_of_usd,
       count(daily) AS daily_close_priced, sum(daily) AS daily_close_usd
FROM valued GROUP BY 1"""


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one silver row per transaction, with its USD amount and point-in-time KYC level."""
    return Inputs(spark, data_dir).enriched()


ENRICH_TRANSACTIONS_SQL = f"{LAYER_CTES} SELECT {ENRICHED_COLUMNS} FROM enriched"
