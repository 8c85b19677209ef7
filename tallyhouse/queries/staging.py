"""Queries that clean and deduplicate the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.staging import get_latest_transactions, get_latest_users
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    TRANSACTION_DEDUP_ORDER,
    LAYER_CTES,
    USER_DEDUP_ORDER,
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw users as a quick check that a load worked."""
    return Inputs(spark, data_dir).read("raw_users").limit(10)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a non-null ID, casting the ID to string and normalizing the KYC level."""
    return Inputs(spark, data_dir).users()


STAGE_USERS_SQL = f"{LAYER_CTES} SELECT * FROM users"


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a non-null ID, replacing NaN and infinite amounts with null."""
    return Inputs(spark, data_dir).transactions().drop("loaded_at")


STAGE_TRANSACTIONS_SQL = f"{LAYER_CTES} SELECT * EXCLUDE (loaded_at) FROM transactions"


def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles with a symbol and a finite close price, using the warehouse's column names."""
    return Inputs(spark, data_dir).rates()


STAGE_RATES_SQL = f"{LAYER_CTES} SELECT * EXCLUDE (high, low) FROM rates"


def dedup_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest record and record count in the current export."""
    return get_latest_users(Inputs(spark, data_dir).users())


DEDUP_LATEST_USERS_SQL = f"""{LAYER_CTES}
SELECT *, count(*) OVER (PARTITION BY user_id) AS num_records FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {USER_DEDUP_ORDER}) = 1"""


def dedup_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest loaded version, dropping duplicate and superseded rows."""
    return get_latest_transactions(Inputs(spark, data_dir).transactions())


DEDUP_LATEST_TRANSACTIONS_SQL = f"""{LAYER_CTES}
SELECT transaction_id, user_id, source_currency, destination_currency, source_amount,
       destination_amount, transaction_date AS created_at, status, loaded_at
FROM coded
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {TRANSACTION_DEDUP_ORDER}) = 1"""
