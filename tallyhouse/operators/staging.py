"""Staging: drop raw rows with null keys, and standardize column names and types.

Extra columns, such as `loaded_at` or `extract_date`, pass through.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.cleaning import clean_level, finite_or_null
from tallyhouse.operators.ordering import max_row_per_key

# The non-key columns of a staged transaction.
TRANSACTION_DETAIL_COLUMNS = (
    "user_id",
    "source_currency",
    "destination_currency",
    "source_amount",
    "destination_amount",
    "created_at",
    "status",
)

# Sort order for selecting a user's latest record. Columns after the first are tiebreakers.
USER_RECENCY_COLUMNS = ("updated_at", "kyc_level", "created_at")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column so they do not corrupt sums."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})


def clean_users(raw_users: DataFrame) -> DataFrame:
    """Drop users with a null ID and normalize `kyc_level`."""
    valid_users = raw_users.filter(col("user_id").isNotNull())
    return valid_users.withColumn("kyc_level", clean_level("kyc_level"))


def cast_user_id_to_string(df: DataFrame) -> DataFrame:
    """Cast `user_id` to string, the type used in the published user and history tables."""
    return df.withColumn("user_id", col("user_id").cast("string"))


def stage_users(raw_users: DataFrame) -> DataFrame:
    """Apply `clean_users` and cast `user_id` to string. User operators accept either ID type."""
    return cast_user_id_to_string(clean_users(raw_users))


def stage_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Drop null IDs and rename `txn_id` to `transaction_id`, keeping duplicates and all statuses."""
    valid_transactions = raw_transactions.filter(col("txn_id").isNotNull())
    return nullify_non_finite(valid_transactions).withColumnRenamed(
        "txn_id", "transaction_id"
    )


def stage_rates(raw_rates: DataFrame) -> DataFrame:
    """Drop candles missing a symbol or close price, and apply the warehouse's column names."""
    valid_rates = nullify_non_finite(raw_rates).dropna(subset=["symbol", "close"])
    return valid_rates.select(
        "symbol",
        "open_time",
        "close_time",
        col("open").alias("open_price"),
        col("close").alias("close_price"),
        "volume",
        col("quote_asset_volume").alias("quote_volume"),
        "num_trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def get_latest_users(users: DataFrame) -> DataFrame:
    """Return each staged user's latest record, with the user's record count in `num_records`."""
    latest = max_row_per_key(
        users, ["user_id"], USER_RECENCY_COLUMNS, count("*").alias("num_records")
    )
    return latest.select(
        "user_id", "kyc_level", "created_at", "updated_at", "num_records"
    )


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return each staged transaction's last loaded version, breaking ties by highest detail values."""
    latest = max_row_per_key(
        transactions, ["transaction_id"], ["loaded_at", *TRANSACTION_DETAIL_COLUMNS]
    )
    return latest.select("transaction_id", *TRANSACTION_DETAIL_COLUMNS, "loaded_at")
