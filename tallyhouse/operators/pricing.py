"""Price transactions in US dollars using staged candles.

Each method deduplicates the candles to one price per symbol and time bucket, then left equi-joins
on both. Duplicate candles therefore never add rows, and a skewed currency is spread across its
buckets. There is no broadcast hint: Spark auto-broadcasts the prices when they are small enough.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, to_date, when

from tallyhouse.functions.cleaning import base_currency, clean_currency_code, is_dollar
from tallyhouse.functions.periods import HOUR, floor_hour
from tallyhouse.operators.ordering import max_row_per_key, with_lead

RATE_COLUMN = "close_rate_to_usd"

PRICED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "source_currency",
    "source_amount",
    RATE_COLUMN,
    "amount_usd",
)

# Among duplicate candles, the one with the most trades is the latest snapshot.
_CANDLE_DEDUP_ORDER = ("num_trades", "close_price")


def get_hourly_closes(rates: DataFrame) -> DataFrame:
    """Deduplicate candles to one `close_price` and `num_trades` per `symbol` and `open_time`."""
    candles = rates.filter(col("open_time").isNotNull())
    closes = max_row_per_key(candles, ["symbol", "open_time"], _CANDLE_DEDUP_ORDER)
    return closes.select("symbol", "open_time", "close_price", "num_trades")


def get_latest_closes(rates: DataFrame) -> DataFrame:
    """Return the latest close per symbol, deduplicated as in `get_hourly_closes`."""
    candles = rates.filter(col("open_time").isNotNull())
    closes = max_row_per_key(candles, ["symbol"], ["open_time", *_CANDLE_DEDUP_ORDER])
    return closes.select("symbol", "open_time", "close_price", "num_trades")


def get_daily_closes(rates: DataFrame) -> DataFrame:
    """Return the last `close_price` per `symbol` and `day`, based on `close_time`."""
    candles = rates.filter(col("close_time").isNotNull()).withColumn(
        "day", to_date("close_time")
    )
    closes = max_row_per_key(
        candles, ["symbol", "day"], ["close_time", *_CANDLE_DEDUP_ORDER]
    )
    return closes.select("symbol", "day", "close_price")


def _join_rate(
    df: DataFrame, prices: DataFrame, currency: str, time_condition: Column, name: str
) -> DataFrame:
    """Add rate column `name`: 1 for dollars, else the `close_price` joined on currency and time."""
    # Join on base currency to avoid building a pair symbol for every transaction.
    base_code, code = col("_quoted"), col("_code")
    prices = prices.withColumn("_quoted", base_currency(col("symbol"))).filter(
        ~is_dollar(base_code)
    )
    normalized = df.withColumn("_code", clean_currency_code(currency))
    joined = normalized.join(
        prices.drop("symbol"), (code == base_code) & time_condition, "left"
    )
    rate = when(is_dollar(code), 1.0).otherwise(col("close_price"))
    return joined.withColumn(name, rate).drop("_code", "_quoted", "close_price")


def with_hourly_rate(
    df: DataFrame,
    closes: DataFrame,
    currency: str = "source_currency",
    time_col: str = "transaction_date",
    name: str = RATE_COLUMN,
) -> DataFrame:
    """Add the USD rate of `currency` for the hour of `time_col`, from `get_hourly_closes`."""
    prices = closes.select("symbol", col("open_time").alias("_hour"), "close_price")
    same_hour = floor_hour(time_col) == col("_hour")
    return _join_rate(df, prices, currency, same_hour, name).drop("_hour")


def with_daily_rate(
    df: DataFrame,
    closes: DataFrame,
    currency: str = "source_currency",
    time_col: str = "transaction_date",
    name: str = RATE_COLUMN,
) -> DataFrame:
    """Add the USD rate of `currency` for the day of `time_col`, from `get_daily_closes`."""
    prices = closes.withColumnRenamed("day", "_day")
    return _join_rate(
        df, prices, currency, to_date(time_col) == col("_day"), name
    ).drop("_day")


def with_usd_amount(df: DataFrame) -> DataFrame:
    """Add `amount_usd` as the source amount times the rate, or null if either is null."""
    return df.withColumn("amount_usd", col("source_amount") * col(RATE_COLUMN))


def with_transaction_date(transactions: DataFrame) -> DataFrame:
    """Rename `created_at` to `transaction_date`, the name used from the silver layer onward."""
    return transactions.withColumnRenamed("created_at", "transaction_date")


def price_hourly(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Price transactions at the close of their hour. This is the standard method."""
    df = with_transaction_date(transactions)
    return with_usd_amount(with_hourly_rate(df, get_hourly_closes(rates)))


def price_at_daily_close(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Price transactions at the last close of their day."""
    df = with_transaction_date(transactions)
    return with_usd_amount(with_daily_rate(df, get_daily_closes(rates)))


def price_as_of(
    transactions: DataFrame, rates: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Price transactions at the latest close as of their timestamp, if at most `max_age` old.

    Also adds the matched candle's `rate_close_time`. Each close is forward-filled over the hours
    in which it is the latest, so the as-of join is keyed by hour and needs no transaction sort.
    """
    candles = rates.filter(col("close_time").isNotNull())
    closes = max_row_per_key(candles, ["symbol", "close_time"], _CANDLE_DEDUP_ORDER)
    closes = with_lead(
        closes, "symbol", "close_time", {"next_close_time": "close_time"}
    )
    valid_until = least(
        col("close_time") + lit(max_age),
        col("next_close_time") - lit(timedelta(microseconds=1)),
    )
    hours = sequence(floor_hour("close_time"), floor_hour("_until"), lit(HOUR))
    prices = closes.withColumn("_until", valid_until).select(
        "symbol",
        "close_price",
        col("close_time").alias("rate_close_time"),
        "_until",
        explode(hours).alias("_hour"),
    )
    transaction_time = col("transaction_date")
    time_condition = (
        floor_hour(transaction_time) == col("_hour")
    ) & transaction_time.between(col("rate_close_time"), col("_until"))
    df = with_transaction_date(transactions)
    priced = _join_rate(df, prices, "source_currency", time_condition, RATE_COLUMN)
    return with_usd_amount(priced.drop("_hour", "_until"))
