"""Decode hourly candles, merge revisions and roll up to daily candles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from tallyhouse.functions.parsing import json_rows, parse_as, parse_epoch_millis
from tallyhouse.operators.ordering import max_row_per_key
from tallyhouse.operators.staging import nullify_non_finite
from tallyhouse.schemas import CANDLE_SCHEMA


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's JSON `body` into one typed row per candle. Invalid values become null."""

    def parse_field(index: int, field: StructField) -> Column:
        raw_value = get("candle", index)
        if field.name == "ignore":
            return raw_value
        if field.dataType == TimestampType():
            return parse_epoch_millis(raw_value)
        return parse_as(raw_value, field.dataType)

    candles = pages.select("symbol", explode(json_rows(col("body"))).alias("candle"))
    return candles.select(
        "symbol",
        *(
            parse_field(index, field).alias(field.name)
            for index, field in enumerate(CANDLE_SCHEMA.fields[1:])
        ),
    )


def merge_closes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert hourly closes by symbol and hour. Incoming rows always take precedence.

    `action` is 'inserted', 'updated' if the close or its trade count changed, or 'kept'.
    """
    join_keys = ["symbol", "open_time"]
    close = struct("close_price", "num_trades")
    joined = existing.select(*join_keys, close.alias("old")).join(
        incoming.select(*join_keys, close.alias("new")), join_keys, "full"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    return joined.withColumn("close", coalesce(new, old)).select(
        *join_keys, "close.*", action.alias("action")
    )


def roll_up_to_days(raw_rates: DataFrame) -> DataFrame:
    """Compute daily OHLCV and volume-weighted average price (VWAP) for each symbol."""
    valid_rates = nullify_non_finite(raw_rates).dropna(
        subset=["symbol", "open_time", "close"]
    )
    order_by = [
        "num_trades",
        "close",
        "volume",
        "quote_asset_volume",
        "open",
        "high",
        "low",
    ]
    candles = max_row_per_key(valid_rates, ["symbol", "open_time"], order_by)
    volume = col("volume")
    quote_volume = col("quote_asset_volume")
    has_volume = (volume > 0) & (quote_volume > 0)
    return candles.groupBy("symbol", to_date("open_time").alias("day")).agg(
        count("*").alias("num_candles"),
        min_by("open", "open_time").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("close", "open_time").alias("close_price"),
        F.sum(volume).alias("volume"),
        (F.sum(when(has_volume, quote_volume)) / F.sum(when(has_volume, volume))).alias(
            "vwap"
        ),
    )
