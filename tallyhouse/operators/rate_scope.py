"""Determine which candles are required to price transactions, and which are still missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from tallyhouse.functions.cleaning import (
    clean_currency_code,
    finite_or_null,
    is_dollar,
    pair_symbol,
)
from tallyhouse.functions.periods import (
    HOUR,
    HOUR_MS,
    ceil_hour,
    floor_hour,
    seconds_between,
)
from tallyhouse.operators.pricing import RATE_COLUMN
from tallyhouse.sources.rate_client import CANDLE_MINUTES, CANDLES_PER_PAGE

SIDES = ("source", "destination")


def get_distinct_currencies(
    transactions: DataFrame, side: str = "destination"
) -> DataFrame:
    """Return the distinct non-null `currency` values for one side, without normalizing them."""
    return (
        transactions.select(col(f"{side}_currency").alias("currency"))
        .dropna()
        .distinct()
    )


def get_required_symbols(
    transactions: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return each `currency` that needs a rate, its `symbol` and an `as_<side>` flag per side."""
    currency_cols = {side: col(f"{side}_currency") for side in sides}
    side_structs = [
        struct(column.alias("spelling"), lit(side).alias("side"))
        for side, column in currency_cols.items()
    ]
    # Deduplicate first so that normalization runs on distinct values, not on every transaction.
    distinct_currencies = transactions.select(*currency_cols.values()).distinct()
    raw_codes = distinct_currencies.select(inline(array(*side_structs)))
    codes = raw_codes.groupBy(clean_currency_code("spelling").alias("currency")).agg(
        *(bool_or(col("side") == side).alias(f"as_{side}") for side in sides)
    )
    currency = col("currency")
    return codes.filter((currency != "") & ~is_dollar(currency)).select(
        currency,
        pair_symbol(currency).alias("symbol"),
        *(f"as_{side}" for side in sides),
    )


def get_hour_aligned_range(transactions: DataFrame) -> DataFrame:
    """Return one row with the hour-aligned transaction range, as timestamps and epoch millis."""
    bounds = transactions.agg(
        floor_hour(F.min("created_at")).alias("start_time"),
        ceil_hour(F.max("created_at")).alias("end_time"),
    )
    return bounds.withColumns(
        {"start_ms": unix_millis("start_time"), "end_ms": unix_millis("end_time")}
    )


def build_download_scope(
    transactions: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Return each required `symbol` with its inclusive download range, `start_ms` to `end_ms`."""
    start_ms, end_ms = (
        get_hour_aligned_range(transactions).select("start_ms", "end_ms").first()
    )
    scope = get_required_symbols(transactions, sides).select(
        "symbol",
        lit(start_ms).cast("long").alias("start_ms"),
        lit(end_ms).cast("long").alias("end_ms"),
    )
    return scope.filter(col("start_ms").isNotNull())


def plan_pages(scope: DataFrame, interval: str = "1h") -> DataFrame:
    """Split each symbol's range into non-overlapping pages that can be requested in any order."""
    page_ms = CANDLES_PER_PAGE * CANDLE_MINUTES[interval] * HOUR_MS // 60
    page_starts = sequence("start_ms", "end_ms", lit(page_ms).cast("long"))
    pages = scope.select(
        "symbol", "end_ms", posexplode(page_starts).alias("index", "start_ms")
    )
    end_ms = least(col("start_ms") + (page_ms - 1), col("end_ms"))
    return pages.select(
        "symbol",
        (col("index") + 1).alias("page_no"),
        "start_ms",
        end_ms.alias("end_ms"),
        (floor((end_ms - col("start_ms")) / HOUR_MS) + 1)
        .cast("int")
        .alias("num_hours"),
    )


def find_rate_gaps(facts: DataFrame) -> DataFrame:
    """Return facts that have no rate, with the `symbol` and `open_time` of the required candle."""
    code = clean_currency_code("source_currency")
    unpriced = facts.filter(col(RATE_COLUMN).isNull() & (code != "")).dropna(
        subset="transaction_date"
    )
    candle_keys = {
        "symbol": pair_symbol(code),
        "open_time": floor_hour("transaction_date"),
    }
    return unpriced.withColumns(candle_keys)


def build_scope_for_hours(hours: DataFrame) -> DataFrame:
    """Build download ranges of at most one page each, covering the (`symbol`, `open_time`) rows."""
    open_ms = unix_millis("open_time")
    pages = hours.groupBy(
        "symbol", floor(open_ms / (CANDLES_PER_PAGE * HOUR_MS)).alias("page")
    )
    return pages.agg(
        F.min(open_ms).alias("start_ms"), F.max(open_ms).alias("end_ms")
    ).drop("page")


def find_missing_candle_ranges(
    raw_transactions: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Find each symbol's hour ranges with no valid candle, and count the transactions in each.

    The search spans the hours from the first transaction to the last. Gaps are derived from
    consecutive candles, so no full hourly spine is built, however far an outlier extends the range.
    """
    bounds = raw_transactions.agg(
        *(
            unix_micros(floor_hour(agg_func("created_at")))
            for agg_func in (F.min, F.max)
        )
    ).first()
    start_hour, end_hour = (
        timestamp_micros(lit(bound).cast("long")) for bound in bounds
    )
    one_hour = lit(HOUR)

    # There is at most one row per symbol and hour, so the time range bounds each window partition.
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    last_candle_hour = F.max(when(col("has_candle"), col("hour"))).over(symbol_window)
    unpriced_counts = (
        _get_candle_or_trade_hours(raw_transactions, raw_rates, start_hour, end_hour)
        .select("symbol", last_candle_hour.alias("hour"), "num_unpriced")
        .dropna(subset="hour")
        .groupBy("symbol", "hour")
        .agg(F.sum("num_unpriced").alias("num_transactions"))
    )
    gaps = unpriced_counts.withColumns(
        {
            "first_hour": col("hour") + one_hour,
            "last_hour": coalesce(
                lead("hour").over(symbol_window) - one_hour, end_hour
            ),
        }
    )
    num_hours = seconds_between("first_hour", "last_hour") / HOUR.total_seconds() + 1
    return gaps.filter(col("first_hour") <= col("last_hour")).select(
        "symbol",
        "first_hour",
        "last_hour",
        num_hours.cast("long").alias("num_hours"),
        "num_transactions",
    )


def _get_candle_or_trade_hours(
    raw_transactions: DataFrame,
    raw_rates: DataFrame,
    start_hour: Column,
    end_hour: Column,
) -> DataFrame:
    """Return `has_candle` and `num_unpriced` for each symbol and hour with a candle or a trade.

    Every symbol in `raw_rates` also gets a sentinel candle one hour before `start_hour`, so a gap
    at the start of the range needs no special handling.
    """
    open_time = col("open_time")
    is_valid = (
        finite_or_null(col("close")).isNotNull()
        & (open_time == floor_hour(open_time))
        & open_time.between(start_hour, end_hour)
    )
    candle_hours = array_compact(
        array(start_hour - lit(HOUR), when(is_valid, open_time))
    )
    candles = raw_rates.filter(col("symbol").isNotNull()).select(
        "symbol", explode(candle_hours).alias("hour"), lit(True).alias("is_candle")
    )
    trades = raw_transactions.dropna(
        subset=["txn_id", "source_currency", "created_at"]
    ).select(
        pair_symbol(clean_currency_code("source_currency")).alias("symbol"),
        floor_hour("created_at").alias("hour"),
        lit(False).alias("is_candle"),
    )
    has_candle = bool_or("is_candle")
    return (
        candles.unionByName(trades)
        .groupBy("symbol", "hour")
        .agg(
            has_candle.alias("has_candle"),
            when(has_candle, 0).otherwise(count("*")).alias("num_unpriced"),
        )
    )
