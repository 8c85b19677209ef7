"""Approximate reports. Each task aggregates its rows into fixed-size sketches, so shuffle size
does not grow with the number of users or transactions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.periods import explode_grains, period_start, seconds_between
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.volume_reports import fill_missing_days

# 2^15 registers: 32 kB at most per sketch, with a standard error of about 0.6 percent.
_HLL_LG_CONFIG_K = 15

# Quantiles have a relative rank error of at most 1/5000.
_QUANTILE_ACCURACY = 5000

_SECONDS_PER_DAY = 86_400


def _drop_null_user_or_date(transactions: DataFrame) -> DataFrame:
    return transactions.dropna(subset=["user_id", "transaction_date"])


def _build_daily_user_sketches(transactions: DataFrame, *keys: str) -> DataFrame:
    return (
        _drop_null_user_or_date(transactions)
        .groupBy(to_date("transaction_date").alias("day"), *keys)
        .agg(
            count("*").alias("num_transactions"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def _estimate_distinct_users(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def estimate_active_users(transactions: DataFrame) -> DataFrame:
    """Estimate distinct users per level and day, month and quarter from daily HLL sketches."""
    daily_sketches = _build_daily_user_sketches(transactions, LEVEL_COLUMN)
    return (
        daily_sketches.select(
            explode_grains("day"), LEVEL_COLUMN, "num_transactions", "users"
        )
        .groupBy("grain", "period_start", LEVEL_COLUMN)
        .agg(
            F.sum("num_transactions").alias("num_transactions"),
            _estimate_distinct_users(col("users")).alias("approx_users"),
        )
    )


def estimate_rolling_active_users(
    transactions: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct users over rolling windows of `window_days` days ending on each day."""
    daily_sketches = fill_missing_days(_build_daily_user_sketches(transactions))
    age = col("age")
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        _estimate_distinct_users(when(age < num_days, col("users"))).alias(
            f"approx_users_{num_days}d"
        )
        for num_days in window_days
    ]
    daily_count = F.sum(when(age == 0, coalesce("num_transactions", lit(0))))
    totals = exploded.groupBy(date_add("day", age).alias("day")).agg(
        daily_count.alias("num_transactions"), *estimates
    )
    # Drop days past the end of the series, which are the only ones with a null count.
    return totals.filter(col("num_transactions").isNotNull())


def _quantile_columns(value_col: str, unit: str, *percentiles: int) -> list[Column]:
    """Build percentile columns such as `p50_<unit>`. Spark computes their shared sketch once."""
    quantiles = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{pct}_{unit}")
        for index, pct in enumerate(percentiles)
    ]


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 USD amounts of priced facts per month and level."""
    return (
        facts.filter(col("amount_usd").isNotNull())
        .groupBy(period_start("transaction_date", "month").alias("month"), LEVEL_COLUMN)
        .agg(
            count("*").alias("num_priced"),
            *_quantile_columns("amount_usd", "usd", 50, 90, 99),
        )
    )


def estimate_load_delays(raw_transactions: DataFrame) -> DataFrame:
    """Estimate ingestion latency, from `created_at` to `loaded_at`, per load day."""
    return (
        raw_transactions.filter(col("created_at").isNotNull())
        .withColumn("delay", seconds_between("created_at", "loaded_at"))
        .groupBy(to_date("loaded_at").alias("load_day"))
        .agg(
            count("*").alias("num_rows"),
            count_if(col("delay") > _SECONDS_PER_DAY).alias("num_over_a_day"),
            *_quantile_columns("delay", "seconds", 50, 99),
        )
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users with at least `min_share` of a month's transactions, via a frequent-items sketch.

    There are no false negatives, no user below half the threshold is returned, and the count error
    is less than half the threshold. The sketch never underestimates, and it overestimates by at
    most 3.5 / capacity of the month's rows.
    """
    max_items = math.ceil(2 / min_share)
    capacity = math.ceil(10 / min_share)
    top_users = call_function(
        "approx_top_k", col("user_id"), lit(max_items), lit(capacity)
    )
    per_month = (
        _drop_null_user_or_date(transactions)
        .groupBy(period_start("transaction_date", "month").alias("month"))
        .agg(count("*").alias("month_transactions"), top_users.alias("frequent"))
    )
    candidates = per_month.select(
        "month",
        "month_transactions",
        inline("frequent").alias("user_id", "approx_transactions"),
    )
    is_heavy_hitter = (
        col("approx_transactions") / col("month_transactions") >= min_share
    )
    return candidates.filter(is_heavy_hitter).select(
        "month", "user_id", "month_transactions", "approx_transactions"
    )
