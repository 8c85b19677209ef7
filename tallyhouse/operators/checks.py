"""Data quality checks. Each returns the failing rows or values, or a summary per symbol."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.cleaning import (
    KYC_LEVELS,
    clean_currency_code,
    finite_or_null,
    is_dollar,
    pair_symbol,
)
from tallyhouse.functions.periods import floor_hour, seconds_between
from tallyhouse.operators.enrichment import cast_user_id_like
from tallyhouse.operators.history import get_latest_per_extract
from tallyhouse.operators.staging import nullify_non_finite
from tallyhouse.sources.lookups import build_key_lookup


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by `column_name`."""
    null_checks = [col(name).isNull() for name in required_columns]
    null_columns = [
        when(is_null, name)
        for name, is_null in zip(required_columns, null_checks, strict=True)
    ]
    # The explode already implies this filter, but only a filter is pushed down to the scan.
    return df.filter(reduce(or_, null_checks)).withColumn(
        "column_name", explode(array_compact(array(*null_columns)))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values (`unique_field`) and their counts (`n_records`)."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("unique_field"))
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null `value_field` with no exact match in `accepted`, and its `n_records`."""
    return (
        df.filter(~col(column).isin(*accepted))
        .groupBy(col(column).alias("value_field"))
        .agg(count("*").alias("n_records"))
    )


def find_orphan_records(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null `key` has no match in `parent_df`."""
    return df.filter(col(key).isNotNull()).join(
        build_key_lookup(parent_df, key), key, "left_anti"
    )


def find_unknown_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return transactions whose user has no record with an `updated_at`, and so no KYC history."""
    dated_users = users.filter(col("updated_at").isNotNull())
    return find_orphan_records(
        transactions, dated_users.select(cast_user_id_like(transactions)), "user_id"
    )


def find_currencies_without_rates(
    transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return transactions from a non-dollar currency whose `expected_symbol` has no rates."""
    code = clean_currency_code("source_currency")
    non_dollar = transactions.filter(~is_dollar(code)).withColumn(
        "expected_symbol", pair_symbol(code)
    )
    return find_orphan_records(
        non_dollar,
        rates.withColumnRenamed("symbol", "expected_symbol"),
        "expected_symbol",
    )


def find_invalid_levels(
    users: DataFrame, valid_levels: Sequence[str] = KYC_LEVELS
) -> DataFrame:
    """Return staged users whose KYC level is 'missing' or 'invalid', as flagged in `problem`."""
    level = col("kyc_level")
    problem = when(level.isNull(), "missing").otherwise("invalid")
    return users.filter(level.isNull() | ~level.isin(*valid_levels)).withColumn(
        "problem", problem
    )


def check_rate_freshness(
    raw_rates: DataFrame, as_of: datetime, max_age: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return the age at `as_of` of each symbol's latest valid close, with an `is_stale` flag."""
    valid_close_time = when(finite_or_null(col("close")).isNotNull(), col("close_time"))
    age = seconds_between("last_close_time", lit(as_of))
    return (
        raw_rates.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.max(valid_close_time).alias("last_close_time"))
        .withColumns(
            {
                "age_seconds": age,
                "is_stale": age.isNull() | (age > max_age.total_seconds()),
            }
        )
    )


def count_candle_defects(raw_rates: DataFrame) -> DataFrame:
    """Count invalid, duplicate and conflicting candles for each symbol."""
    open_price, high, low, close = (
        col(name) for name in ("open", "high", "low", "close")
    )
    open_time = col("open_time")
    row_checks = {
        "num_rows": lit(True),
        "num_no_close": close.isNull(),
        "num_nonpositive": close <= 0,
        "num_out_of_range": (greatest(open_price, close) > high)
        | (least(open_price, close) < low),
        "num_off_hour": open_time.isNull() | (open_time != floor_hour(open_time)),
    }
    counts_by_open_time = (
        nullify_non_finite(raw_rates)
        .groupBy("symbol", "open_time")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ),
            (F.min(close) < F.max(close)).alias("closes_differ"),
        )
    )
    return counts_by_open_time.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in row_checks),
        count_if(open_time.isNotNull() & (col("num_rows") > 1)).alias(
            "num_repeated_times"
        ),
        count_if(open_time.isNotNull() & col("closes_differ")).alias(
            "num_conflicting_times"
        ),
    )


def find_untracked_changes(extracts: DataFrame, extract_dates: DataFrame) -> DataFrame:
    """Return changes between consecutive staged extracts that a timestamp-based snapshot misses.

    `problem` is 'vanished' if the user is missing, 'time_went_back' if `updated_at` decreased, or
    'silent_change' if the level changed but `updated_at` did not. `extract_dates` lists every
    `extract_date`, since staging can filter out all of an extract's rows.
    """
    # Partitions of both windows hold at most one row per extract.
    next_date = lead("extract_date").over(Window.orderBy("extract_date"))
    date_pairs = build_key_lookup(extract_dates, "extract_date").withColumn(
        "next_date", next_date
    )
    next_record = lead(struct("extract_date", "kyc_level", "updated_at")).over(
        Window.partitionBy("user_id").orderBy("extract_date")
    )
    record_pairs = (
        get_latest_per_extract(extracts)
        .withColumn("new", next_record)
        .join(date_pairs.dropna(), "extract_date")
        .withColumn(
            "new", when(col("new.extract_date") == col("next_date"), col("new"))
        )
    )
    old_time = col("updated_at")
    new_time = col("new.updated_at")
    old_level = col("kyc_level")
    new_level = col("new.kyc_level")
    problem = (
        when(new_time.isNull(), "vanished")
        .when(new_time < old_time, "time_went_back")
        .when(
            (new_time == old_time) & ~new_level.eqNullSafe(old_level), "silent_change"
        )
    )
    return record_pairs.filter(problem.isNotNull()).select(
        "user_id",
        col("next_date").alias("extract_date"),
        problem.alias("problem"),
        old_level.alias("old_level"),
        new_level.alias("new_level"),
        old_time.alias("old_updated_at"),
        new_time.alias("new_updated_at"),
    )
