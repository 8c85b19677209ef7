"""Tests that high-cardinality aggregations use more tasks, not larger ones, as the input grows."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from tallyhouse.operators import legacy
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.trailing import compute_trailing_totals
from tallyhouse.queries.legacy import agg_monthly_literal, agg_quarterly_literal
from tests.support import (
    at,
    make_candle,
    collect_sorted_rows,
    settings,
    make_trade,
    user,
    write_inputs,
)

NUM_ROWS = 600_000
NUM_TRADES = NUM_ROWS // 24


@pytest.fixture
def moments(spark):
    """Yield distinct (user_id, instant) rows with the session set to one shuffle partition."""
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield spark.range(NUM_ROWS).select(
            (col("id") % 200_000).alias("user_id"),
            timestamp_seconds("id").alias("instant"),
        )


def assert_spread_across_partitions(df, count_column: str) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).sum(count_column).collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 2


def test_trailing_totals_for_many_users_are_spread_across_partitions(moments):
    events_df = moments.withColumns({"count": lit(1), "usd": lit(2.0)})
    assert_spread_across_partitions(
        compute_trailing_totals(events_df, {"day": timedelta(days=1)}), "count_day"
    )


@pytest.fixture
def facts_of_one_user(moments):
    fact_columns = {
        "user_id": col("user_id") * 0,
        LEVEL_COLUMN: lit("L1"),
        "amount_usd": lit(2.0),
    }
    return moments.withColumnRenamed("instant", "transaction_date").withColumns(
        fact_columns
    )


def test_legacy_daily_mart_is_spread_across_partitions(facts_of_one_user):
    assert_spread_across_partitions(
        legacy.build_daily_mart(facts_of_one_user), "num_transactions"
    )


def test_legacy_monthly_mart_is_spread_across_partitions(facts_of_one_user):
    monthly_df = legacy.relabel_to_grain(
        legacy.build_daily_mart(facts_of_one_user), "month"
    )
    assert_spread_across_partitions(monthly_df, "num_transactions")


def test_legacy_quarterly_mart_is_spread_across_partitions(facts_of_one_user):
    quarterly_df = legacy.relabel_to_grain(
        legacy.build_daily_mart(facts_of_one_user), "quarter"
    )
    assert_spread_across_partitions(quarterly_df, "num_transactions")


@pytest.fixture
def repeated_trades(spark, tmp_path):
    """Write trades that each join to 24 candles. The compressed facts would fit one input partition."""
    trades = [
        make_trade(n, "2024-05-15 12:00", 2.0, "BTCUSDT", user_id=n)
        for n in range(NUM_TRADES)
    ]
    users = [user(n, "L1", "2024-01-01") for n in range(NUM_TRADES)]
    candles = [make_candle(f"2024-05-15 {hour:02}:00", 3.0) for hour in range(24)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        yield write_inputs(
            tmp_path, raw_transactions=trades, user_extracts=users, raw_rates=candles
        )


def assert_aggregated_from_small_partitions(mart_df, label: str) -> None:
    assert collect_sorted_rows(mart_df) == [
        (at(label), n, "L1", 24, 144.0) for n in range(NUM_TRADES)
    ]
    facts_df = mart_df.sparkSession.read.parquet(*mart_df.inputFiles())
    assert_spread_across_partitions(facts_df.withColumn("count", lit(1)), "count")


def test_legacy_monthly_mart_reads_facts_in_small_partitions(spark, repeated_trades):
    assert_aggregated_from_small_partitions(
        agg_monthly_literal(spark, repeated_trades), "2024-05-01"
    )


def test_legacy_quarterly_mart_reads_facts_in_small_partitions(spark, repeated_trades):
    assert_aggregated_from_small_partitions(
        agg_quarterly_literal(spark, repeated_trades), "2024-04-01"
    )
