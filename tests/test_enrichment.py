"""Tests for KYC levels, rates, facts and marts against hand-computed results."""

import math
from datetime import date

import pytest

from tallyhouse.operators import enrichment, legacy, pricing, volume_reports
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.history import history_from_extracts
from tallyhouse.operators.staging import (
    get_latest_transactions,
    stage_rates,
    stage_transactions,
    stage_users,
)
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    create_raw_df,
    collect_sorted_rows,
    make_trade,
    user,
)


def stage_trades(spark, *trades):
    return stage_transactions(create_raw_df(spark, "raw_transactions", *trades))


@pytest.fixture(scope="module")
def history(spark):
    records = [user(1, " l0", "2024-03-31 08:00"), user(1, "L1", "2024-03-31 10:00")]
    return history_from_extracts(
        stage_users(create_raw_df(spark, "user_extracts", *records))
    )


@pytest.fixture(scope="module")
def rates(spark):
    candles = [
        make_candle("2024-03-31 09:00", 100.0, num_trades=9),
        make_candle("2024-03-31 09:00", 999.0, num_trades=3),
        make_candle("2024-03-31 10:00", 110.0, num_trades=None),
        make_candle("2024-03-31 10:00", math.nan, num_trades=50),
    ]
    return stage_rates(create_raw_df(spark, "raw_rates", *candles))


@pytest.fixture(scope="module")
def enriched(spark, history, rates):
    transactions_df = stage_trades(
        spark,
        make_trade(1, "2024-03-31 09:59:59.999999", 2.0, "BTC"),
        make_trade(2, "2024-03-31 10:00", 1.0, " btc\t"),
        make_trade(3, "2024-03-31 07:00", 1.0, "BTC"),
        make_trade(4, "2024-03-31 10:30", 50.0, "USDT", status=" COMPLETED"),
        make_trade(5, "2024-03-31 10:30", 9.0, "VND", user_id=9),
        make_trade(6, "2024-03-31 10:45", 1.0, "BTC", status="canceled"),
        make_trade(7, "2024-04-01", 5.0, "USD"),
        make_trade(None, "2024-03-31 10:00", 1.0, "BTC"),
    )
    return enrichment.enrich(transactions_df, history, rates)


def test_enrich_uses_point_in_time_kyc_level_and_rate(enriched):
    assert collect_sorted_rows(
        enriched, "transaction_id", LEVEL_COLUMN, "amount_usd"
    ) == [
        (1, "L0", 200.0),
        (2, "L1", 110.0),
        (3, None, None),
        (4, "L1", 50.0),
        (5, None, None),
        (6, "L1", 110.0),
        (7, "L1", 5.0),
    ]


def test_volume_by_level_includes_unpriced_and_excludes_canceled_transactions(enriched):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert collect_sorted_rows(
        volume_reports.aggregate_by_level(enrichment.to_facts(enriched))
    ) == [
        (march, "L0", 1, 0, 200.0),
        (march, "L1", 2, 0, 160.0),
        (march, None, 2, 2, None),
        (april, "L1", 1, 0, 5.0),
    ]


def test_aggregate_by_period_counts_each_fact_once_per_grain(enriched):
    periods_df = volume_reports.aggregate_by_period(enrichment.to_facts(enriched))
    totals_df = periods_df.groupBy("grain").sum("num_transactions", "total_amount_usd")
    assert collect_sorted_rows(totals_df) == [
        ("day", 6, 365.0),
        ("month", 6, 365.0),
        ("quarter", 6, 365.0),
    ]


def test_aggregate_by_level_rejects_unknown_grain(enriched):
    with pytest.raises(ValueError, match="grain"):
        volume_reports.aggregate_by_level(enriched, "fortnight")


def test_as_of_pricing_uses_only_closed_candles_within_one_day_lookback(spark, rates):
    transactions_df = stage_trades(
        spark,
        make_trade(1, "2024-03-31 09:59:59.998999", currency="BTC"),
        make_trade(2, "2024-03-31 09:59:59.999", currency="BTC"),
        make_trade(3, "2024-03-31 10:59:59.998999", currency="BTC"),
        make_trade(4, "2024-04-01 10:59:59.999", currency="BTC"),
        make_trade(5, "2024-04-01 10:59:59.999001", currency="BTC"),
        make_trade(6, None, currency="usd"),
    )
    priced_df = pricing.price_as_of(transactions_df, rates)
    expected = [(1, None), (2, 100.0), (3, 100.0), (4, 110.0), (5, None), (6, 1.0)]
    assert (
        collect_sorted_rows(priced_df, "transaction_id", pricing.RATE_COLUMN)
        == expected
    )


def test_legacy_pricing_matches_only_pair_symbols_and_fans_out_per_candle(
    spark, history, rates
):
    transactions_df = stage_trades(
        spark,
        make_trade(1, "2024-03-31 09:30", 2.0, "BTCUSDT"),
        make_trade(2, "2024-03-31 09:31", 2.0, "BTC"),
        make_trade(3, "2024-03-31 09:32", 2.0, "USD"),
        make_trade(4, "2024-03-31 09:33", 2.0, "BTCUSDT", status="COMPLETED"),
    )
    facts_df = legacy.to_facts(legacy.enrich(transactions_df, history, rates))
    expected = [(1, 200.0), (1, 220.0), (1, 1998.0), (2, None), (3, None)]
    assert collect_sorted_rows(facts_df, "transaction_id", "amount_usd") == expected
    assert collect_sorted_rows(
        legacy.build_daily_mart(facts_df), "num_transactions"
    ) == [(1,), (1,), (3,)]


def test_deduplication_keeps_entire_latest_loaded_record(spark):
    transactions_df = stage_trades(
        spark,
        make_trade(1, "2024-01-01", 5.0, loaded_at=at("2024-01-02")),
        make_trade(1, None, math.inf, loaded_at=at("2024-01-03"), status="canceled"),
        make_trade(2, "2024-01-01", math.nan),
        make_trade(2, "2024-01-01", -1.0),
    )
    latest_df = get_latest_transactions(transactions_df).select(
        "transaction_id", "source_amount", "status"
    )
    assert_same_rows(latest_df, [(1, None, "canceled"), (2, -1.0, "completed")])
