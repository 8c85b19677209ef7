"""Tests for reports and data quality checks on small synthetic inputs with hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse.queries.listing import get_all_queries
from tallyhouse.schemas import TRANSACTION_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    collect_sorted_rows,
    make_trade,
    user,
    write_inputs,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
MORNING = "2024-01-30 10:30"
NOON = "2024-01-30 12:15"
NEXT_DAY = "2024-02-01 00:00"


def make_load_fields(load_date: str) -> dict:
    return {"loaded_at": at(load_date)}


def make_destination_fields(currency: str, amount: float) -> dict:
    return {"destination_currency": currency, "destination_amount": amount}


def make_volume_fields(volume: float, quote_volume: float) -> dict:
    return {"volume": volume, "quote_asset_volume": quote_volume}


def make_line_records(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


# User 1 is upgraded from L0 to L1 on 31 January. User 2 changes level without a new updated_at,
# user 3 is missing from the second extract, and user 9 is missing from all extracts.
# Transaction 2 is corrected after month end.
INVALID_INPUTS = {
    "raw_transactions": [
        make_trade(
            1,
            MORNING,
            2.0,
            " btc",
            **make_destination_fields("VND", 4000.0),
            **make_load_fields("2024-01-30")
        ),
        make_trade(
            2,
            NOON,
            50.0,
            user_id=2,
            **make_destination_fields("USDT", 40.0),
            **make_load_fields("2024-01-31")
        ),
        make_trade(
            2,
            NOON,
            50.0,
            user_id=2,
            status="canceled",
            **make_load_fields("2024-02-02")
        ),
        make_trade(
            3,
            NOON,
            1.0,
            "BTC",
            user_id=9,
            status="COMPLETED",
            **make_load_fields("2024-02-02")
        ),
        make_trade(4, NEXT_DAY, 30.0, **make_load_fields("2024-02-01")),
        make_trade(5, MORNING, 400.0, "VND", user_id=None)
        | make_destination_fields("XYZ", 8.0)
        | make_load_fields("2024-01-30"),
        make_trade(None, MORNING),
    ],
    "user_extracts": [
        user(1, "l0", "2023-12-22", extracted="2024-01-30"),
        user(2, "L2", "2024-01-10", extracted="2024-01-30"),
        user(3, "L0", "2024-01-30 08:00", extracted="2024-01-30"),
        user(1, "L1", "2024-01-31", extracted="2024-01-31"),
        user(2, "L1", "2024-01-10", extracted="2024-01-31"),
    ],
    "raw_users": [
        user(1, "L0", "2023-12-22") | {"created_at": at("2023-12-22")},
        user(1, " l1", "2024-01-31") | {"created_at": at("2023-12-22")},
        user(2, "gold", "2024-01-10") | {"created_at": at("2023-12-01")},
        user(3, None, None),
    ],
    "raw_rates": [
        make_candle("2024-01-30 10:00", 999.0, num_trades=1),
        make_candle("2024-01-30 10:00", 100.0, 2)
        | {"open": 90.0, "high": 95.0}
        | make_volume_fields(1.0, 100.0),
        make_candle("2024-01-30 11:00", 120.0)
        | {"high": 130.0, "low": 80.0}
        | make_volume_fields(3.0, 340.0),
        make_candle("2024-01-30 12:00", math.nan),
    ],
    "transaction_files": [
        *make_line_records(
            "a.csv", ",".join(TRANSACTION_SCHEMA.names), "1,,,,,,,", "", "2"
        ),
        *make_line_records(
            "b.csv", ",".join(["STATUS", "note", *TRANSACTION_SCHEMA.names[1:-1]])
        ),
    ],
}

# The fact rows are 200 USD (user 1, L0), 50 USD (user 2, L2), 30 USD (user 1, L1), and two unpriced.
INVALID_INPUT_RESULTS = {
    "check_not_null": [
        ("raw_transactions", "txn_id", None, 1, at(MORNING)),
        ("raw_transactions", "user_id", 5, None, at(MORNING)),
        ("raw_users", "kyc_level", None, 3, None),
    ],
    "check_unique": [("raw_transactions", 2, 2), ("raw_users", 1, 2)],
    "check_accepted_values": [("COMPLETED", 1)],
    "check_user_relationship": [(3, 9, at(NOON), "COMPLETED")],
    "check_currency_relationship": [(5, "VND", "VNDUSDT", at(MORNING))],
    "check_freshness": [
        ("BTCUSDT", at("2024-01-30 11:59:59.999"), 152.5 * 86400 + 0.001, True)
    ],
    "check_kyc_levels": [
        ("2", "GOLD", at("2024-01-10"), "invalid"),
        ("3", None, None, "missing"),
    ],
    "check_candles": [("BTCUSDT", 4, 1, 0, 1, 0, 1, 1)],
    "check_extract_changes": [
        ("2", JAN_31, "silent_change", "L2", "L1", at("2024-01-10"), at("2024-01-10")),
        ("3", JAN_31, "vanished", "L0", None, at("2024-01-30 08:00"), None),
    ],
    "data_test_suite": [
        ("stg_users", "user_id", "not_null", "error", 0, "pass"),
        ("stg_users", "user_id", "unique", "warn", 1, "warn"),
        ("stg_transactions", "transaction_id", "not_null", "error", 0, "pass"),
        ("stg_transactions", "transaction_id", "unique", "warn", 1, "warn"),
        ("stg_transactions", "status", "accepted_values", "error", 1, "error"),
        ("int_transactions_enriched", "transaction_id", "not_null", "error", 0, "pass"),
        ("int_transactions_enriched", "transaction_id", "unique", "warn", 1, "warn"),
        ("fact_transactions", "transaction_id", "not_null", "error", 0, "pass"),
        ("fact_transactions", "transaction_id", "unique", "warn", 0, "pass"),
        ("agg_transactions_daily", "user_id", "not_null", "error", 1, "error"),
        ("agg_transactions_daily", "user_id", "unique", "warn", 1, "warn"),
    ],
    "schema_drift_report": [
        ("a.csv", "", "", False, 2, 1),
        ("b.csv", "txn_id", "note", True, 0, 0),
    ],
    "dedup_latest_users": [
        ("1", "L1", at("2023-12-22"), at("2024-01-31"), 2),
        ("2", "GOLD", at("2023-12-01"), at("2024-01-10"), 1),
        ("3", None, None, None, 1),
    ],
    "kyc_current": [
        (1, 1, at(MORNING), "L1", at("2024-01-31")),
        *[(2, 2, at(NOON), "L2", at("2024-01-10"))] * 2,
        (3, 9, at(NOON), None, None),
        (4, 1, at(NEXT_DAY), "L1", at("2024-01-31")),
        (5, None, at(MORNING), None, None),
    ],
    "kyc_as_of": [("1", "L0", at("2023-12-22"), at("2024-01-31"), "L1", 1)],
    "kyc_transitions": [(JANUARY, "L0", "L1", 1, 1, 40.0)],
    "kyc_population_daily": [
        *((JAN_30, level, 1) for level in ("L0", "L2")),
        *((JAN_31, level, 1) for level in ("L0", "L1", "L2")),
    ],
    "kyc_then_vs_now": [
        ("L0", "L1", 1, 1, 0, 200.0),
        ("L1", "L1", 1, 1, 0, 30.0),
        ("L2", "L2", 1, 1, 0, 50.0),
        (None, None, 1, 2, 2, None),
    ],
    "cancellation_rates": [
        (JANUARY, "L0", 1, 0, 0, 0, 0.0),
        (JANUARY, "L2", 1, 1, 0, 0, 0.5),
        (JANUARY, None, 2, 0, 0, 0, 0.0),
        (FEBRUARY, "L1", 1, 0, 0, 0, 0.0),
    ],
    "kyc_upgrade_effect": [("1", at("2024-01-31"), "L0", "L1", 1, 1, 200.0, 30.0)],
    "layer_reconciliation": [
        (JANUARY, "no_id", 1, None),
        (JANUARY, "not_completed", 1, None),
        (JANUARY, "no_rate", 2, None),
        (JANUARY, "priced", 2, 250.0),
        (FEBRUARY, "priced", 1, 30.0),
    ],
    "volume_as_reported": [(JANUARY, 3, 3, 250.0, 200.0), (FEBRUARY, 1, 1, 30.0, 30.0)],
    "off_market_transactions": [(2, 2, at(NOON), "USD", "USDT", 50.0, 40.0, 0.8)],
    "pricing_method_comparison": [
        (JANUARY, 4, 2, 250.0, 2, 170.0, 3, 410.0),
        (FEBRUARY, 1, 1, 30.0, 1, 30.0, 1, 30.0),
    ],
    "rate_join_daily_close": [
        (1, at(MORNING), " btc", 2.0, 120.0, 240.0),
        *[(2, at(NOON), "USD", 50.0, 1.0, 50.0)] * 2,
        (3, at(NOON), "BTC", 1.0, 120.0, 120.0),
        (4, at(NEXT_DAY), "USD", 30.0, 1.0, 30.0),
        (5, at(MORNING), "VND", 400.0, None, None),
    ],
    "cross_rate_discovery": [
        *((JAN_30, currency, 1.0, 0) for currency in ("USD", "USDT")),
        (JAN_30, "BTC", 120.0, 0),
        (JAN_30, "VND", 0.06, 1),
        (JAN_30, "XYZ", 3.0, 2),
    ],
    "rate_backfill_plan": [("BTCUSDT", at("2024-01-30 12:00"), at(NEXT_DAY), 37, 1)],
    "daily_candles": [("BTCUSDT", JAN_30, 2, 90.0, 130.0, 80.0, 120.0, 4.0, 110.0)],
    "top_users_by_month": [
        (JANUARY, "L0", 1, 1, 1, 200.0),
        (JANUARY, "L2", 1, 2, 1, 50.0),
        (FEBRUARY, "L1", 1, 1, 1, 30.0),
    ],
    "cohort_activity": [
        (date(2023, 12, 1), JANUARY, 2, 2, 2, 0, 250.0),
        (date(2023, 12, 1), FEBRUARY, 2, 1, 1, 0, 30.0),
    ],
    "currency_pair_volume": [
        (JANUARY, "BTC", "VND", 1, 1, 0, 200.0),
        (JANUARY, "BTC", None, 1, 1, 1, None),
        (JANUARY, "USD", "USDT", 1, 1, 0, 50.0),
        (JANUARY, "USD", None, 1, 1, 0, 30.0),
        (JANUARY, "VND", "XYZ", 0, 1, 1, None),
    ],
    "daily_volume_trend": [
        (JAN_30, 4, 250.0, 250.0, 250.0, 250.0),
        (JAN_31, 0, 0.0, 125.0, 250.0, 250.0),
        (FEBRUARY, 1, 30.0, 280 / 3, 30.0, 280.0),
    ],
}

VALID_INPUTS = {
    "raw_transactions": [make_trade(1, "2024-06-30 10:30", 2.0, "BTC")],
    "user_extracts": [
        user(1, "L0", "2024-01-01", extract_date)
        for extract_date in ("2024-01-02", "2024-01-30")
    ],
    "raw_users": [user(1, "L0", "2024-01-01")],
    "raw_rates": [make_candle("2024-06-30 10:00", 100.0)],
}

VALID_INPUT_RESULTS = {
    name: [] for name in INVALID_INPUT_RESULTS if name.startswith("check_")
} | {
    "check_freshness": [
        ("BTCUSDT", at("2024-06-30 10:59:59.999"), 13 * 3600 + 0.001, False)
    ],
    "check_candles": [("BTCUSDT", 1, 0, 0, 0, 0, 0, 0)],
    "data_test_suite": [
        (*row[:4], 0, "pass") for row in INVALID_INPUT_RESULTS["data_test_suite"]
    ],
}

EXAMPLES = {
    "flawed": (INVALID_INPUTS, INVALID_INPUT_RESULTS),
    "sound": (VALID_INPUTS, VALID_INPUT_RESULTS),
}
CASES = [
    (example, name)
    for example, (_, expected_results) in EXAMPLES.items()
    for name in expected_results
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case. Queries run concurrently, as one leaves most cores idle."""
    data_dirs = {
        example: write_inputs(tmp_path_factory.mktemp(example), **tables)
        for example, (tables, _) in EXAMPLES.items()
    }

    def run_query(example: str, name: str) -> list[tuple]:
        return collect_sorted_rows(get_all_queries()[name](spark, data_dirs[example]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["example"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("example", "name"), CASES)
def test_query_matches_hand_computed_result(results, example, name):
    assert_same_rows(results[example, name].result(), EXAMPLES[example][1][name])
