"""Test candle download planning, fetching and ingestion with stubbed API responses."""

import io
import json
import socket
import sys
from collections import Counter
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from tallyhouse.operators.downloads import summarize_page_outcomes, trace_pagination
from tallyhouse.operators.pricing import price_hourly
from tallyhouse.operators.rate_scope import build_download_scope, plan_pages
from tallyhouse.operators.staging import stage_rates, stage_transactions
from tallyhouse.plans.rate_repair import repair_rate_gaps
from tallyhouse.plans.raw_loads import RATE_REPORT_TABLE, RAW_RATES, ingest_rates
from tallyhouse.queries.rates import candle_fetch_live
from tallyhouse.schemas import ATTEMPT_SCHEMA
from tallyhouse.sources import rate_client
from tallyhouse.sources.partitioning import BY_TRANSACTION_DAY
from tallyhouse.sources.rate_client import RateClient, UnknownHostError, http_get
from tallyhouse.sources.rate_endpoints import LiveEndpoint
from tests.support import (
    make_candle,
    create_raw_df,
    collect_sorted_rows,
    make_trade,
    write_inputs,
)

HOUR_MS = 3_600_000

# The stub service runs in Spark's Python workers, which cannot import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def service(url: str, timeout: float) -> tuple[int, str]:
    """Stub the rate API: serve all BTCUSDT pages, the first ETHUSDT page and no NEWUSDT candles."""
    params = dict(parse_qsl(urlsplit(url).query))
    symbol = params["symbol"]
    start = int(params["startTime"])
    end = int(params["endTime"])
    if symbol.startswith("SILENT"):
        raise TimeoutError
    if symbol == "NEWUSDT":
        return 200, "[]"
    if symbol == "BTCUSDT" or (symbol, start) == ("ETHUSDT", 0):
        open_times = range(start, end + 1, HOUR_MS)[: int(params["limit"])]
        return 200, json.dumps(
            [[open_ms, "1", "1", "1", "2.5"] for open_ms in open_times]
        )
    return 400, '{"error": "no such pair"}'


def make_buy_trade(txn_id: int, time: str, currency: str) -> dict:
    return make_trade(txn_id, time, destination_currency=currency)


@pytest.mark.parametrize(
    ("last_time", "hours"),
    [
        ("1970-01-01", [1]),
        ("1970-01-01 00:00:00.000001", [2]),
        ("1970-02-11 15:00", [1000]),
        ("1970-04-15 03:00", [1000, 1000, 500]),
    ],
)
def test_pages_cover_range_without_gaps_or_overlaps(spark, last_time, hours):
    trades = [
        make_buy_trade(1, "1970-01-01", " btc"),
        make_buy_trade(2, last_time, "BTC"),
    ]
    pages = plan_pages(
        build_download_scope(create_raw_df(spark, "raw_transactions", *trades))
    )
    expected = [
        ("BTCUSDT", index * 1000 * HOUR_MS, size) for index, size in enumerate(hours)
    ]
    assert collect_sorted_rows(pages, "symbol", "start_ms", "num_hours") == expected


@pytest.mark.parametrize(
    ("answers", "outcome", "backoff"),
    [
        ([(200, "[]")], "empty", []),
        ([(429, ""), (429, ""), (200, "[[1]]")], "ok", [2, 4]),
        (
            [(500, ""), None, (200, "[[1"), (400, "{}"), (429, "")],
            "failed",
            [1, 4, 8, 1, 32],
        ),
    ],
)
def test_client_backoff_matches_reported_wait_time(spark, answers, outcome, backoff):
    pending_responses, sleep_calls = list(answers), []

    def transport(url, timeout):
        assert timeout == 20
        if response := pending_responses.pop(0):
            return response
        raise TimeoutError

    attempts = list(
        RateClient(transport=transport, sleep=sleep_calls.append).fetch(
            [("BTCUSDT", 0, 1)]
        )
    )
    assert sleep_calls == backoff + ([] if outcome == "failed" else [0.5])
    log = spark.createDataFrame(attempts, ATTEMPT_SCHEMA)
    summary = summarize_page_outcomes(log.select("symbol", "start_ms").distinct(), log)
    expected = (len(answers), outcome, sum(backoff))
    assert collect_sorted_rows(summary, "attempts", "outcome", "wait_seconds") == [
        expected
    ]


def test_http_error_returns_response_and_unknown_host_raises(monkeypatch):
    errors = [
        HTTPError(
            "https://rates.invalid", 429, "slow down", None, io.BytesIO(b"later")
        ),
        *[URLError(socket.gaierror())] * 11,
    ]

    def fake_urlopen(url, timeout):
        raise errors.pop(0)

    monkeypatch.setattr(rate_client, "urlopen", fake_urlopen)
    assert http_get("https://rates.invalid", 1) == (429, "later")
    with pytest.raises(UnknownHostError):
        http_get("https://rates.invalid", 1)
    sleep_calls = []
    attempts = RateClient(sleep=sleep_calls.append).fetch(
        [("BTCUSDT", 0, 1), ("ETHUSDT", 0, 1)]
    )
    assert [attempt[3:] for attempt in attempts] == [
        (n // 2, None, None) for n in range(2, 12)
    ]
    assert sleep_calls == [2, 4, 8, 16]


def test_all_pages_are_fetched_after_transient_dns_failure():
    sleep_calls = []

    def transport(url, timeout):
        if sum(sleep_calls) < 5:
            raise UnknownHostError(url)
        return 200, "[]"

    pages = [("BTCUSDT", start, start) for start in range(20)]
    attempts = RateClient(transport=transport, sleep=sleep_calls.append).fetch(pages)
    assert [attempt[:3] for attempt in attempts if attempt[4] == 200] == pages


def test_page_timeouts_do_not_affect_other_pages():
    symbols = ["SILENT1", "BTCUSDT", "SILENT2", "SILENT3", "SILENT4", "ETHUSDT"]
    client = RateClient(transport=service, sleep=lambda seconds: None)
    attempt_counts = Counter(
        attempt[0] for attempt in client.fetch((symbol, 0, 1) for symbol in symbols)
    )
    assert attempt_counts == {
        symbol: 5 if "SILENT" in symbol else 1 for symbol in symbols
    }


def test_live_download_reports_attempts_and_outcomes(spark, tmp_path):
    trades = [
        make_buy_trade(1, "1970-01-01", "SILENT"),
        make_buy_trade(2, "1970-05-01", "BTC"),
    ]
    folder = write_inputs(tmp_path, raw_transactions=trades)
    client = RateClient(transport=service, sleep=lambda seconds: None)
    pages = candle_fetch_live(spark, folder, client)
    assert collect_sorted_rows(
        pages, "symbol", "attempts", "outcome", "num_candles"
    ) == [
        *(("BTCUSDT", 1, "ok", size) for size in (881, 1000, 1000)),
        *[("SILENTUSDT", 5, "failed", None)] * 3,
    ]


def test_pages_and_requests_use_configured_interval(spark):
    requested_intervals = []

    def transport(url, timeout):
        requested_intervals.append(dict(parse_qsl(urlsplit(url).query))["interval"])
        return 200, "[]"

    client = RateClient(interval="15m", transport=transport, sleep=lambda seconds: None)
    scope = spark.createDataFrame(
        [("BTCUSDT", 0, 300 * HOUR_MS)], ["symbol", "start_ms", "end_ms"]
    )
    pages = collect_sorted_rows(
        LiveEndpoint(client).pages(scope), "symbol", "start_ms", "end_ms"
    )
    assert [attempt[1] for attempt in client.fetch(pages)] == [0, 250 * HOUR_MS]
    assert requested_intervals == ["15m", "15m"]


def test_repair_backfills_available_rates_and_is_idempotent(spark, warehouse):
    rates = warehouse.versioned(RAW_RATES)
    facts = warehouse.versioned("gold.f", BY_TRANSACTION_DAY)
    rates.replace(
        create_raw_df(spark, "raw_rates", make_candle("1970-01-01 01:00", 7.0))
    )
    times = {1: "1970-01-01 00:30", 2: "1970-01-01 01:30", 3: "1971-01-01"}
    trades = [make_trade(txn_id, time, 2.0, "BTC") for txn_id, time in times.items()]
    trades = create_raw_df(
        spark, "raw_transactions", *trades, make_trade(4, "1970-01-02", 2.0, "SILENT")
    )
    facts.replace(price_hourly(stage_transactions(trades), stage_rates(rates.read())))
    endpoint = LiveEndpoint(RateClient(transport=service, sleep=lambda seconds: None))

    gaps = collect_sorted_rows(
        repair_rate_gaps(rates, facts, endpoint), "symbol", "recovered_usd"
    )
    assert gaps == [("BTCUSDT", 5.0), ("BTCUSDT", 5.0), ("SILENTUSDT", None)]
    amounts = collect_sorted_rows(facts.read(), "transaction_id", "amount_usd")
    assert (amounts, rates.read().count()) == (
        [(1, 5.0), (2, 14.0), (3, 5.0), (4, None)],
        3,
    )
    versions = rates.version(), facts.version()
    assert collect_sorted_rows(repair_rate_gaps(rates, facts, endpoint), "symbol") == [
        ("SILENTUSDT",)
    ]
    assert (rates.version(), facts.version()) == versions


def test_ingestion_skips_incomplete_symbols_and_never_empties_the_table(
    spark, warehouse, tmp_path
):
    endpoint = LiveEndpoint(RateClient(transport=service, sleep=lambda seconds: None))
    export_dir = tmp_path / "export"

    def ingest(*trades):
        transactions = create_raw_df(spark, "raw_transactions", *trades)
        return ingest_rates(warehouse, transactions, endpoint, str(export_dir))

    ingest(
        make_trade(1, "1970-01-01", currency="BTC"),
        make_buy_trade(2, "1970-03-01", "ETH"),
        make_buy_trade(3, "1970-02-01", "NEW"),
    )
    num_hours = 59 * 24 + 1
    assert collect_sorted_rows(
        warehouse.table(RATE_REPORT_TABLE), "symbol", "outcome", "num_candles"
    ) == [
        ("BTCUSDT", "loaded", num_hours),
        ("ETHUSDT", "skipped", 0),
        ("NEWUSDT", "empty", 0),
    ]

    assert ingest(make_buy_trade(1, "1970-01-01", "GONE")).isEmpty()
    assert (
        collect_sorted_rows(warehouse.table(RAW_RATES), "symbol", "close")
        == [("BTCUSDT", 2.5)] * num_hours
    )
    assert [folder.name.split("-")[0] for folder in export_dir.glob("pair=*")] == [
        "pair=BTCUSDT"
    ]


def test_long_pagination_trace_stops_at_first_missing_page(spark):
    starts = [hour * HOUR_MS for hour in range(300) if hour != 250]
    log = [
        ("BTCUSDT", start, 999 * HOUR_MS, 1, 200, f"[[{start}]]") for start in starts
    ]
    trace = trace_pagination(spark.createDataFrame(log, ATTEMPT_SCHEMA))
    assert collect_sorted_rows(trace) == [
        ("BTCUSDT", 250, 250, 250 * HOUR_MS, "not_recorded")
    ]
