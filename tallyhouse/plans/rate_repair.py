"""Backfill missing candles and reprice the affected facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.cleaning import finite_or_null
from tallyhouse.operators.candles import decode_pages
from tallyhouse.operators.pricing import get_hourly_closes
from tallyhouse.operators.rate_scope import find_rate_gaps, build_scope_for_hours
from tallyhouse.operators.staging import stage_rates
from tallyhouse.plans.dimensions import sync_closes
from tallyhouse.plans.gold import refresh_marts, get_fact_table
from tallyhouse.plans.raw_loads import RAW_RATES, fetch_pages
from tallyhouse.plans.restatement import restate_rates
from tallyhouse.plans.silver import CLOSES_TABLE, get_closes_table
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.rate_endpoints import Endpoint
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import VersionedTable

GAP_REPORT_TABLE = "raw.rate_gap_report"

_CANDLE_KEYS = ["symbol", "open_time"]


def repair_warehouse(warehouse: Warehouse, endpoint: Endpoint) -> DataFrame:
    """Fill rate gaps in a warehouse priced from its raw rates, and publish `GAP_REPORT_TABLE`."""
    rates = warehouse.versioned(RAW_RATES)
    closes = get_closes_table(warehouse)
    gap_report = repair_rate_gaps(rates, get_fact_table(warehouse), endpoint)
    warehouse.publish(RAW_RATES, rates)
    sync_closes(closes, stage_rates(rates.read()))
    warehouse.publish(CLOSES_TABLE, closes)
    refresh_marts(warehouse)
    return warehouse.replace_table(GAP_REPORT_TABLE, gap_report)


def repair_rate_gaps(
    rates: VersionedTable, facts: VersionedTable, endpoint: Endpoint
) -> DataFrame:
    """Backfill the raw `rates` table with candles for unpriced facts, then price those facts.

    Returns one row per gap, filled or not: symbol, open_time, the fetched close_price,
    num_transactions and recovered_usd. A failed page leaves only its own gaps unfilled. Rates are
    committed first, so after an interruption the next run can price the facts even if the
    endpoint is unavailable.
    """
    unpriced = find_rate_gaps(facts.read()).select(*_CANDLE_KEYS, "source_amount")
    gaps = materialize(unpriced.select(*_CANDLE_KEYS).distinct(), "gaps")
    pages = fetch_pages(endpoint, endpoint.pages(build_scope_for_hours(gaps)))
    fetched = decode_pages(pages).filter(finite_or_null(col("close")).isNotNull())
    fetched = materialize(
        fetched.join(gaps, _CANDLE_KEYS, "left_semi").distinct(), "candles"
    )

    stored_rates = rates.read()
    new_candles = fetched.join(stage_rates(stored_rates), _CANDLE_KEYS, "left_anti")
    if not new_candles.isEmpty():
        cast_columns = (
            col(field.name).try_cast(field.dataType) for field in stored_rates.schema
        )
        rates.replace(stored_rates.union(new_candles.select(*cast_columns)))
    gap_closes = get_hourly_closes(stage_rates(rates.read())).join(
        gaps, _CANDLE_KEYS, "left_semi"
    )
    restate_rates(facts, materialize(gap_closes, "closes"))

    priced = unpriced.join(
        get_hourly_closes(stage_rates(fetched)), _CANDLE_KEYS, "left"
    )
    return priced.groupBy(*_CANDLE_KEYS, "close_price").agg(
        count("*").alias("num_transactions"),
        F.sum(col("source_amount") * col("close_price")).alias("recovered_usd"),
    )
