"""Load user and transaction CSV exports and hourly rates into the raw layer."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.types import StructType

from tallyhouse.operators.candles import decode_pages
from tallyhouse.operators.downloads import (
    summarize_page_outcomes,
    summarize_symbol_outcomes,
)
from tallyhouse.operators.rate_scope import SIDES, build_download_scope
from tallyhouse.operators.records import conform_to_schema, validate_records
from tallyhouse.plans.silver import RawTables
from tallyhouse.schemas import CANDLE_SCHEMA
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.csv_exports import read_export_inferred, write_export_by_symbol
from tallyhouse.sources.landing import read_records
from tallyhouse.sources.rate_endpoints import Endpoint
from tallyhouse.sources.scratch import materialize, materialize_with_count

RAW_USERS = "raw.raw_users"
RAW_TRANSACTIONS = "raw.raw_transactions"
RAW_RATES = "raw.raw_rates"
RATE_REPORT_TABLE = "raw.rate_ingestion_report"

# Source tables for a warehouse built from loaded exports.
RAW_TABLES = RawTables(RAW_TRANSACTIONS, RAW_USERS, RAW_RATES)

logger = logging.getLogger(__name__)


def load_export(
    warehouse: Warehouse,
    path: str,
    table_name: str,
    known_schema: StructType,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite the managed table `table_name` with a CSV export, inferring its schema."""
    export = read_export_inferred(warehouse.spark, path, known_schema, multi_line)
    return warehouse.replace_managed_table(table_name, export)


def load_valid_lines(
    warehouse: Warehouse, folder: str, schema: StructType, quarantine_table: str
) -> DataFrame:
    """Return the CSV records in `folder` that fully conform to `schema`.

    Overwrites `quarantine_table` with the invalid lines, their file names and rejection reasons.
    """
    validated = materialize(
        validate_records(read_records(warehouse.spark, folder), schema), "checked"
    )
    is_valid = col("reason").isNull()
    rejected = validated.filter(~is_valid).select("file_name", "reason", "line")
    warehouse.replace_table(quarantine_table, rejected)
    return validated.filter(is_valid).select(*schema.names)


def combine_rate_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw rates with all candle CSV files in `folder`. Raise if there are none."""
    candles = conform_to_schema(
        read_records(warehouse.spark, folder, required=True), CANDLE_SCHEMA
    )
    return warehouse.replace_table(RAW_RATES, candles)


def fetch_pages(endpoint: Endpoint, pages: DataFrame) -> DataFrame:
    """Fetch each page and materialize its outcome and body. Failures are recorded, not raised."""
    return materialize(
        summarize_page_outcomes(pages, endpoint.attempts(pages)), "pages"
    )


def ingest_rates(
    warehouse: Warehouse,
    transactions: DataFrame,
    endpoint: Endpoint,
    csv_folder: str,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Download, publish and return the hourly candles needed to price raw `transactions`.

    A symbol with any failed page is skipped entirely, since a series with gaps would look
    complete. `RATE_REPORT_TABLE` records each symbol's outcome. If no candles are fetched, the
    stored rates and their CSV export are left unchanged.
    """
    scope = materialize(build_download_scope(transactions, sides), "scope")
    outcomes = fetch_pages(endpoint, endpoint.pages(scope))
    failed_symbols = (
        outcomes.filter(col("outcome") == "failed").select("symbol").distinct()
    )
    decoded = decode_pages(outcomes.join(failed_symbols, "symbol", "left_anti"))
    in_range = unix_millis("open_time").between(col("start_ms"), col("end_ms"))
    candles_in_scope = (
        decoded.join(scope, "symbol").filter(in_range).select(*decoded.columns)
    )
    candles, num_candles = materialize_with_count(candles_in_scope, "candles")
    warehouse.replace_table(
        RATE_REPORT_TABLE, summarize_symbol_outcomes(scope, outcomes, candles)
    )
    if not num_candles:
        logger.warning(
            "no candle was fetched; see %s", warehouse.catalog_name(RATE_REPORT_TABLE)
        )
        return candles
    write_export_by_symbol(candles, csv_folder)
    return warehouse.replace_table(RAW_RATES, candles)
