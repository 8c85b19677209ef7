"""The daily job: ingest landed files, update the marts and run the data tests."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.history import first_deliveries
from tallyhouse.operators.staging import stage_transactions
from tallyhouse.plans import silver
from tallyhouse.plans.data_tests import audit_warehouse, log_test_results
from tallyhouse.plans.dimensions import merge_records, sync_closes
from tallyhouse.plans.gold import update_gold
from tallyhouse.plans.raw_loads import RAW_RATES
from tallyhouse.schemas import CANDLE_SCHEMA, TRANSACTION_SCHEMA, USER_SCHEMA
from tallyhouse.sources.batches import BATCH_COLUMN
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.tables import stream_parquet
from tallyhouse.streaming.bronze import (
    get_bronze_table,
    ingest_csv_files,
    append_stream_to_parquet,
)
from tallyhouse.streaming.running import await_all

BRONZE = silver.RawTables(
    "bronze.raw_transactions", "bronze.raw_users", "bronze.raw_rates"
)

# Exclude the meaningless `ignore` column, which is a string in downloads but numeric in exports.
_LANDED_CANDLE_SCHEMA = CANDLE_SCHEMA[:-1]


@dataclass(frozen=True)
class Landing:
    """Landing zone paths: two CSV directories and an append-only Parquet dataset of candles.

    If `rates` is not set, candles come from the current version of the warehouse's raw rates table.
    """

    transactions: str
    users: str
    rates: str | None = None


def run_daily(
    landing: Landing, warehouse: Warehouse, as_of: datetime | None = None
) -> bool:
    """Ingest new files, update silver and gold, and test them. Return True if no test reports an error.

    Only days affected by new transactions, user versions or candles are rewritten. The marts are
    published regardless of test results, and the test reports are stored alongside them. Rates must
    be fresh at `as_of`, which defaults to now. The job is safe to rerun after a failure at any step.
    """
    _ingest_to_bronze(landing, warehouse)
    silver.publish_staging(warehouse, BRONZE)
    _merge_landed_users(warehouse)
    sync_closes(
        silver.get_closes_table(warehouse), warehouse.table(silver.STAGED_RATES)
    )
    silver.publish_silver(warehouse)
    update_gold(
        warehouse,
        stage_transactions(warehouse.table(BRONZE.transactions)),
        BATCH_COLUMN,
    )
    return log_test_results(
        audit_warehouse(warehouse, BRONZE.rates, as_of or datetime.now(UTC))
    )


def _ingest_to_bronze(landing: Landing, warehouse: Warehouse) -> None:
    """Ingest all available source data into bronze concurrently, and register the bronze tables."""
    spark = warehouse.spark
    transactions = get_bronze_table(
        spark, warehouse.path(BRONZE.transactions), TRANSACTION_SCHEMA
    )
    users = get_bronze_table(spark, warehouse.path(BRONZE.users), USER_SCHEMA)
    streams = [ingest_csv_files(landing.transactions, transactions)]
    streams.append(ingest_csv_files(landing.users, users))
    if landing.rates:
        candles = stream_parquet(spark, landing.rates, _LANDED_CANDLE_SCHEMA)
        streams.append(append_stream_to_parquet(candles, warehouse.path(BRONZE.rates)))
    await_all(*streams)
    warehouse.register(
        BRONZE.transactions,
        transactions.path,
        transactions.stored_schema(),
        BATCH_COLUMN,
    )
    warehouse.register(BRONZE.users, users.path, users.stored_schema(), BATCH_COLUMN)
    if landing.rates:
        warehouse.register(
            BRONZE.rates, warehouse.path(BRONZE.rates), _LANDED_CANDLE_SCHEMA
        )
    elif (stored_rates := warehouse.versioned(RAW_RATES)).exists():
        warehouse.publish(BRONZE.rates, stored_rates)
    else:
        raise FileNotFoundError(
            f"no rates were delivered, and {stored_rates.path} has none"
        )


def _merge_landed_users(warehouse: Warehouse) -> None:
    """Merge unprocessed bronze user batches into the KYC history."""
    history = silver.stored_history(warehouse)
    users = warehouse.table(silver.STAGED_USERS)
    if (watermark := history.progress()) is not None:
        users = users.filter(col(BATCH_COLUMN) > watermark)
    (last_batch,) = users.agg(F.max(BATCH_COLUMN)).first()
    if last_batch is not None or not history.exists():
        records = users.select(*USER_SCHEMA.names, "file_name")
        merge_records(history, records, first_deliveries, last_batch)
