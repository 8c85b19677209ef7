"""Full and incremental builds of all warehouse layers from the three raw tables."""

from pyspark.sql import DataFrame

from tallyhouse.operators import legacy
from tallyhouse.operators.history import history_as_snapshotted, history_from_extracts
from tallyhouse.operators.staging import stage_transactions, stage_users
from tallyhouse.plans import gold, silver
from tallyhouse.plans.dimensions import snapshot_export, sync_closes, upsert_closes
from tallyhouse.plans.silver import (
    STAGED_RATES,
    STAGED_TRANSACTIONS,
    STAGED_USERS,
    RawTables,
)
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.partitioning import BY_TRANSACTION_DAY, PERIOD_COLUMN


def snapshot_users(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Merge the loaded user export into the KYC history, which persists across loads and builds."""
    history = silver.stored_history(warehouse)
    snapshot_export(history, stage_users(warehouse.table(raw_tables.users)))
    warehouse.publish(silver.HISTORY_TABLE, history)


def build_models(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Build or rebuild every layer using the stored KYC history. Transactions are read once."""
    silver.publish_staging(warehouse, raw_tables)
    sync_closes(silver.get_closes_table(warehouse), warehouse.table(STAGED_RATES))
    silver.publish_silver(warehouse)
    gold.rebuild_gold(warehouse, warehouse.table(STAGED_TRANSACTIONS))


def build_warehouse(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Rebuild the KYC history from dated user extracts, then rebuild all other layers."""
    _backfill_history(warehouse, raw_tables)
    build_models(warehouse, raw_tables)


def update_warehouse(
    warehouse: Warehouse,
    raw_tables: RawTables,
    user_export: DataFrame | None = None,
    candles: DataFrame | None = None,
    run_no: int | None = None,
) -> None:
    """Build the warehouse on the first run; on later runs, rewrite only what new input affects.

    New input consists of raw transactions past the `loaded_at` high-water mark, a staged
    `user_export`, and staged `candles`, which are upserted by symbol and hour.
    """
    history = silver.stored_history(warehouse)
    closes = silver.get_closes_table(warehouse)
    silver.publish_staging(warehouse, raw_tables)
    if not history.exists():
        _backfill_history(warehouse, raw_tables)
    if not closes.exists():
        sync_closes(closes, warehouse.table(STAGED_RATES))
    if user_export is not None:
        snapshot_export(history, user_export)
    if candles is not None:
        upsert_closes(closes, candles)
    silver.publish_silver(warehouse)
    transactions = stage_transactions(warehouse.table(raw_tables.transactions))
    gold.update_gold(warehouse, transactions, "loaded_at", run_no)


def build_legacy_warehouse(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Build all layers using the legacy rules. Requires a dedicated warehouse."""
    silver.publish_staging(warehouse, raw_tables)
    history = silver.stored_history(warehouse)
    history.replace(history_as_snapshotted(warehouse.table(STAGED_USERS)))
    silver.publish_legacy_silver(warehouse)
    inputs = (
        warehouse.table(STAGED_TRANSACTIONS),
        history.read(),
        warehouse.table(STAGED_RATES),
    )
    facts = publish_facts(warehouse, legacy.to_facts(legacy.enrich(*inputs)))
    daily_mart = warehouse.replace_table(
        gold.MARTS["day"], legacy.build_daily_mart(facts)
    )
    for grain in ("month", "quarter"):
        warehouse.replace_table(
            gold.MARTS[grain], legacy.relabel_to_grain(daily_mart, grain)
        )


def publish_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Overwrite the gold fact table and return the rows read back from it."""
    return warehouse.replace_table(gold.FACTS, facts, BY_TRANSACTION_DAY).drop(
        PERIOD_COLUMN
    )


def _backfill_history(warehouse: Warehouse, raw_tables: RawTables) -> None:
    extracts = stage_users(warehouse.table(raw_tables.users))
    silver.stored_history(warehouse).replace(history_from_extracts(extracts))
