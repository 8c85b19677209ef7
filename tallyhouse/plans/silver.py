"""The bronze and silver layers.

bronze  stg_users, stg_transactions, stg_rates    views of the raw tables
silver  kyc_history, hourly_closes                tables
        int_transactions_enriched                 view
"""

from dataclasses import dataclass

from tallyhouse.operators.intervals import bucket_versions
from tallyhouse.plans import views
from tallyhouse.plans.dimensions import history_table
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.versioned import VersionedTable

STAGED_USERS = "bronze.stg_users"
STAGED_TRANSACTIONS = "bronze.stg_transactions"
STAGED_RATES = "bronze.stg_rates"
HISTORY_TABLE = "silver.kyc_history"
CLOSES_TABLE = "silver.hourly_closes"
ENRICHED_VIEW = "silver.int_transactions_enriched"


@dataclass(frozen=True)
class RawTables:
    """Names of the raw source tables for a warehouse."""

    transactions: str = "raw.raw_transactions"
    users: str = "raw.user_extracts"
    rates: str = "raw.raw_rates"


def stored_history(warehouse: Warehouse) -> VersionedTable:
    """Return the warehouse's KYC history table."""
    return history_table(warehouse.spark, warehouse.path(HISTORY_TABLE))


def get_closes_table(warehouse: Warehouse) -> VersionedTable:
    """Return the warehouse's close price table, with one row per symbol and hour."""
    return warehouse.versioned(CLOSES_TABLE)


def publish_staging(warehouse: Warehouse, raw_tables: RawTables) -> None:
    """Publish the three bronze views."""
    catalog_name = warehouse.catalog_name
    warehouse.replace_view(
        STAGED_USERS, views.staged_users_sql(catalog_name(raw_tables.users))
    )
    warehouse.replace_view(
        STAGED_TRANSACTIONS,
        views.staged_transactions_sql(catalog_name(raw_tables.transactions)),
    )
    warehouse.replace_view(
        STAGED_RATES, views.staged_rates_sql(catalog_name(raw_tables.rates))
    )


def publish_silver(warehouse: Warehouse) -> None:
    """Publish the KYC history, the hourly closes and the enriched transactions view over them."""
    warehouse.publish(CLOSES_TABLE, get_closes_table(warehouse))
    query = views.enriched_transactions_sql(
        _publish_kyc_history(warehouse), warehouse.catalog_name(CLOSES_TABLE)
    )
    warehouse.replace_view(ENRICHED_VIEW, query)


def publish_legacy_silver(warehouse: Warehouse) -> None:
    """Publish the silver layer using the legacy rules, which price from all staged candles."""
    transactions_with_level = _publish_kyc_history(warehouse)
    rates = warehouse.catalog_name(STAGED_RATES)
    warehouse.replace_view(
        ENRICHED_VIEW,
        views.legacy_enriched_transactions_sql(transactions_with_level, rates),
    )


def _publish_kyc_history(warehouse: Warehouse) -> str:
    """Publish the KYC history and return SQL that joins staged transactions to their levels.

    If any user has a long history, a time-bucketed copy is also stored for the view to join on.
    """
    warehouse.publish(HISTORY_TABLE, stored_history(warehouse))
    versions = f"({views.user_versions_sql(warehouse.catalog_name(HISTORY_TABLE))})"
    bucketed = bucket_versions(warehouse.spark.sql(versions), "user_id")
    grid_tables = [
        warehouse.pin(f"silver.kyc_grid_{depth}", grid)
        for depth, grid in enumerate(bucketed.grids)
    ]
    if grid_tables:
        versions = warehouse.pin("silver.kyc_cells", bucketed.versions)
    transactions = warehouse.catalog_name(STAGED_TRANSACTIONS)
    return views.transactions_with_level_sql(
        transactions, versions, grid_tables, bucketed.keys
    )
