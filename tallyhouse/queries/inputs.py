"""Shared query inputs: staged source tables and scratch storage."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators import enrichment, pricing, staging
from tallyhouse.operators.history import history_as_snapshotted, history_from_extracts
from tallyhouse.operators.records import conform_to_schema
from tallyhouse.plans.dimensions import history_table
from tallyhouse.plans.raw_loads import load_export
from tallyhouse.plans.silver import RawTables
from tallyhouse.schemas import CANDLE_SCHEMA, INPUT_TABLE_SCHEMAS
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.csv_exports import write_export
from tallyhouse.sources.landing import extract_archive_records, restore_archive
from tallyhouse.sources.partitioning import Partitioning
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import InputTables
from tallyhouse.sources.versioned import VersionedTable

_LEVEL_INTERVAL_COLUMNS = ("user_id", "kyc_level", "valid_from", "valid_to")


class Inputs(InputTables):
    """Provides the input tables in a data directory and the layers derived from them."""

    def transactions(self) -> DataFrame:
        """Return staged transactions, including `loaded_at`."""
        return staging.stage_transactions(self.read("raw_transactions"))

    def users(self) -> DataFrame:
        """Return staged users from the current export."""
        return staging.stage_users(self.read("raw_users"))

    def extracts(self) -> DataFrame:
        """Return staged historical user extracts, including `extract_date`."""
        return staging.stage_users(self.read("user_extracts"))

    def rates(self) -> DataFrame:
        """Return staged candles."""
        return staging.stage_rates(self.read("raw_rates"))

    def exported_rates(self) -> DataFrame:
        """Return staged candles from the archived per-symbol exports."""
        return staging.stage_rates(
            conform_to_schema(
                extract_archive_records(self.read("rate_files")), CANDLE_SCHEMA
            )
        )

    def history(self) -> DataFrame:
        """Build the SCD2 KYC history from all extracts."""
        return staging.cast_user_id_to_string(
            history_from_extracts(self._numbered_extracts())
        )

    def stored_history(self) -> DataFrame:
        """Materialize KYC levels and validity intervals for jobs that join or reread them."""
        history = history_from_extracts(self._numbered_extracts())
        return materialize(history.select(*_LEVEL_INTERVAL_COLUMNS), "history")

    def stored_snapshot(self) -> DataFrame:
        """Like `stored_history`, but keep only versions captured by snapshotting each extract."""
        snapshot = history_as_snapshotted(self._numbered_extracts())
        return materialize(snapshot.select(*_LEVEL_INTERVAL_COLUMNS), "history")

    def _numbered_extracts(self) -> DataFrame:
        """Return extracts with numeric user IDs, which sort and join faster than strings."""
        return staging.clean_users(self.read("user_extracts"))

    def dated(self) -> DataFrame:
        """Return staged transactions with their timestamp as `transaction_date`."""
        return pricing.with_transaction_date(self.transactions().drop("loaded_at"))

    def levelled(self) -> DataFrame:
        """Return all transactions with their point-in-time KYC level, without USD pricing."""
        return enrichment.with_level_at_transaction(self.dated(), self.stored_history())

    def priced_completed(self) -> DataFrame:
        """Return completed transactions with their USD amount, without KYC levels."""
        return pricing.price_hourly(
            enrichment.filter_completed(self.dated()), self.rates()
        )

    def enriched(self) -> DataFrame:
        """Return all transactions with their USD amount and point-in-time KYC level."""
        return enrichment.enrich(self.dated(), self.stored_history(), self.rates())

    def facts(self) -> DataFrame:
        """Return the fact table rows."""
        return enrichment.to_facts(self.enriched())

    def folder_for(self, label: str) -> str:
        """Create an empty scratch directory and return its path."""
        return create_scratch_folder(self.spark, label)

    def table_for(
        self, label: str, partitioning: Partitioning | None = None
    ) -> VersionedTable:
        """Return a new scratch table that has not been written yet."""
        return VersionedTable(self.spark, self.folder_for(label), partitioning)

    def history_table(self) -> VersionedTable:
        """Return a new scratch table for KYC history."""
        return history_table(self.spark, self.folder_for("history"))

    def warehouse(self) -> Warehouse:
        """Create an empty scratch warehouse with isolated namespaces."""
        return Warehouse(
            self.spark, self.folder_for("warehouse"), f"run_{uuid.uuid4().hex[:8]}_"
        )

    def register_raw_tables(self, warehouse: Warehouse) -> RawTables:
        """Register transactions, extracts and rates as external tables in the warehouse."""
        for name in ("raw_transactions", "user_extracts", "raw_rates"):
            warehouse.register(
                f"raw.{name}", self.path(name), INPUT_TABLE_SCHEMAS[name]
            )
        return RawTables("raw.raw_transactions", "raw.user_extracts", "raw.raw_rates")

    def load_as_export(
        self, warehouse: Warehouse, df: DataFrame, table_name: str, schema: StructType
    ) -> DataFrame:
        """Export `df` as CSV and load the export into the managed table `table_name`."""
        export_path = f"{self.folder_for('export')}/rows"
        multi_line = write_export(
            df.select(*schema.names), export_path, compressed=True
        )
        return load_export(warehouse, export_path, table_name, schema, multi_line)

    def landing_folder(self, archive_name: str) -> str:
        """Restore a line archive's CSV files to a new landing directory and return its path."""
        landing_dir = self.folder_for("landing")
        restore_archive(self.read(archive_name), landing_dir)
        return landing_dir
