"""Streaming jobs that incrementally update the KYC history and the latest close prices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.history import first_sightings
from tallyhouse.operators.pricing import get_latest_closes
from tallyhouse.plans.dimensions import merge_records
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.running import start_idempotent_updates


def maintain_history(
    extracts_df: DataFrame, table: VersionedTable, every: timedelta | None = None
) -> StreamingQuery:
    """Merge a stream of staged extract rows into the KYC history, regardless of arrival order.

    `table` is a `plans.dimensions.history_table`. It also stores each version's `extract_date`,
    because an earlier extract containing that version may arrive late.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_records(table, batch_df, first_sightings, progress=batch_id)

    kyc_records_df = extracts_df.select(
        "user_id", "kyc_level", "created_at", "updated_at", "extract_date"
    )
    return start_idempotent_updates(kyc_records_df, table, merge_batch, every)


def maintain_latest_closes(
    rates_df: DataFrame, table: VersionedTable, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest close from a stream of staged candles, ignoring older candles."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch_df.unionByName(table.read()) if table.exists() else batch_df
        )
        table.replace(get_latest_closes(candidates_df), progress=batch_id)

    closes_df = rates_df.select("symbol", "open_time", "close_price", "num_trades")
    return start_idempotent_updates(closes_df, table, upsert_batch, every)
