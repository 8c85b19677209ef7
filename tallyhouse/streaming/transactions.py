"""Streaming jobs that enrich, deduplicate and aggregate staged transactions.

These jobs use no watermark, because rows can arrive months late and must still be counted. Spark's
state store would therefore grow without bound, so the output table serves as the state instead.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import rollup_volume_measures, volume_measures
from tallyhouse.functions.periods import floor_hour
from tallyhouse.operators.enrichment import LEVEL_COLUMN, filter_completed, enrich
from tallyhouse.schemas import ENRICHED_TRANSACTION_SCHEMA, STAGED_TRANSACTION_SCHEMA
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.lookups import build_key_lookup
from tallyhouse.sources.partitioning import Partitioning, within_ranges
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.running import start_foreach_batch, start_idempotent_updates


@dataclass(frozen=True)
class Dimensions:
    """Callables that read the KYC history and the staged rates.

    They are invoked for every batch, because a DataFrame caches its initial file listing.
    """

    history: Callable[[], DataFrame]
    rates: Callable[[], DataFrame]

    def enrich(self, transactions_df: DataFrame) -> DataFrame:
        """Enrich transactions using the current dimension data."""
        return enrich(transactions_df, self.history(), self.rates())


def get_enriched_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table for `enrich_stream`."""
    return BatchTable(spark, path, ENRICHED_TRANSACTION_SCHEMA)


def enrich_stream(
    transactions_df: DataFrame,
    dimensions: Dimensions,
    table: BatchTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each transaction with its point-in-time rate and KYC level, however late it arrives."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(dimensions.enrich(batch_df), batch_id)

    return start_foreach_batch(transactions_df, table.path, append_batch, every)


def get_deduplicated_table(
    spark: SparkSession, path: str, grain: str = "day"
) -> BatchTable:
    """Return the output table for `deduplicate_stream`."""
    partitioning = Partitioning("created_at", grain)
    return BatchTable(
        spark,
        path,
        STAGED_TRANSACTION_SCHEMA,
        partitioning,
        sort_by=("transaction_id",),
    )


def deduplicate_stream(
    transactions_df: DataFrame, table: BatchTable, every: timedelta | None = None
) -> StreamingQuery:
    """Append each distinct row once. Corrections differ in at least one column, so they are kept.

    A duplicate has the same timestamp and id as its original. The scan is therefore pruned to the
    batch's partitions and id ranges, and only rows with a matching id are compared on all columns.
    """
    columns = table.schema.names

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id > 0:
            id_ranges = table.partitioning.ranges_of(batch_df, "transaction_id")
            existing_df = table.read_before(batch_id, set(id_ranges))
            in_range_df = existing_df.filter(
                within_ranges("transaction_id", id_ranges.values())
            )
            matched_df = in_range_df.join(
                build_key_lookup(batch_df, "transaction_id"),
                "transaction_id",
                "left_semi",
            )
            join_conditions = [
                new_df[name].eqNullSafe(matched_df[name]) for name in columns
            ]
            new_df = new_df.join(matched_df, join_conditions, "left_anti")
        table.write(new_df, batch_id)

    return start_foreach_batch(
        transactions_df.select(*columns), table.path, append_new_rows, every
    )


def maintain_hourly_volume(
    transactions_df: DataFrame,
    dimensions: Dimensions,
    table: VersionedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally aggregate completed transaction volume by `hour_start` and KYC level."""

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        hour_start = floor_hour("transaction_date").alias("hour_start")
        totals_df = (
            dimensions.enrich(batch_df)
            .groupBy(hour_start, LEVEL_COLUMN)
            .agg(*volume_measures())
        )
        if table.exists():
            combined_df = totals_df.unionByName(table.read())
            totals_df = combined_df.groupBy("hour_start", LEVEL_COLUMN).agg(
                *rollup_volume_measures()
            )
        table.replace(totals_df, progress=batch_id)

    completed_df = filter_completed(transactions_df).filter(
        col("created_at").isNotNull()
    )
    return start_idempotent_updates(completed_df, table, update_totals, every)
