"""Incremental loads into time-partitioned tables, rewriting only the affected partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tallyhouse.functions.periods import is_in_periods
from tallyhouse.operators.enrichment import filter_completed, enrich, to_facts
from tallyhouse.operators.marts import build_user_mart
from tallyhouse.operators.pricing import with_transaction_date
from tallyhouse.operators.skew import split_skewed_keys
from tallyhouse.operators.staging import (
    TRANSACTION_DETAIL_COLUMNS,
    get_latest_transactions,
)
from tallyhouse.sources.lookups import (
    broadcast_if_small,
    can_broadcast,
    build_key_lookup,
    materialize_with_size,
)
from tallyhouse.sources.partitioning import (
    BY_TRANSACTION_DAY,
    FEW_PERIODS,
    within_ranges,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import VersionedTable


def append_newer(table: VersionedTable, enriched: DataFrame, run_no: int) -> None:
    """Append the enriched rows that are strictly newer than the table's latest `transaction_date`.

    This is the cheapest refresh, but it misses late-arriving rows; see `append_unseen`. If the table
    has no rows with a timestamp, it is overwritten with all of `enriched`.
    """
    df = enriched.withColumn("run_no", lit(run_no))
    event_time = col("transaction_date")
    periods = table.periods() - {None}
    if not periods:
        table.replace(df)
        return
    (latest_micros,) = (
        table.read([max(periods)]).agg(unix_micros(F.max(event_time))).first()
    )
    # Spark pushes this predicate down through the enrichment joins into the scans.
    table.add(df.filter(event_time > timestamp_micros(lit(latest_micros))))


def append_unseen(table: VersionedTable, enriched: DataFrame, run_no: int) -> None:
    """Append newly loaded rows whose ID is not yet in the table, regardless of their event time.

    The table stores the latest `loaded_at` as a high watermark. The batch at the watermark is reread
    in case it was incomplete. Use `merge_facts` to apply corrections to existing IDs.
    """
    loaded_at = col("loaded_at")
    if (watermark_micros := table.progress()) is not None:
        enriched = enriched.filter(loaded_at >= timestamp_micros(lit(watermark_micros)))
    batch_df = materialize(enriched, "load")
    (latest_micros,) = batch_df.agg(unix_micros(F.max(loaded_at))).first()
    new_rows = batch_df.drop("loaded_at").withColumn("run_no", lit(run_no))
    if table.exists():
        existing_ids = build_key_lookup(
            _read_rows_with_matching_ids(table, new_rows), "transaction_id"
        )
        new_rows = new_rows.join(existing_ids, "transaction_id", "left_anti")
    periods = table.partitioning.periods_of(batch_df) if table.partitioning else ()
    table.add(new_rows, progress=latest_micros, gathered=len(periods) <= FEW_PERIODS)


def _read_rows_with_matching_ids(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Read the rows of `table` whose transaction ID appears in `df`, across all partitions.

    IDs increase over time, so filtering on the ID ranges in `df` skips most files.
    """
    id_ranges = BY_TRANSACTION_DAY.ranges_of(df, "transaction_id").values()
    candidates = table.read().filter(within_ranges("transaction_id", id_ranges))
    return candidates.join(df.select("transaction_id"), "transaction_id", "left_semi")


def merge_facts(
    table: VersionedTable,
    batch_df: DataFrame,
    history: DataFrame,
    rates: DataFrame,
    run_no: int,
) -> None:
    """Merge a batch of staged transactions into a fact table that has one row per ID.

    Each ID's latest version in the batch is upserted if completed; otherwise its existing row is
    deleted. A correction may move a transaction to another partition, so existing IDs and timestamps
    are looked up first, and only partitions with rows to remove or add are rewritten. Their other
    rows are copied without a shuffle. `batch_df` is scanned several times, so it should be materialized.
    """
    latest = _get_latest_versions(batch_df).withColumn("run_no", lit(run_no))
    new_facts = to_facts(enrich(latest, history, rates, table.partitioning))
    if not table.exists():
        table.replace(new_facts, gathered=True)
        return
    with_dates = with_transaction_date(latest)
    matched = _read_rows_with_matching_ids(table, with_dates).select(
        "transaction_id", "transaction_date"
    )
    matched, num_bytes = materialize_with_size(matched, "leaving")
    periods = table.partitioning.periods_of(
        matched.union(filter_completed(with_dates).select(matched.columns))
    )
    matched_ids = broadcast_if_small(matched.select("transaction_id"), num_bytes)
    unchanged = table.read(periods).join(matched_ids, "transaction_id", "left_anti")
    if not can_broadcast(matched, num_bytes):
        unchanged = table.partitioning.gather(unchanged)
    table.add(unchanged.unionByName(new_facts), replacing=periods, gathered=True)


def _get_latest_versions(batch_df: DataFrame) -> DataFrame:
    """Return the latest version of each ID in a batch. Full rows are shuffled only for duplicate IDs."""
    unique_rows, duplicates = split_skewed_keys(batch_df, "transaction_id", 1)
    columns = "transaction_id", *TRANSACTION_DETAIL_COLUMNS
    if duplicates is None:
        return unique_rows.select(*columns)
    deduplicated = materialize(
        get_latest_transactions(duplicates).select(*columns), "versions"
    )
    return unique_rows.select(*columns).union(deduplicated)


def refresh_days(
    mart: VersionedTable, facts: VersionedTable, new_facts: DataFrame
) -> set[date | None]:
    """Recompute a daily mart for the days affected by `new_facts`, and return those days.

    `facts` must already contain the new facts. Each day is recomputed rather than incremented, so
    rerunning a refresh does not double count. If both tables are partitioned by day, as they are in
    the warehouse, no other day is read or written.
    """
    days = BY_TRANSACTION_DAY.periods_of(new_facts)
    partition_facts = facts.read(facts.partitioning.periods_holding(days))
    rebuilt = build_user_mart(partition_facts, "day").filter(
        is_in_periods(col("day"), days)
    )
    periods = mart.partitioning.periods_holding(days)
    if mart.partitioning.grain != "day":
        rebuilt = rebuilt.unionByName(
            mart.read(periods).filter(~is_in_periods(col("day"), days))
        )
    mart.add(rebuilt, replacing=periods)
    return days
