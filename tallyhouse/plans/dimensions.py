"""Maintain the two dimension tables: KYC history and hourly close prices.

Each merge detects changes first and writes no rows if there are none. Changed keys are recorded
in the change log for the gold update to read.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.candles import merge_closes
from tallyhouse.operators.history import (
    detect_history_changes,
    initialize_history,
    upsert_history,
    with_validity,
)
from tallyhouse.operators.pricing import get_hourly_closes
from tallyhouse.plans.changes import record_changes
from tallyhouse.sources.lookups import build_key_lookup
from tallyhouse.sources.partitioning import BY_CLOSING_QUARTER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import Progress, VersionedTable


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the KYC history table at `path`. Versions closed in past quarters keep their files."""
    return VersionedTable(spark, path, BY_CLOSING_QUARTER)


def snapshot_export(
    history: VersionedTable, export: DataFrame, progress: Progress = None
) -> DataFrame:
    """Merge an export of staged users into a `history_table`, creating it on the first run.

    Returns every version with its merge `action`: 'inserted', 'closed' or 'kept'. The merge is
    idempotent.
    """
    if not history.exists():
        history.replace(initialize_history(export), progress)
        return history.read().withColumn("action", lit("inserted"))
    existing = history.read()
    changes = materialize(
        detect_history_changes(history.read([None]), export), "changes"
    )
    _commit_history_changes(
        history, changes, history.partitioning.periods_of(changes), progress
    )
    return upsert_history(existing.withColumn("action", lit("kept")), changes)


def snapshot_extracts(history: VersionedTable, extracts: DataFrame) -> None:
    """Merge extracts into the history table in date order, resuming after the last merged date."""
    extract_date = col("extract_date")
    if watermark := history.progress():
        extracts = extracts.filter(extract_date > lit(watermark).cast("date"))
    for (day,) in sorted(extracts.select(extract_date).distinct().collect()):
        snapshot_export(
            history, extracts.filter(extract_date == day), progress=day.isoformat()
        )
    if not history.exists():
        history.replace(initialize_history(extracts))


def merge_records(
    history: VersionedTable,
    records: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    progress: Progress = None,
) -> None:
    """Merge user records, including late-arriving ones, into a `history_table` in event-time order.

    `deduplicate` selects one record per version. History is rebuilt only for the users in
    `records`.
    """
    if not history.exists():
        history.replace(with_validity(deduplicate(records)), progress)
        return
    existing = history.read().join(
        build_key_lookup(records, "user_id"), "user_id", "left_semi"
    )
    existing = materialize(existing, "known")
    rebuilt = with_validity(
        deduplicate(records.unionByName(existing.select(*records.columns)))
    )
    changes = materialize(
        rebuilt.select(*existing.columns).exceptAll(existing), "changes"
    )
    replaced = existing.join(changes, ["user_id", "valid_from"], "left_semi")
    periods = history.partitioning.periods_of(changes.unionByName(replaced))
    _commit_history_changes(history, changes, periods, progress)


def _commit_history_changes(
    history: VersionedTable,
    changes: DataFrame,
    periods: set[date | None],
    progress: Progress,
) -> None:
    if periods or progress not in (None, history.progress()):
        existing = history.read(periods)
        history.add(
            upsert_history(existing, changes.select(*existing.columns)),
            periods,
            progress,
        )
        record_changes(history, changes.select("user_id", "valid_from"))


def sync_closes(closes: VersionedTable, rates: DataFrame) -> None:
    """Overwrite the hourly closes from the staged `rates`, skipping the write if nothing changed."""
    new_closes = get_hourly_closes(rates)
    if closes.exists():
        changes = materialize(diff_closes(closes.read(), new_closes), "changes")
        _replace_closes_if_changed(closes, new_closes, changes)
    else:
        closes.replace(new_closes)


def _replace_closes_if_changed(
    closes: VersionedTable, new_closes: DataFrame, changes: DataFrame
) -> None:
    if not changes.isEmpty():
        closes.replace(new_closes)
        record_changes(closes, changes.select("symbol", "open_time"))


def diff_closes(old_closes: DataFrame, new_closes: DataFrame) -> DataFrame:
    """Return the symmetric difference of two sets of hourly closes."""
    row_counts = old_closes.unionByName(new_closes).groupBy(*old_closes.columns).count()
    return row_counts.filter(col("count") == 1).drop("count")


def upsert_closes(closes: VersionedTable, rates: DataFrame) -> DataFrame:
    """Upsert staged candles into the hourly closes table, creating it on the first run.

    Returns every close with its merge `action`. The upsert is idempotent.
    """
    if not closes.exists():
        closes.replace(get_hourly_closes(rates))
        return closes.read().withColumn("action", lit("inserted"))
    merged = materialize(
        merge_closes(closes.read(), get_hourly_closes(rates)), "closes"
    )
    _replace_closes_if_changed(
        closes, merged.drop("action"), merged.filter(col("action") != "kept")
    )
    return merged
