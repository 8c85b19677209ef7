"""The gold layer: the fact table, and the daily, monthly and quarterly marts.

Every table is partitioned by its own grain, and each commit checkpoints the source versions it has
processed. An update reads the changes recorded since that checkpoint and rewrites only the affected
partitions. A run interrupted at any step can be completed by rerunning it.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.periods import GRAINS
from tallyhouse.operators import enrichment
from tallyhouse.operators.marts import roll_up, union_marts, build_user_mart
from tallyhouse.operators.pricing import with_transaction_date
from tallyhouse.plans.changes import (
    read_changes_since,
    read_changed_days_since,
    record_days,
)
from tallyhouse.plans.restatement import (
    find_level_changes,
    build_level_corrections,
    find_rate_changes,
    repriced,
    with_corrected_levels,
)
from tallyhouse.plans.silver import get_closes_table, stored_history
from tallyhouse.schemas import STAGED_TRANSACTION_SCHEMA
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.lookups import can_broadcast, materialize_lookup_with_size
from tallyhouse.sources.partitioning import (
    BY_TRANSACTION_DAY,
    FEW_PERIODS,
    PERIOD_COLUMN,
    Partitioning,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import VersionedTable

FACTS = "gold.fact_transactions"
MARTS = {
    "day": "gold.agg_transactions_daily",
    "month": "gold.agg_transactions_monthly",
    "quarter": "gold.agg_transactions_quarterly",
}


@dataclass(frozen=True)
class _SourceVersions:
    """The fact table's checkpoint: both dimension versions and the arrival high watermark."""

    run_no: int
    history: int
    closes: int
    arrival: str | None = None
    arrived_through: str | None = None


def get_fact_table(warehouse: Warehouse) -> VersionedTable:
    """Return the warehouse's fact table."""
    return warehouse.versioned(FACTS, BY_TRANSACTION_DAY)


def get_mart_table(warehouse: Warehouse, grain: str) -> VersionedTable:
    """Return the warehouse's mart table for `grain`."""
    return warehouse.versioned(MARTS[grain], Partitioning(grain, grain))


def rebuild_gold(
    warehouse: Warehouse,
    transactions: DataFrame,
    arrival_column: str | None = None,
    run_no: int = 1,
) -> None:
    """Fully rebuild facts and marts from staged transactions and the history and closes tables.

    If `arrival_column` is given, record its high watermark so `update_gold` can resume from it.
    """
    history = stored_history(warehouse)
    closes = get_closes_table(warehouse)
    watermark = arrival_column and _get_high_watermark(transactions, arrival_column)
    checkpoint = _SourceVersions(
        run_no, history.version(), closes.version(), arrival_column, watermark
    )
    facts_df = _build_facts(warehouse, transactions)
    get_fact_table(warehouse).replace(facts_df, asdict(checkpoint), gathered=True)
    refresh_marts(warehouse)


def update_gold(
    warehouse: Warehouse,
    transactions: DataFrame,
    arrival_column: str,
    run_no: int | None = None,
) -> None:
    """Incrementally update facts and marts, building them if needed. The result matches a full rebuild.

    `transactions` must contain all staged transactions, and `arrival_column` must strictly increase
    with each load. A daily partition is rewritten if it has new facts, or if a change to the history
    or closes table affects one of its facts. Rewritten mart rows are tagged with `run_no`, which
    defaults to the previous run number plus one.
    """
    facts = get_fact_table(warehouse)
    checkpoint = _SourceVersions(**facts.progress()) if facts.progress() else None
    if not checkpoint or checkpoint.arrival != arrival_column:
        rebuild_gold(warehouse, transactions, arrival_column, run_no or 1)
        return
    refresh_marts(warehouse)

    if checkpoint.arrived_through is not None:
        watermark = lit(checkpoint.arrived_through).cast(
            transactions.schema[arrival_column].dataType
        )
        transactions = transactions.filter(col(arrival_column) > watermark)
    next_checkpoint = replace(
        checkpoint,
        history=stored_history(warehouse).version(),
        closes=get_closes_table(warehouse).version(),
        arrived_through=_get_high_watermark(transactions, arrival_column)
        or checkpoint.arrived_through,
    )
    if next_checkpoint == checkpoint:
        return
    new_transactions = enrichment.filter_completed(transactions).select(
        *STAGED_TRANSACTION_SCHEMA.names
    )
    new_days = BY_TRANSACTION_DAY.periods_of(with_transaction_date(new_transactions))
    affected_days, facts_df = _restate_facts(
        warehouse, checkpoint, next_checkpoint, new_days
    )
    if new_days:
        facts_df = _build_facts(warehouse, new_transactions).unionByName(facts_df)
    progress = asdict(replace(next_checkpoint, run_no=run_no or checkpoint.run_no + 1))
    facts.add(facts_df, replacing=affected_days, progress=progress, gathered=True)
    record_days(facts, affected_days)
    refresh_marts(warehouse)


def refresh_marts(warehouse: Warehouse) -> None:
    """Publish the fact table and recompute the mart partitions whose facts have changed.

    The daily mart is built from the facts, and each coarser mart is rolled up from the previous one.
    """
    source = facts = get_fact_table(warehouse)
    warehouse.publish(FACTS, facts)
    run_no = lit(_SourceVersions(**facts.progress()).run_no)
    for source_grain, grain in zip((None, *GRAINS), GRAINS, strict=False):
        mart = get_mart_table(warehouse, grain)
        to_mart_periods = mart.partitioning.periods_holding
        changed_days = read_changed_days_since(facts, mart.progress() or 0)
        stale_periods = to_mart_periods(
            source.periods() | mart.periods() if changed_days is None else changed_days
        )
        if stale_periods or not mart.exists():
            source_df = source.read(
                period
                for period in source.periods()
                if to_mart_periods([period]) <= stale_periods
            )
            totals = (
                roll_up(source_df, source_grain, grain)
                if source_grain
                else build_user_mart(source_df, grain)
            )
            totals = totals.withColumn("run_no", run_no)
            mart.add(
                totals,
                stale_periods,
                progress=facts.version(),
                gathered=len(stale_periods) <= FEW_PERIODS,
            )
        warehouse.publish(MARTS[grain], mart)
        source = mart


def compact_facts(table: VersionedTable) -> None:
    """Rewrite a fact table, clustering each partition by user and transaction time.

    Files then cover disjoint user ranges, so Parquet statistics let a single-user query skip nearly
    all of them. Range boundaries are sampled, so a skewed user's rows are split by time.
    """
    table.replace(table.read(), cluster_by=["user_id", "transaction_date"])


def compact_gold(warehouse: Warehouse) -> None:
    """Compact and publish the fact table. Compaction changes no values, so it invalidates no marts."""
    refresh_marts(warehouse)
    facts = get_fact_table(warehouse)
    compact_facts(facts)
    record_days(facts, [])
    warehouse.publish(FACTS, facts)


def stacked_marts(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three published marts."""
    return union_marts(
        {
            grain: warehouse.table(name).drop(PERIOD_COLUMN)
            for grain, name in MARTS.items()
        }
    )


def _get_high_watermark(transactions: DataFrame, arrival_column: str) -> str | None:
    return transactions.agg(F.max(arrival_column).cast("string")).first()[0]


def _build_facts(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Build fact rows from staged transactions, repartitioned by day."""
    dimensions = stored_history(warehouse).read(), get_closes_table(warehouse).read()
    staged = transactions.select(*STAGED_TRANSACTION_SCHEMA.names)
    return enrichment.to_facts(
        enrichment.enrich(staged, *dimensions, BY_TRANSACTION_DAY)
    )


def _restate_facts(
    warehouse: Warehouse,
    checkpoint: _SourceVersions,
    next_checkpoint: _SourceVersions,
    new_days: set[date | None],
) -> tuple[set[date | None], DataFrame]:
    """Return the days to rewrite and their existing facts, restated and partitioned by day.

    These are `new_days` plus any day with an outdated KYC level or rate. Existing facts are already
    partitioned by day, so they are shuffled only if the changes are unknown or too large to broadcast.
    """
    facts = get_fact_table(warehouse)
    affected_days = set(new_days)
    corrections = []
    has_history_log = True
    if next_checkpoint.history != checkpoint.history:
        history = stored_history(warehouse)
        versions = history.read()
        changed_keys = read_changes_since(history, checkpoint.history)
        if has_history_log := changed_keys is not None:
            versions = versions.join(
                changed_keys, ["user_id", "valid_from"], "left_semi"
            )
        level_changes = find_level_changes(facts, materialize(versions, "new-versions"))
        level_changes = materialize(level_changes, "relevelled")
        affected_days |= BY_TRANSACTION_DAY.periods_of(level_changes)
        corrections.append(
            (with_corrected_levels, build_level_corrections(level_changes))
        )
    if next_checkpoint.closes != checkpoint.closes:
        closes = get_closes_table(warehouse)
        changed_hours = read_changes_since(closes, checkpoint.closes)
        if changed_hours is None:
            changed_hours = facts.read().select(
                col("transaction_date").alias("open_time")
            )
        affected_days |= BY_TRANSACTION_DAY.periods_of(
            find_rate_changes(facts, closes.read(), changed_hours)
        )
        corrections.append((repriced, closes.read()))

    facts_df = facts.read(affected_days)
    preserves_partitioning = True
    if not affected_days:
        return affected_days, facts_df
    if not has_history_log:
        return affected_days, _build_facts(
            warehouse, enrichment.drop_enrichment_columns(facts_df)
        )
    for apply_correction, source_df in corrections:
        lookup, num_bytes = materialize_lookup_with_size(source_df, "fixes")
        facts_df = apply_correction(facts_df, lookup)
        preserves_partitioning = preserves_partitioning and can_broadcast(
            lookup, num_bytes
        )
    return affected_days, (
        facts_df if preserves_partitioning else BY_TRANSACTION_DAY.gather(facts_df)
    )
