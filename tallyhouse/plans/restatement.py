"""Restate stored facts after late-arriving dimension changes.

Each job takes the changed dimension rows, reads only the partitions they can affect, rewrites only
those with stale facts, and returns the changed facts. Jobs compare against the stored state, so
they are idempotent, and passing the full dimension picks up any missed changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tallyhouse.operators.enrichment import LEVEL_COLUMN, with_level_at_transaction
from tallyhouse.operators.pricing import RATE_COLUMN, with_hourly_rate, with_usd_amount
from tallyhouse.plans.changes import record_days
from tallyhouse.sources.lookups import as_lookup
from tallyhouse.sources.partitioning import Partitioning
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import VersionedTable

_USER_TIME_KEYS = ["user_id", "transaction_date"]


def find_rate_changes(
    facts: VersionedTable, closes: DataFrame, hours: DataFrame
) -> DataFrame:
    """Find facts with a changed `new_rate` (possibly null) in the partitions covering `hours`."""
    periods = Partitioning("open_time", facts.partitioning.grain).periods_of(hours)
    priced = with_hourly_rate(facts.read(periods), closes, name="new_rate")
    return priced.filter(~col("new_rate").eqNullSafe(col(RATE_COLUMN)))


def repriced(stored: DataFrame, closes: DataFrame) -> DataFrame:
    """Reprice stored facts using the full set of hourly `closes`."""
    return with_usd_amount(with_hourly_rate(stored, closes))


def restate_rates(facts: VersionedTable, closes: DataFrame) -> DataFrame:
    """Reprice facts that have a different hourly rate in `closes`, leaving the rest unchanged."""
    stale_facts = find_rate_changes(facts, closes, closes).filter(
        col("new_rate").isNotNull()
    )
    changes = stale_facts.select(
        "transaction_id",
        "transaction_date",
        "source_currency",
        col(RATE_COLUMN).alias("old_rate"),
        "new_rate",
        col("amount_usd").alias("old_amount_usd"),
        (col("source_amount") * col("new_rate")).alias("new_amount_usd"),
    )
    changes = materialize(changes, "revalued")
    if periods := facts.partitioning.periods_of(changes):
        priced = with_hourly_rate(facts.read(periods), closes, name="new_rate")
        restated = with_usd_amount(
            priced.withColumn(RATE_COLUMN, coalesce("new_rate", RATE_COLUMN))
        )
        facts.add(restated.drop("new_rate"), replacing=periods)
        record_days(facts, periods)
    return changes


def find_level_changes(facts: VersionedTable, versions: DataFrame) -> DataFrame:
    """Find facts whose point-in-time KYC level differs in `versions`, with old and new levels."""
    start_periods = Partitioning("valid_from", facts.partitioning.grain).periods_of(
        versions
    )
    periods = {
        period
        for period in facts.periods()
        if period and start_periods and period >= min(start_periods)
    }
    stored = facts.read(periods).select(
        "transaction_id", *_USER_TIME_KEYS, col(LEVEL_COLUMN).alias("old_level")
    )
    return (
        with_level_at_transaction(stored, versions)
        .filter(
            col("kyc_valid_from").isNotNull()
            & ~col(LEVEL_COLUMN).eqNullSafe(col("old_level"))
        )
        .select(*stored.columns, col(LEVEL_COLUMN).alias("new_level"))
    )


def build_level_corrections(changes: DataFrame) -> DataFrame:
    """Deduplicate `find_level_changes` output to one `correction` per user and timestamp."""
    return changes.select(
        *_USER_TIME_KEYS, struct("new_level").alias("correction")
    ).distinct()


def with_corrected_levels(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply `build_level_corrections` output to stored facts, leaving unmatched facts unchanged."""
    correction = col("correction")
    level = when(correction.isNull(), col(LEVEL_COLUMN)).otherwise(
        correction["new_level"]
    )
    corrected = stored.join(corrections, _USER_TIME_KEYS, "left").withColumn(
        LEVEL_COLUMN, level
    )
    return corrected.select(*stored.columns)


def restate_levels(facts: VersionedTable, versions: DataFrame) -> DataFrame:
    """Update the KYC level of facts covered by `versions`, leaving the rest unchanged."""
    changes = materialize(find_level_changes(facts, versions), "relevelled")
    if periods := facts.partitioning.periods_of(changes):
        corrections = as_lookup(build_level_corrections(changes), "corrections")
        facts.add(
            with_corrected_levels(facts.read(periods), corrections), replacing=periods
        )
        record_days(facts, periods)
    return changes
