"""Silver and gold transactions, enriched with USD amounts and point-in-time KYC levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.cleaning import is_completed
from tallyhouse.operators.history import get_current_versions
from tallyhouse.operators.intervals import join_point_in_time
from tallyhouse.operators.pricing import (
    RATE_COLUMN,
    get_hourly_closes,
    price_hourly,
    with_transaction_date,
)
from tallyhouse.schemas import ENRICHED_TRANSACTION_SCHEMA
from tallyhouse.sources.lookups import (
    as_lookup,
    can_broadcast,
    materialize_lookup_with_size,
)
from tallyhouse.sources.partitioning import Partitioning

LEVEL_COLUMN = "kyc_level_at_transaction"

ENRICHED_COLUMNS = tuple(ENRICHED_TRANSACTION_SCHEMA.names)

# `currency` is the destination currency, while `amount_usd` is derived from the source amount.
FACT_COLUMNS = (
    "transaction_id",
    "user_id",
    "source_amount",
    "destination_amount",
    "source_currency",
    "currency",
    RATE_COLUMN,
    "amount_usd",
    "status",
    "transaction_date",
    LEVEL_COLUMN,
)


def cast_user_id_like(df: DataFrame) -> Column:
    """Cast `user_id` to its type in `df`, so that only the smaller side of a join is cast."""
    return col("user_id").try_cast(df.schema["user_id"].dataType).alias("user_id")


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Return completed transactions, ignoring case and surrounding whitespace in the status."""
    return transactions.filter(is_completed())


def with_level_at_transaction(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the user's KYC level as of `transaction_date`, and `kyc_valid_from`.

    Both are null before a user's first version, since backfilling would assume an unknown level.
    """
    versions = history.select(
        cast_user_id_like(df),
        col("kyc_level").alias(LEVEL_COLUMN),
        "valid_from",
        "valid_to",
    )
    joined = join_point_in_time(df, versions, "user_id", "transaction_date")
    return joined.withColumnRenamed("valid_from", "kyc_valid_from").drop("valid_to")


def with_current_level(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the user's latest level as `current_kyc_level`, and `kyc_valid_from`."""
    current = get_current_versions(history).select(
        cast_user_id_like(df),
        col("kyc_level").alias("current_kyc_level"),
        col("valid_from").alias("kyc_valid_from"),
    )
    joined = df.join(as_lookup(current, "current-levels"), "user_id", "left")
    return joined.select(*df.columns, *current.columns[1:])


def _move_columns_first(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def enrich(
    transactions: DataFrame,
    history: DataFrame,
    rates: DataFrame,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Return one enriched row per staged transaction of any status, with extra columns last.

    If `partitioning` is given, the result is repartitioned for writing with that layout. Rates and
    USD amounts compress poorly, so they are added after as many shuffles as possible.
    """
    df = with_level_at_transaction(with_transaction_date(transactions), history)
    df = df.drop("kyc_valid_from")
    if partitioning is None:
        return _move_columns_first(price_hourly(df, rates), ENRICHED_COLUMNS)
    closes, num_bytes = materialize_lookup_with_size(get_hourly_closes(rates), "closes")
    if can_broadcast(closes, num_bytes):
        return _move_columns_first(
            price_hourly(partitioning.gather(df), closes), ENRICHED_COLUMNS
        )
    return _move_columns_first(
        partitioning.gather(price_hourly(df, closes)), ENRICHED_COLUMNS
    )


def with_fact_columns(enriched: DataFrame) -> DataFrame:
    """Rename and reorder enriched columns to match the fact table schema."""
    return _move_columns_first(
        enriched.withColumnRenamed("destination_currency", "currency"), FACT_COLUMNS
    )


def drop_enrichment_columns(facts: DataFrame) -> DataFrame:
    """Drop enrichment columns and restore staging names so stored facts can be re-enriched."""
    staged_names = {
        "currency": "destination_currency",
        "transaction_date": "created_at",
    }
    return facts.drop(RATE_COLUMN, "amount_usd", LEVEL_COLUMN).withColumnsRenamed(
        staged_names
    )


def to_facts(enriched: DataFrame) -> DataFrame:
    """Build the fact table rows. Spark pushes the status filter below the enrichment joins."""
    return with_fact_columns(filter_completed(enriched))
