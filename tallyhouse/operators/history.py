"""KYC history: a Type 2 slowly changing dimension (SCD2) built from staged user records.

A version is valid from `valid_from` (its record's `updated_at`, inclusive) to `valid_to`
(exclusive, null for the current version). Each new `updated_at` creates a version, even if the
level is unchanged. A user's versions have no overlaps or gaps, and their state before the first
version is unknown.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct, unix_date, when

from tallyhouse.operators.ordering import max_row_per_key, min_row_per_key, with_lead
from tallyhouse.operators.staging import USER_RECENCY_COLUMNS

HISTORY_COLUMNS = (
    "user_id",
    "kyc_level",
    "created_at",
    "updated_at",
    "valid_from",
    "valid_to",
)

_VERSION_KEY = ("user_id", "updated_at")


def _filter_dated_records(users: DataFrame) -> DataFrame:
    return users.filter(col("updated_at").isNotNull())


def with_validity(versions: DataFrame) -> DataFrame:
    """Add `valid_from` and `valid_to` to records that are unique by user and `updated_at`."""
    with_valid_from = versions.withColumn("valid_from", col("updated_at"))
    return with_lead(
        with_valid_from, "user_id", "valid_from", {"valid_to": "valid_from"}
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return each user's current version."""
    return history.filter(col("valid_to").isNull())


def first_sightings(extracts: DataFrame) -> DataFrame:
    """Deduplicate versions, preferring the earliest extract and then the highest KYC level."""
    ranked = _filter_dated_records(extracts).withColumn(
        "earliness", -unix_date("extract_date")
    )
    order_by = ["earliness", "kyc_level", "created_at", "extract_date"]
    return max_row_per_key(ranked, _VERSION_KEY, order_by).drop("earliness")


def history_from_extracts(extracts: DataFrame) -> DataFrame:
    """Build the history from every version in any extract, including out-of-order arrivals."""
    return with_validity(first_sightings(extracts)).select(*HISTORY_COLUMNS)


def first_deliveries(users: DataFrame) -> DataFrame:
    """Deduplicate landed records like `first_sightings`, using `file_name` as delivery order."""
    tiebreakers = ["kyc_level", "created_at"]
    per_file = max_row_per_key(
        _filter_dated_records(users), [*_VERSION_KEY, "file_name"], tiebreakers
    )
    return min_row_per_key(per_file, _VERSION_KEY, ["file_name", *tiebreakers])


def get_latest_per_extract(extracts: DataFrame) -> DataFrame:
    """Return the latest record per user and extract, ignoring those with a null `updated_at`."""
    return max_row_per_key(
        _filter_dated_records(extracts),
        ["user_id", "extract_date"],
        USER_RECENCY_COLUMNS,
    )


def history_as_snapshotted(extracts: DataFrame) -> DataFrame:
    """Build the history in one pass, as if `detect_history_changes` ran on each extract in order.

    A snapshot reads one record per user and extract, and accepts it only if it is newer than all
    previous ones. The result can therefore omit versions that `history_from_extracts` includes.
    """
    # Each window partition has one row per extract, regardless of the user's record count.
    user_window = Window.partitionBy("user_id").orderBy("extract_date")
    high_watermark = F.max("updated_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshots = get_latest_per_extract(extracts).withColumn("seen", high_watermark)
    accepted = snapshots.filter(
        col("seen").isNull() | (col("updated_at") > col("seen"))
    )
    versions = accepted.withColumns(
        {
            "valid_from": col("updated_at"),
            "valid_to": lead("updated_at").over(user_window),
        }
    )
    return versions.select(*HISTORY_COLUMNS)


def initialize_history(export: DataFrame) -> DataFrame:
    """Build the initial history from an export of staged users, with one open version per user."""
    latest_records = max_row_per_key(
        _filter_dated_records(export), ["user_id"], USER_RECENCY_COLUMNS
    )
    open_versions = latest_records.withColumns(
        {"valid_from": col("updated_at"), "valid_to": lit(None).cast("timestamp")}
    )
    return open_versions.select(*HISTORY_COLUMNS)


def detect_history_changes(history: DataFrame, export: DataFrame) -> DataFrame:
    """Return versions changed by an export of staged users, with `action` 'inserted' or 'closed'.

    A record newer than the user's open version closes it and inserts a new one. Older or equally
    recent records are ignored, and users missing from the export keep their open version.
    """
    version = struct(*HISTORY_COLUMNS[1:])
    existing = get_current_versions(history).select("user_id", version.alias("old"))
    incoming = initialize_history(export).select("user_id", version.alias("new"))
    old, new = col("old"), col("new")
    inserted = new.withField("action", lit("inserted"))
    closed = old.withField("valid_to", new["valid_from"]).withField(
        "action", lit("closed")
    )
    changes = when(old.isNull(), array(inserted)).when(
        new["updated_at"] > old["updated_at"], array(closed, inserted)
    )
    return incoming.join(existing, "user_id", "left").select("user_id", inline(changes))


def upsert_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the history, matching on `user_id` and `updated_at`."""
    unchanged = history.join(
        changes.select(*_VERSION_KEY), list(_VERSION_KEY), "left_anti"
    )
    return changes.unionByName(unchanged)
