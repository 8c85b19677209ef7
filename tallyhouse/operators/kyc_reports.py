"""KYC reports: point-in-time levels, level transitions and their effect on trading."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.cleaning import KYC_LEVELS, STATUSES, clean_status
from tallyhouse.functions.measures import rollup_volume_measures, volume_measures
from tallyhouse.functions.periods import days_between, period_start
from tallyhouse.operators.enrichment import (
    LEVEL_COLUMN,
    cast_user_id_like,
    with_current_level,
)
from tallyhouse.operators.intervals import is_valid_at
from tallyhouse.operators.ordering import with_lag
from tallyhouse.operators.skew import split_skewed_keys
from tallyhouse.operators.trailing import to_events, compute_trailing_totals
from tallyhouse.sources.lookups import as_lookup, build_key_lookup
from tallyhouse.sources.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)

# Maximum upgrades per user for the range join, which compares each fact with all of them.
MAX_RANGE_JOIN_UPGRADES = 16


def get_levels_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version valid at `as_of` and the current level for each user known then."""
    timestamp = lit(as_of)
    version = struct(
        col("kyc_level").alias("kyc_level_as_of"), "valid_from", "valid_to"
    )
    users = history.groupBy("user_id").agg(
        F.max(when(is_valid_at(timestamp), version)).alias("version"),
        F.max(when(col("valid_to").isNull(), col("kyc_level"))).alias(
            "current_kyc_level"
        ),
        count_if(col("valid_from") > timestamp).alias("num_later_versions"),
    )
    return users.filter(col("version").isNotNull()).select(
        "user_id", "version.*", "current_kyc_level", "num_later_versions"
    )


def summarize_level_transitions(history: DataFrame) -> DataFrame:
    """Count monthly transitions between valid levels and average the days at the previous level.

    Versions with a null or unknown level are dropped before transitions are detected.
    """
    versions = history.filter(col("kyc_level").isin(*KYC_LEVELS)).select(
        "user_id", "valid_from", col("kyc_level").alias("to_level")
    )
    versions = with_lag(versions, "user_id", "valid_from", {"from_level": "to_level"})
    level_changes = versions.filter(~col("to_level").eqNullSafe(col("from_level")))
    level_changes = with_lag(
        level_changes, "user_id", "valid_from", {"held_since": "valid_from"}
    )
    return (
        level_changes.filter(col("from_level").isNotNull())
        .groupBy(
            period_start("valid_from", "month").alias("month"), "from_level", "to_level"
        )
        .agg(
            count("*").alias("num_moves"),
            count_distinct("user_id").alias("num_users"),
            avg(days_between("held_since", "valid_from")).alias("avg_days_waited"),
        )
    )


def count_daily_users_by_level(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count users per level at the start of each day from `first_day` to `last_day`, inclusive.

    Instead of being exploded to one row per day, each version adds +1 to a running total on its
    first midnight and -1 the day after its last. Only the net deltas per level and day are shuffled.
    """
    start_date = lit(first_day).cast("date")
    end_date = lit(last_day).cast("date")

    def build_delta(time_col: str, delta: int) -> Column:
        next_midnight = date_add(to_date(col(time_col) - lit(_MICROSECOND)), 1)
        day = when(col(time_col).isNotNull(), greatest(next_midnight, start_date))
        return struct(day.alias("since"), lit(delta).alias("users"))

    deltas = (
        history.select(
            "kyc_level",
            inline(array(build_delta("valid_from", 1), build_delta("valid_to", -1))),
        )
        .filter(col("since") <= end_date)
        .groupBy("kyc_level", "since")
        .agg(F.sum("users").alias("users"))
    )
    level_window = Window.partitionBy("kyc_level").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "num_users": F.sum("users").over(level_window),
            "until": coalesce(date_sub(lead("since").over(level_window), 1), end_date),
        }
    )
    return running_totals.filter(col("num_users") > 0).select(
        explode(sequence("since", "until")).alias("day"), "kyc_level", "num_users"
    )


def compare_historical_to_current_levels(
    facts: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate user counts and volume by level at transaction time and current level."""
    # Pre-aggregate to avoid join skew: even the most active user has only one row per level.
    per_user = facts.groupBy("user_id", LEVEL_COLUMN).agg(*volume_measures())
    return (
        with_current_level(per_user, history)
        .groupBy(LEVEL_COLUMN, "current_kyc_level")
        .agg(count("user_id").alias("num_users"), *rollup_volume_measures())
    )


def compute_outcome_rates(transactions: DataFrame, grain: str = "month") -> DataFrame:
    """Compute status counts and the cancellation rate per period and level at transaction time."""
    status = col("status")
    counts = (
        transactions.withColumn("status", clean_status())
        .groupBy(period_start("transaction_date", grain).alias(grain), LEVEL_COLUMN)
        .agg(
            *(count_if(status == name).alias(f"num_{name}") for name in STATUSES),
            count("*").alias("num_rows"),
        )
    )
    total_canceled = col("num_canceled") + col("num_canceled_by_system")
    return counts.withColumns(
        {
            "num_other": col("num_rows") - col("num_completed") - total_canceled,
            "cancel_rate": total_canceled / col("num_rows"),
        }
    ).drop("num_rows")


def find_upgrades(history: DataFrame) -> DataFrame:
    """Return versions with a higher level than the previous version. Both levels must be valid."""
    versions = history.select(
        "user_id",
        col("valid_from").alias("upgraded_at"),
        col("kyc_level").alias("to_level"),
    )
    versions = with_lag(versions, "user_id", "upgraded_at", {"from_level": "to_level"})
    from_level = col("from_level")
    to_level = col("to_level")
    is_upgrade = (
        from_level.isin(*KYC_LEVELS)
        & to_level.isin(*KYC_LEVELS)
        & (to_level > from_level)
    )
    return versions.filter(is_upgrade).select(
        "user_id", "upgraded_at", from_level, to_level
    )


def compute_upgrade_effect(
    priced: DataFrame, history: DataFrame, window: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute the user's trade count and volume in the `window` before and after each upgrade.

    Trades at the exact upgrade time count as after.
    """
    upgrades = materialize(
        find_upgrades(history).withColumn("user_id", cast_user_id_like(priced)),
        "upgrades",
    )
    trades = to_events(priced)
    non_skewed, skewed = split_skewed_keys(upgrades, "user_id", MAX_RANGE_JOIN_UPGRADES)
    totals = _totals_by_range_join(non_skewed, trades, window)
    if skewed is not None:
        totals = totals.unionByName(_totals_by_trailing_windows(skewed, trades, window))
    period_filters = {"before": ~col("is_after"), "after": col("is_after")}
    per_upgrade = totals.groupBy("user_id", "upgraded_at").agg(
        *(
            F.sum(when(in_period, col(measure))).alias(f"{measure}_{period}")
            for measure in ("count", "usd")
            for period, in_period in period_filters.items()
        )
    )
    return (
        upgrades.join(per_upgrade, ["user_id", "upgraded_at"], "left")
        .fillna(0, ["count_before", "count_after"])
        .withColumn("user_id", col("user_id").cast("string"))
    )


def _totals_by_range_join(
    upgrades: DataFrame, trades: DataFrame, window: timedelta
) -> DataFrame:
    """Join each trade to every upgrade of the same user within `window` of it."""
    traded_at = col("instant")
    upgraded_at = col("upgraded_at")
    duration = lit(window)
    return (
        trades.join(as_lookup(upgrades, "upgrades"), "user_id")
        .filter(
            (traded_at >= upgraded_at - duration) & (traded_at < upgraded_at + duration)
        )
        .select(
            "user_id",
            upgraded_at,
            (traded_at >= upgraded_at).alias("is_after"),
            "count",
            "usd",
        )
    )


def _totals_by_trailing_windows(
    upgrades: DataFrame, trades: DataFrame, window: timedelta
) -> DataFrame:
    """Compute before and after totals without a range join, for users with many upgrades.

    Each of the two periods is a trailing window evaluated at the period's last microsecond.
    """
    offset = when(col("is_after"), lit(window - _MICROSECOND)).otherwise(
        lit(-_MICROSECOND)
    )
    window_ends = upgrades.withColumn(
        "is_after", explode(lit([False, True]))
    ).withColumn("instant", col("upgraded_at") + offset)
    markers = window_ends.select("user_id", "instant", lit(0).alias("count"))
    user_trades = trades.join(
        build_key_lookup(upgrades, "user_id"), "user_id", "left_semi"
    )
    events = user_trades.unionByName(markers, allowMissingColumns=True)
    totals = compute_trailing_totals(events, {"near": window}).toDF(
        "user_id", "instant", "count", "usd"
    )
    return window_ends.join(totals, ["user_id", "instant"]).select(
        "user_id", "upgraded_at", "is_after", "count", "usd"
    )
