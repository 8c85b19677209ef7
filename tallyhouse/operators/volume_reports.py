"""Reports on completed transaction volume by period, KYC level, currency pair, user and cohort."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.cleaning import clean_currency_code
from tallyhouse.functions.measures import (
    VOLUME_MEASURES,
    rollup_volume_measures,
    volume_measures,
)
from tallyhouse.functions.periods import explode_grains, period_start
from tallyhouse.operators.enrichment import LEVEL_COLUMN, with_level_at_transaction
from tallyhouse.operators.trailing import to_events, compute_trailing_totals
from tallyhouse.sources.scratch import materialize

ROLLING_WINDOWS = {"24h": timedelta(hours=24), "30d": timedelta(days=30)}


def _period_column(grain: str) -> Column:
    return period_start("transaction_date", grain).alias(grain)


def aggregate_by_period(facts: DataFrame) -> DataFrame:
    """Aggregate volume by day, month and quarter, rolling up daily totals from a single scan."""
    daily_totals = facts.groupBy(_period_column("day")).agg(*volume_measures())
    periods = daily_totals.select(explode_grains("day"), *VOLUME_MEASURES)
    return periods.groupBy("grain", "period_start").agg(*rollup_volume_measures())


def aggregate_by_level(facts: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate volume by period and KYC level at transaction time."""
    return facts.groupBy(_period_column(grain), LEVEL_COLUMN).agg(*volume_measures())


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute distinct users and volume by month and KYC level, for reconciliation after a rewrite."""
    num_users = count_distinct("user_id").alias("num_users")
    return facts.groupBy(_period_column("month"), LEVEL_COLUMN).agg(
        num_users, *volume_measures()
    )


def aggregate_by_currency_pair(priced: DataFrame, grain: str = "quarter") -> DataFrame:
    """Compute distinct users and volume by period and ordered currency pair."""
    pair = [
        clean_currency_code(name).alias(name)
        for name in ("source_currency", "destination_currency")
    ]
    num_users = count_distinct("user_id").alias("num_users")
    return priced.groupBy(_period_column(grain), *pair).agg(
        num_users, *volume_measures()
    )


def get_top_users(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` users by USD volume for each month and KYC level.

    Spark applies the rank limit in every map task before the shuffle, so a group's reducer receives
    `top_n` rows from each map task rather than all of the month's users.
    """
    totals = (
        facts.dropna(subset=["user_id", "transaction_date", "amount_usd"])
        .groupBy(_period_column("month"), LEVEL_COLUMN, "user_id")
        .agg(*volume_measures())
    )
    # Round so that floating-point summation order does not affect how equal totals are ranked.
    rank_window = Window.partitionBy("month", LEVEL_COLUMN).orderBy(
        F.round("total_amount_usd", 6).desc(), "user_id"
    )
    return (
        totals.withColumn("user_rank", row_number().over(rank_window))
        .filter(col("user_rank") <= top_n)
        .select(
            "month",
            LEVEL_COLUMN,
            "user_rank",
            "user_id",
            "num_transactions",
            "total_amount_usd",
        )
    )


def compute_rolling_user_volume(priced: DataFrame, history: DataFrame) -> DataFrame:
    """Return the KYC level and volume over `ROLLING_WINDOWS` for each user and transaction time."""
    totals = compute_trailing_totals(
        materialize(to_events(priced), "events"), ROLLING_WINDOWS
    )
    totals = totals.withColumnRenamed("instant", "transaction_date")
    return with_level_at_transaction(totals, history).select(
        "user_id", "transaction_date", LEVEL_COLUMN, *totals.columns[2:]
    )


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute the transaction count and USD total (0 if none is priced) for each day with facts."""
    return (
        facts.filter(col("transaction_date").isNotNull())
        .groupBy(_period_column("day"))
        .agg(
            count("*").alias("num_transactions"),
            coalesce(F.sum("amount_usd"), lit(0.0)).alias("total_amount_usd"),
        )
    )


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Add a row for each missing `day` between the first and last, with nulls in the other columns.

    Each row is exploded into the dates up to the next row, so the aggregation that produces `daily`
    runs only once. The unpartitioned window contains only one row per day.
    """
    end_day = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    exploded = daily.withColumn("_until", end_day).withColumn(
        "_day", explode(sequence("day", "_until"))
    )
    is_original = col("_day") == col("day")
    values = [
        when(is_original, col(name)).alias(name)
        for name in daily.columns
        if name != "day"
    ]
    return exploded.select(col("_day").alias("day"), *values)


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with a 7-day moving average and month/quarter-to-date totals."""
    total = col("total_amount_usd")
    seven_day_window = Window.orderBy("day").rowsBetween(-6, 0)

    def sum_period_to_date(grain: str) -> Column:
        return F.sum(total).over(
            Window.partitionBy(period_start("day", grain)).orderBy("day")
        )

    return (
        fill_missing_days(compute_daily_totals(facts))
        .fillna(0)
        .withColumns(
            {
                "avg_7d_usd": avg(total).over(seven_day_window),
                "month_to_date_usd": sum_period_to_date("month"),
                "quarter_to_date_usd": sum_period_to_date("quarter"),
            }
        )
    )


def aggregate_by_cohort(facts: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Compute cohort size, active users and volume by sign-up month and transaction month."""
    cohorts = (
        raw_users.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(period_start(F.min("created_at"), "month").alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    # Pre-aggregate to one row per user and month to avoid skew in the join.
    monthly_user_totals = (
        facts.dropna(subset=["user_id", "transaction_date"])
        .groupBy("user_id", _period_column("month"))
        .agg(*volume_measures())
    )
    activity = (
        monthly_user_totals.join(cohorts, "user_id")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"), *rollup_volume_measures())
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "month", "cohort_size", "active_users", *VOLUME_MEASURES
    )
