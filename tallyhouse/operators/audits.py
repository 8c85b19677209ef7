"""Audits of reported volume: excluded rows, restatements and pricing anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.cleaning import clean_currency_code, is_completed
from tallyhouse.functions.periods import period_start
from tallyhouse.operators.enrichment import filter_completed
from tallyhouse.operators.ordering import max_row_per_key
from tallyhouse.operators.pricing import (
    RATE_COLUMN,
    get_hourly_closes,
    price_as_of,
    price_at_daily_close,
    price_hourly,
    with_hourly_rate,
    with_transaction_date,
)
from tallyhouse.operators.rate_scope import SIDES
from tallyhouse.operators.staging import TRANSACTION_DETAIL_COLUMNS, nullify_non_finite


def reconcile(raw_transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Count raw rows by month and `outcome`: 'priced', or the first matching exclusion reason."""
    df = price_hourly(nullify_non_finite(raw_transactions), rates)
    outcome = (
        when(col("txn_id").isNull(), "no_id")
        .when(~coalesce(is_completed(), lit(False)), "not_completed")
        .when(col("source_amount").isNull(), "no_amount")
        .when(col(RATE_COLUMN).isNotNull(), "priced")
        .when(
            coalesce(clean_currency_code("source_currency"), lit("")) == "",
            "no_currency",
        )
        .when(col("transaction_date").isNull(), "no_time")
        .otherwise("no_rate")
    )
    totals = df.groupBy(
        period_start("transaction_date", "month").alias("month"),
        outcome.alias("outcome"),
    ).agg(count("*").alias("num_rows"), F.sum("amount_usd").alias("total_amount_usd"))
    reported_usd = when(col("outcome") == "priced", col("total_amount_usd"))
    return totals.withColumn("total_amount_usd", reported_usd)


def compare_reported_to_final(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each month's completed volume as of month end with its value after all loads."""
    # Only a transaction's latest version in each load month can be current at month end, so
    # deduplicate to one row per ID and load month, however often it was redelivered.
    loads = transactions.withColumn("load_month", period_start("loaded_at", "month"))
    versions = max_row_per_key(
        loads,
        ["transaction_id", "load_month"],
        ["loaded_at", *TRANSACTION_DETAIL_COLUMNS],
    )
    version_window = Window.partitionBy("transaction_id").orderBy("load_month")
    month = col("month")
    replaced_in = col("replaced_in")
    versions = versions.withColumns(
        {
            "month": period_start("created_at", "month"),
            "replaced_in": lead("load_month").over(version_window),
        }
    )
    conditions = {
        "reported": (col("load_month") <= month)
        & (replaced_in.isNull() | (replaced_in > month)),
        "final": replaced_in.isNull(),
    }
    counts = [
        count_if(condition).alias(f"{name}_count")
        for name, condition in conditions.items()
    ]
    sums = [
        F.sum(when(condition, col("amount_usd"))).alias(f"{name}_usd")
        for name, condition in conditions.items()
    ]
    totals = (
        price_hourly(filter_completed(versions), rates)
        .groupBy("month")
        .agg(*counts, *sums)
    )
    months = transactions.select(period_start("created_at", "month").alias("month"))
    return (
        months.dropna()
        .distinct()
        .join(totals, "month", "left")
        .fillna(0, [f"{name}_count" for name in conditions])
    )


def find_off_market_transactions(
    transactions: DataFrame,
    rates: DataFrame,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1,
) -> DataFrame:
    """Return completed transactions with an out-of-range `value_ratio` (destination/source USD)."""
    closes = get_hourly_closes(rates)
    df = with_transaction_date(filter_completed(transactions))
    for side in SIDES:
        df = with_hourly_rate(df, closes, currency=f"{side}_currency")
        df = df.withColumn(f"{side}_usd", col(f"{side}_amount") * col(RATE_COLUMN))
    source_usd = col("source_usd")
    destination_usd = col("destination_usd")
    ratio = try_divide(destination_usd, source_usd)
    # Rounding avoids floating-point false positives at the bounds. It is slow, so check it last.
    is_off_market = ~ratio.between(min_ratio, max_ratio) & ~F.round(ratio, 9).between(
        min_ratio, max_ratio
    )
    return df.filter((source_usd > 0) & (destination_usd > 0) & is_off_market).select(
        "transaction_id",
        "user_id",
        "transaction_date",
        "source_currency",
        "destination_currency",
        source_usd,
        destination_usd,
        ratio.alias("value_ratio"),
    )


def compare_pricing_methods(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the monthly count and USD total of completed transactions priced by each method."""
    methods = {
        "hourly": price_hourly,
        "as_of": price_as_of,
        "daily_close": price_at_daily_close,
    }
    df, measures = filter_completed(transactions), []
    for name, price_fn in methods.items():
        df = price_fn(df, rates).withColumnRenamed("amount_usd", name)
        measures += [
            count(name).alias(f"{name}_priced"),
            F.sum(name).alias(f"{name}_usd"),
        ]
    month = period_start("transaction_date", "month").alias("month")
    return df.groupBy(month).agg(count("*").alias("num_transactions"), *measures)
