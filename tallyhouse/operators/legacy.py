"""Legacy business rules, kept for reconciling historical figures during a migration.

They differ from the standard rules in five ways, and should not be used for reporting:

* a currency matches a candle only if it equals the pair symbol, and dollars have no rate;
* candles are joined by date, so a transaction fans out to one row per candle of its day;
* amounts and rates are 32-bit floats;
* only the exact status 'completed' counts as completed;
* the marts group by the exact timestamp and only label it with a period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, lit, to_date, when

from tallyhouse.functions.cleaning import finite_or_null
from tallyhouse.functions.periods import period_start
from tallyhouse.operators.enrichment import (
    ENRICHED_COLUMNS,
    LEVEL_COLUMN,
    with_fact_columns,
    with_level_at_transaction,
)
from tallyhouse.operators.pricing import (
    RATE_COLUMN,
    with_transaction_date,
    with_usd_amount,
)
from tallyhouse.operators.skew import repartition_by_row_count

# The fact columns required to build the marts.
MART_INPUT_COLUMNS = ("user_id", LEVEL_COLUMN, "transaction_date", "amount_usd")


def _as_float(name: str) -> Column:
    return finite_or_null(col(name).cast("float"))


def price_by_date(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each staged transaction once per candle of its date. Unmatched rows get a null rate."""
    amounts = {
        name: _as_float(name) for name in ("source_amount", "destination_amount")
    }
    df = with_transaction_date(transactions).withColumns(amounts)
    candles = rates.select(
        "symbol",
        to_date("close_time").alias("_day"),
        _as_float("close_price").alias(RATE_COLUMN),
    )
    join_condition = (col("source_currency") == col("symbol")) & (
        to_date("transaction_date") == col("_day")
    )
    return with_usd_amount(
        df.join(candles, join_condition, "left").drop("symbol", "_day")
    )


def enrich(transactions: DataFrame, history: DataFrame, rates: DataFrame) -> DataFrame:
    """Add KYC levels and USD amounts. Levels are joined before the candle join fans out rows."""
    with_level = with_level_at_transaction(with_transaction_date(transactions), history)
    return price_by_date(with_level, rates).select(*ENRICHED_COLUMNS)


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Return the transactions whose status is exactly 'completed'."""
    return transactions.filter(col("status") == "completed")


def to_facts(enriched: DataFrame) -> DataFrame:
    """Build the legacy fact table from completed transactions."""
    return with_fact_columns(filter_completed(enriched))


def build_daily_mart(facts: DataFrame) -> DataFrame:
    """Aggregate facts by user, level and exact timestamp, and label each row with its date.

    The grouping key is nearly unique, so the facts are counted and repartitioned into small tasks
    before aggregation. The count is an extra action, so `facts` should be materialized.
    """
    facts = repartition_by_row_count(
        facts.select(*MART_INPUT_COLUMNS), facts.count(), "user_id", "transaction_date"
    )
    totals = facts.groupBy("user_id", LEVEL_COLUMN, "transaction_date").agg(
        count("*").alias("num_transactions"),
        F.sum("amount_usd").alias("total_amount_usd"),
    )
    return totals.select(to_date("transaction_date").alias("day"), "*").drop(
        "transaction_date"
    )


def relabel_to_grain(daily_mart: DataFrame, grain: str) -> DataFrame:
    """Relabel daily rows with the start of their month or quarter, without re-aggregating."""
    return daily_mart.select(date_trunc(grain, "day").alias(grain), "*").drop("day")


def compare_by_month(legacy_facts: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare legacy and standard row counts, priced counts and USD volume per month and level."""
    month = period_start("transaction_date", "month").alias("month")
    facts_by_side = {"legacy": legacy_facts, "standard": facts}
    legacy, standard = (
        df.select(
            month,
            LEVEL_COLUMN,
            lit(side).alias("side"),
            col("amount_usd").cast("double"),
        )
        for side, df in facts_by_side.items()
    )
    measures = []
    for side in facts_by_side:
        amount = when(col("side") == side, col("amount_usd"))
        measures += [
            count_if(col("side") == side).alias(f"{side}_rows"),
            count(amount).alias(f"{side}_priced"),
            F.sum(amount).alias(f"{side}_usd"),
        ]
    return legacy.unionByName(standard).groupBy("month", LEVEL_COLUMN).agg(*measures)
