"""Queries that apply the legacy rules to reconcile historical figures. See `operators.legacy`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import legacy
from tallyhouse.operators.pricing import PRICED_COLUMNS
from tallyhouse.plans.gold import stacked_marts
from tallyhouse.plans.warehouse import build_legacy_warehouse
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    ENRICHED_COLUMNS,
    GRAINS,
    LAYER_CTES,
    month,
    period,
)
from tallyhouse.sources.scratch import materialize_narrow

_LEGACY_LAYERS = f"""{LAYER_CTES}, legacy_priced AS (
    SELECT *, source_amount * close_rate_to_usd AS amount_usd
    FROM (SELECT t.* REPLACE (TRY_CAST(source_amount AS FLOAT) AS source_amount,
                              TRY_CAST(destination_amount AS FLOAT) AS destination_amount),
                 TRY_CAST(close_price AS FLOAT) AS close_rate_to_usd
          FROM coded t
          LEFT JOIN rates ON symbol = source_currency
              AND CAST(close_time AS DATE) = CAST(transaction_date AS DATE))
), legacy_enriched AS (
    SELECT p.*, kyc_level AS kyc_level_at_transaction
    FROM legacy_priced p
    ASOF LEFT JOIN snapshotted s
        ON s.user_id = CAST(p.user_id AS VARCHAR) AND valid_from <= transaction_date
), legacy_totals AS (
    SELECT transaction_date, user_id, kyc_level_at_transaction, count(*) AS num_transactions,
           sum(CAST(amount_usd AS DOUBLE)) AS total_amount_usd
    FROM legacy_enriched WHERE status = 'completed' GROUP BY ALL
)"""
_TOTALS = "user_id, kyc_level_at_transaction, num_transactions, total_amount_usd FROM legacy_totals"


def rate_join_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join transactions to every same-day candle whose symbol equals the source currency."""
    inputs = Inputs(spark, data_dir)
    return legacy.price_by_date(inputs.transactions(), inputs.rates()).select(
        *PRICED_COLUMNS
    )


RATE_JOIN_LITERAL_SQL = (
    f"{_LEGACY_LAYERS} SELECT {', '.join(PRICED_COLUMNS)} FROM legacy_priced"
)


def enrich_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy silver layer, preserving the fan-out from its date-level rate join."""
    inputs = Inputs(spark, data_dir)
    return legacy.enrich(
        inputs.transactions(), inputs.stored_snapshot(), inputs.rates()
    )


ENRICH_LITERAL_SQL = f"{_LEGACY_LAYERS} SELECT {ENRICHED_COLUMNS} FROM legacy_enriched"


def agg_daily_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy daily mart: one row per user, level and exact timestamp, labeled by date."""
    facts = legacy.to_facts(enrich_literal(spark, data_dir))
    return legacy.build_daily_mart(
        materialize_narrow(facts.select(*legacy.MART_INPUT_COLUMNS), "facts")
    )


AGG_DAILY_LITERAL_SQL = (
    f"{_LEGACY_LAYERS} SELECT CAST(transaction_date AS DATE) AS day, {_TOTALS}"
)


def agg_monthly_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy monthly mart: daily rows relabeled with the month's start timestamp."""
    return legacy.relabel_to_grain(agg_daily_literal(spark, data_dir), "month")


AGG_MONTHLY_LITERAL_SQL = f"""{_LEGACY_LAYERS}
SELECT CAST(date_trunc('month', transaction_date) AS TIMESTAMP) AS month, {_TOTALS}"""


def agg_quarterly_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy quarterly mart: daily rows relabeled with the quarter's start timestamp."""
    return legacy.relabel_to_grain(agg_daily_literal(spark, data_dir), "quarter")


AGG_QUARTERLY_LITERAL_SQL = f"""{_LEGACY_LAYERS}
SELECT CAST(date_trunc('quarter', transaction_date) AS TIMESTAMP) AS quarter, {_TOTALS}"""


def build_marts_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse with the legacy rules and return the union of its three marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    build_legacy_warehouse(warehouse, inputs.register_raw_tables(warehouse))
    return stacked_marts(warehouse)


BUILD_MARTS_LITERAL_SQL = f"""{_LEGACY_LAYERS}
SELECT grain, {period("grain")} AS period_start, {_TOTALS}, {GRAINS}"""


def migration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare legacy and standard fact counts and USD volume by month and KYC level."""
    legacy_facts = legacy.to_facts(enrich_literal(spark, data_dir))
    return legacy.compare_by_month(legacy_facts, Inputs(spark, data_dir).facts())


MIGRATION_COMPARISON_SQL = f"""{_LEGACY_LAYERS}
SELECT {month()} AS month, kyc_level_at_transaction,
       count(*) FILTER (is_old) AS legacy_rows, count(amount_usd) FILTER (is_old) AS legacy_priced,
       sum(amount_usd) FILTER (is_old) AS legacy_usd, count(*) FILTER (NOT is_old) AS standard_rows,
       count(amount_usd) FILTER (NOT is_old) AS standard_priced,
       sum(amount_usd) FILTER (NOT is_old) AS standard_usd
FROM (SELECT transaction_date, kyc_level_at_transaction, amount_usd, false AS is_old FROM facts
      UNION ALL
      SELECT transaction_date, kyc_level_at_transaction, amount_usd, true
      FROM legacy_enriched WHERE status = 'completed')
GROUP BY ALL"""
