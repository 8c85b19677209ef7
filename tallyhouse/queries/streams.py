"""Queries that run a streaming job over all available input, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import staging
from tallyhouse.operators.history import HISTORY_COLUMNS
from tallyhouse.plans.dimensions import sync_closes
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    ENRICHED_COLUMNS,
    LAYER_CTES,
    VOLUME_AGGREGATES,
)
from tallyhouse.streaming import dimensions, rate_matching, transactions
from tallyhouse.streaming.running import await_all


def _read_transaction_stream(inputs: Inputs) -> DataFrame:
    return staging.stage_transactions(inputs.stream("raw_transactions")).drop(
        "loaded_at"
    )


def _read_rate_stream(inputs: Inputs) -> DataFrame:
    return staging.stage_rates(inputs.stream("raw_rates"))


def _build_dimensions(inputs: Inputs) -> transactions.Dimensions:
    """Write the dimension tables once, so each micro-batch only reads their current versions."""
    history_table = inputs.table_for("history")
    closes_table = inputs.table_for("closes")
    history_table.replace(inputs.history())
    sync_closes(closes_table, inputs.rates())
    return transactions.Dimensions(history=history_table.read, rates=closes_table.read)


def stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming transactions with their USD amount and point-in-time KYC level."""
    inputs = Inputs(spark, data_dir)
    table = transactions.get_enriched_table(spark, inputs.folder_for("enriched"))
    await_all(
        transactions.enrich_stream(
            _read_transaction_stream(inputs), _build_dimensions(inputs), table
        )
    )
    return table.read()


STREAM_TRANSACTIONS_SQL = f"{LAYER_CTES} SELECT {ENRICHED_COLUMNS} FROM enriched"


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream, however late duplicates arrive, keeping corrections."""
    inputs = Inputs(spark, data_dir)
    table = transactions.get_deduplicated_table(spark, inputs.folder_for("deliveries"))
    await_all(transactions.deduplicate_stream(_read_transaction_stream(inputs), table))
    return table.read()


STREAM_DEDUP_TRANSACTIONS_SQL = (
    f"{LAYER_CTES} SELECT DISTINCT * EXCLUDE (loaded_at) FROM transactions"
)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain completed USD volume by hour and KYC level from the transaction stream."""
    inputs = Inputs(spark, data_dir)
    stream = _read_transaction_stream(inputs)
    table = inputs.table_for("hourly-volume")
    await_all(
        transactions.maintain_hourly_volume(stream, _build_dimensions(inputs), table)
    )
    return table.read()


STREAM_HOURLY_VOLUME_SQL = f"""{LAYER_CTES}
SELECT date_trunc('hour', transaction_date) AS hour_start, kyc_level_at_transaction, {VOLUME_AGGREGATES}
FROM facts WHERE transaction_date IS NOT NULL GROUP BY ALL"""


def stream_kyc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain KYC history from the user stream, ordering late-arriving versions by event time."""
    inputs = Inputs(spark, data_dir)
    stream = staging.stage_users(inputs.stream("user_extracts"))
    table = inputs.history_table()
    await_all(dimensions.maintain_history(stream, table))
    return table.read().select(*HISTORY_COLUMNS)


STREAM_KYC_HISTORY_SQL = f"{LAYER_CTES} SELECT * FROM history"


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest close price from the candle stream."""
    inputs = Inputs(spark, data_dir)
    table = inputs.table_for("latest-closes")
    await_all(dimensions.maintain_latest_closes(_read_rate_stream(inputs), table))
    return table.read()


STREAM_LATEST_RATES_SQL = f"""{LAYER_CTES}
SELECT * FROM closes QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)"""


def stream_rate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price streaming transactions as their candles arrive, and mark unmatched ones as pending."""
    inputs = Inputs(spark, data_dir)
    table = rate_matching.get_matched_table(spark, inputs.folder_for("matched"))
    await_all(
        rate_matching.match_rates(
            _read_transaction_stream(inputs), _read_rate_stream(inputs), table
        )
    )
    return table.read()


STREAM_RATE_MATCHING_SQL = f"""{LAYER_CTES}
SELECT transaction_id, transaction_date, source_currency, source_amount, close_rate_to_usd,
       amount_usd, if(close_rate_to_usd IS NULL, 'pending', 'priced') AS rate_state
FROM priced"""
