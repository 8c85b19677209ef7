"""Queries that replay raw table loads through the incremental and restatement jobs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.periods import is_in_periods
from tallyhouse.operators import enrichment
from tallyhouse.operators.marts import build_user_mart
from tallyhouse.plans.dimensions import snapshot_export, upsert_closes
from tallyhouse.plans.gold import stacked_marts
from tallyhouse.plans.incremental import (
    append_newer,
    append_unseen,
    merge_facts,
    refresh_days,
)
from tallyhouse.plans.rate_repair import repair_rate_gaps
from tallyhouse.plans.restatement import restate_levels, restate_rates
from tallyhouse.plans.warehouse import update_warehouse
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.kyc import MERGED_HISTORY
from tallyhouse.queries.layers_sql import (
    CANDLE_DEDUP_ORDER,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    GRAINS,
    IS_COMPLETED,
    TRANSACTION_DEDUP_ORDER,
    LAYER_CTES,
    VOLUME_AGGREGATES,
    period,
)
from tallyhouse.queries.rates import FETCHED_CANDLES, UPSERTED_CLOSES
from tallyhouse.sources.partitioning import (
    BY_TRANSACTION_DAY,
    BY_TRANSACTION_MONTH,
    Partitioning,
)
from tallyhouse.sources.rate_endpoints import RecordedEndpoint
from tallyhouse.sources.versioned import VersionedTable

# Load cutoffs for all runs except the last, which has no cutoff.
EARLIER_RUNS = (datetime(2024, 5, 1, tzinfo=UTC), datetime(2024, 6, 1, tzinfo=UTC))
LAST_MART_BUILD = datetime(2024, 6, 30, tzinfo=UTC)


def _filter_by_loaded_at(
    df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    if since:
        df = df.filter(col("loaded_at") >= lit(since))
    return df.filter(col("loaded_at") < lit(before)) if before else df


def _run_incremental_appends(
    inputs: Inputs, append: Callable[[VersionedTable, DataFrame, int], None]
) -> DataFrame:
    table = inputs.table_for("enriched", BY_TRANSACTION_MONTH)
    enriched = enrichment.enrich(
        inputs.transactions(), inputs.stored_history(), inputs.rates()
    )
    for run_no, run_time in enumerate([*EARLIER_RUNS, None], start=1):
        append(table, _filter_by_loaded_at(enriched, None, run_time), run_no)
    return table.read().drop("loaded_at")


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table by appending only rows past its event-time high-water mark."""
    return _run_incremental_appends(Inputs(spark, data_dir), append_newer)


_LATER_APPENDS = "".join(f""", after_run_{run_no} AS (
    WITH stored AS (FROM after_run_{run_no - 1}),
         newest AS (SELECT max(transaction_date) AS latest FROM stored)
    SELECT stored.* FROM stored, newest WHERE latest IS NOT NULL
    UNION ALL
    SELECT e.*, {run_no} FROM enriched e, newest
    WHERE loaded_at < '{run_time}' AND (latest IS NULL OR transaction_date > latest)
)""" for run_no, run_time in [(2, "2024-06-01"), (3, "infinity")])
INCREMENTAL_APPEND_SQL = f"""{LAYER_CTES}, after_run_1 AS (
    SELECT *, 1 AS run_no FROM enriched WHERE loaded_at < '2024-05-01'
){_LATER_APPENDS}
SELECT {ENRICHED_COLUMNS}, run_no FROM after_run_3"""


def incremental_append_look_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table by appending each run's new ids, however late they arrive."""
    return _run_incremental_appends(Inputs(spark, data_dir), append_unseen)


_RUN_OF_LOAD = "CASE WHEN loaded_at < '2024-05-01' THEN 1 WHEN loaded_at < '2024-06-01' THEN 2 ELSE 3 END"
INCREMENTAL_APPEND_LOOK_BACK_SQL = f"""{LAYER_CTES}
SELECT {ENRICHED_COLUMNS}, {_RUN_OF_LOAD} AS run_no FROM enriched
QUALIFY run_no = min(run_no) OVER (PARTITION BY transaction_id)"""


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by merging each run's late, duplicate and corrected rows by id."""
    inputs = Inputs(spark, data_dir)
    table = inputs.table_for("facts", BY_TRANSACTION_DAY)
    transactions = inputs.transactions()
    history = inputs.stored_history()
    rates = inputs.rates()
    for run_no, load_window in enumerate(
        pairwise([None, *EARLIER_RUNS, None]), start=1
    ):
        merge_facts(
            table,
            _filter_by_loaded_at(transactions, *load_window),
            history,
            rates,
            run_no,
        )
    return table.read()


INCREMENTAL_FACT_MERGE_SQL = f"""{LAYER_CTES}
SELECT {FACT_COLUMNS}, {_RUN_OF_LOAD} AS run_no
FROM (SELECT * FROM enriched
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {TRANSACTION_DEDUP_ORDER}) = 1)
WHERE {IS_COMPLETED}"""


def incremental_rollup(
    spark: SparkSession, data_dir: str, last_build: datetime = LAST_MART_BUILD
) -> DataFrame:
    """Return the daily mart after refreshing only the days with facts loaded since `last_build`."""
    inputs = Inputs(spark, data_dir)
    enriched = enrichment.enrich(
        inputs.transactions(), inputs.stored_history(), inputs.rates()
    )
    facts = inputs.table_for("facts", BY_TRANSACTION_DAY)
    facts.replace(
        enrichment.to_facts(enriched).select(
            "transaction_date",
            "user_id",
            enrichment.LEVEL_COLUMN,
            "amount_usd",
            "loaded_at",
        )
    )
    mart = inputs.table_for("daily-mart", Partitioning("day", "day"))
    mart.replace(
        build_user_mart(_filter_by_loaded_at(facts.read(), None, last_build), "day")
    )
    refreshed_days = refresh_days(
        mart, facts, _filter_by_loaded_at(facts.read(), last_build, None)
    )
    return (
        mart.read()
        .drop("num_unpriced")
        .withColumn("refreshed", is_in_periods(col("day"), refreshed_days))
    )


INCREMENTAL_ROLLUP_SQL = f"""{LAYER_CTES}
SELECT day, user_id, kyc_level_at_transaction, count(*) AS num_transactions,
       sum(amount_usd) AS total_amount_usd, refreshed
FROM (SELECT *, CAST(transaction_date AS DATE) AS day,
             bool_or(loaded_at >= '2024-06-30') OVER (PARTITION BY day) AS refreshed
      FROM facts)
GROUP BY ALL"""


def late_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice stored facts after upserting the exported candles, and return the changes."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.table_for("facts", BY_TRANSACTION_DAY)
    closes = inputs.table_for("closes")
    facts.replace(inputs.priced_completed())
    upsert_closes(closes, inputs.rates())
    merged = upsert_closes(closes, inputs.exported_rates())
    return restate_rates(facts, merged.filter(col("action") != "kept"))


LATE_RATE_RESTATEMENT_SQL = f"""{LAYER_CTES}, {UPSERTED_CLOSES}
SELECT transaction_id, transaction_date, source_currency, close_rate_to_usd AS old_rate,
       close_price AS new_rate, amount_usd AS old_amount_usd,
       source_amount * close_price AS new_amount_usd
FROM priced
JOIN upserted ON symbol = code || 'USDT' AND open_time = date_trunc('hour', transaction_date)
WHERE {IS_COMPLETED} AND code NOT IN ('USD', 'USDT')
  AND close_price IS DISTINCT FROM close_rate_to_usd"""


def late_kyc_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate fact KYC levels after merging the current user export, and return the changes."""
    inputs = Inputs(spark, data_dir)
    facts = inputs.table_for("facts", BY_TRANSACTION_DAY)
    history = inputs.history_table()
    history.replace(inputs.history())
    transactions_with_level = enrichment.with_level_at_transaction(
        inputs.dated(), history.read()
    )
    facts.replace(
        enrichment.filter_completed(transactions_with_level).drop("kyc_valid_from")
    )
    merged = snapshot_export(history, inputs.users())
    return restate_levels(facts, merged.filter(col("action") == "inserted"))


LATE_KYC_RESTATEMENT_SQL = f"""{LAYER_CTES}, {MERGED_HISTORY}
SELECT transaction_id, f.user_id, transaction_date, kyc_level_at_transaction AS old_level,
       kyc_level AS new_level
FROM facts f
ASOF LEFT JOIN merged m ON m.user_id = CAST(f.user_id AS VARCHAR) AND valid_from <= transaction_date
WHERE kyc_level IS DISTINCT FROM kyc_level_at_transaction"""


def incremental_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marts after applying late transactions, a user export and revised candles."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    raw_tables = inputs.register_raw_tables(warehouse)
    initial_tables = replace(raw_tables, transactions="raw.earlier_transactions")
    warehouse.replace_view(
        initial_tables.transactions,
        f"SELECT * FROM {warehouse.catalog_name(raw_tables.transactions)}"
        f" WHERE loaded_at < TIMESTAMP '{LAST_MART_BUILD}'",
    )
    update_warehouse(warehouse, initial_tables, run_no=1)
    update_warehouse(warehouse, raw_tables, run_no=2)
    update_warehouse(
        warehouse, raw_tables, inputs.users(), inputs.exported_rates(), run_no=3
    )
    return stacked_marts(warehouse)


INCREMENTAL_WAREHOUSE_RUN_SQL = f"""{LAYER_CTES}, {MERGED_HISTORY}, {UPSERTED_CLOSES}, restated AS (
    SELECT f.user_id, transaction_date, kyc_level,
           if(code IN ('USD', 'USDT'), 1, close_price) AS rate, source_amount * rate AS amount_usd,
           CASE WHEN rate IS DISTINCT FROM close_rate_to_usd
                  OR kyc_level IS DISTINCT FROM kyc_level_at_transaction THEN 3
                WHEN loaded_at >= '2024-06-30' THEN 2 ELSE 1 END AS changed_in
    FROM facts f
    LEFT JOIN upserted
        ON symbol = code || 'USDT' AND open_time = date_trunc('hour', transaction_date)
    LEFT JOIN merged m ON m.user_id = CAST(f.user_id AS VARCHAR)
        AND valid_from <= transaction_date AND transaction_date < coalesce(valid_to, 'infinity')
)
SELECT grain, period_start, user_id, kyc_level AS kyc_level_at_transaction, {VOLUME_AGGREGATES}, run_no
FROM (SELECT *, {period("grain")} AS period_start,
             max(changed_in) OVER (PARTITION BY grain, period_start) AS run_no
      FROM restated, {GRAINS})
GROUP BY ALL"""


def rate_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing candles, price the affected facts and return a report of every gap."""
    inputs = Inputs(spark, data_dir)
    rates = inputs.table_for("rates")
    facts = inputs.table_for("facts", BY_TRANSACTION_DAY)
    rates.replace(inputs.read("raw_rates"))
    facts.replace(inputs.priced_completed())
    return repair_rate_gaps(
        rates, facts, RecordedEndpoint(inputs.read("rate_responses"))
    )


RATE_GAP_REPAIR_SQL = f"""{LAYER_CTES}, fetched AS (
    SELECT symbol, open_time, close AS close_price FROM ({FETCHED_CANDLES}) WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY {CANDLE_DEDUP_ORDER}) = 1
), gaps AS (
    SELECT code || 'USDT' AS symbol, date_trunc('hour', transaction_date) AS open_time,
           source_amount
    FROM priced
    WHERE {IS_COMPLETED} AND close_rate_to_usd IS NULL AND code <> '' AND open_time IS NOT NULL
)
SELECT symbol, open_time, close_price, count(*) AS num_transactions,
       sum(source_amount * close_price) AS recovered_usd
FROM gaps LEFT JOIN fetched USING (symbol, open_time) GROUP BY ALL"""
