"""Queries that build, test and compact the warehouse tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.enrichment import LEVEL_COLUMN, filter_completed
from tallyhouse.operators.marts import build_user_mart
from tallyhouse.operators.volume_reports import compute_control_totals
from tallyhouse.plans import data_tests, gold, silver
from tallyhouse.plans.daily_run import BRONZE, Landing, run_daily
from tallyhouse.plans.raw_loads import RAW_TABLES
from tallyhouse.plans.warehouse import (
    build_models,
    build_warehouse,
    publish_facts,
    snapshot_users,
)
from tallyhouse.queries import quality
from tallyhouse.queries.files_sql import column_list_sql, parsed_archive_ctes
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.layers_sql import (
    FACT_COLUMNS,
    GRAINS,
    IS_COMPLETED,
    LAYER_CTES,
    VOLUME_AGGREGATES,
    month,
    period,
)
from tallyhouse.queries.loading import LOAD_RAW_TRANSACTIONS_SQL
from tallyhouse.schemas import CANDLE_SCHEMA, TRANSACTION_SCHEMA, USER_SCHEMA
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.partitioning import BY_TRANSACTION_MONTH, PERIOD_COLUMN
from tallyhouse.sources.scratch import materialize

# Load-time cutoff for the initial warehouse build in `exports_to_marts`.
FIRST_EXPORT_BUILD = datetime(2024, 6, 17, tzinfo=UTC)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table: completed transactions with USD value and point-in-time KYC level."""
    inputs = Inputs(spark, data_dir)
    return publish_facts(inputs.warehouse(), inputs.facts())


FACT_TRANSACTIONS_SQL = f"{LAYER_CTES} SELECT {FACT_COLUMNS} FROM facts"


def user_period_rollup(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Compute one mart of volume by user, KYC level and period, without building the warehouse."""
    return build_user_mart(Inputs(spark, data_dir).facts(), grain)


USER_PERIOD_ROLLUP_SQL = f"""{LAYER_CTES}
SELECT {month()} AS month, user_id, kyc_level_at_transaction, {VOLUME_AGGREGATES} FROM facts GROUP BY ALL"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold from the raw tables, and return a union of the three marts."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    build_warehouse(warehouse, inputs.register_raw_tables(warehouse))
    return gold.stacked_marts(warehouse).drop("run_no")


BUILD_MARTS_SQL = f"""{LAYER_CTES}
SELECT grain, {period("grain")} AS period_start, user_id, kyc_level_at_transaction, {VOLUME_AGGREGATES}
FROM facts, {GRAINS} GROUP BY ALL"""


def exports_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, snapshot, build and test over successive CSV exports, and return the daily mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    warehouse.register(RAW_TABLES.rates, inputs.path("raw_rates"), CANDLE_SCHEMA)

    def load_and_snapshot(users: DataFrame) -> None:
        inputs.load_as_export(warehouse, users, RAW_TABLES.users, USER_SCHEMA)
        snapshot_users(warehouse, RAW_TABLES)

    def load_build_and_test(transactions: DataFrame) -> None:
        inputs.load_as_export(
            warehouse, transactions, RAW_TABLES.transactions, TRANSACTION_SCHEMA
        )
        build_models(warehouse, RAW_TABLES)
        data_tests.log_test_results(data_tests.write_test_report(warehouse))

    extracts = inputs.read("user_extracts")
    transactions = inputs.read("raw_transactions")
    extract_dates = sorted(
        day for (day,) in extracts.select("extract_date").distinct().collect()
    )
    for export in [
        extracts.filter(col("extract_date") == day) for day in extract_dates
    ] or [extracts]:
        load_and_snapshot(export)
    load_build_and_test(transactions.filter(col("loaded_at") < lit(FIRST_EXPORT_BUILD)))
    load_and_snapshot(inputs.read("raw_users"))
    load_build_and_test(transactions)
    return warehouse.table(gold.MARTS["day"]).drop(PERIOD_COLUMN, "run_no")


# Treat the current users as a final extract to reuse the standard snapshot logic.
EXPORTS_TO_MARTS_SQL = f"""
WITH exports AS (FROM user_extracts UNION ALL SELECT *, DATE 'infinity' FROM raw_users),
     loaded AS ({LOAD_RAW_TRANSACTIONS_SQL})
FROM (
WITH user_extracts AS (SELECT * REPLACE (nullif(kyc_level, '') AS kyc_level) FROM exports),
     raw_transactions AS (SELECT *, NULL AS loaded_at FROM loaded)
FROM ({LAYER_CTES}
SELECT CAST(transaction_date AS DATE) AS day, p.user_id, kyc_level AS kyc_level_at_transaction,
       {VOLUME_AGGREGATES}
FROM priced p
LEFT JOIN snapshotted h ON h.user_id = CAST(p.user_id AS VARCHAR)
    AND valid_from <= transaction_date AND transaction_date < coalesce(valid_to, 'infinity')
WHERE {IS_COMPLETED} GROUP BY ALL))"""


def _run_daily_job(inputs: Inputs, as_of: datetime) -> Warehouse:
    landing_paths = Landing(
        transactions=inputs.landing_folder("transaction_files"),
        users=inputs.landing_folder("user_files"),
        rates=inputs.path("raw_rates"),
    )
    warehouse = inputs.warehouse()
    run_daily(landing_paths, warehouse, as_of)
    return warehouse


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from landing files to tested marts, and return the monthly mart."""
    warehouse = _run_daily_job(Inputs(spark, data_dir), quality.FRESHNESS_CHECKED_AT)
    monthly_mart = warehouse.table(gold.MARTS["month"])
    return monthly_mart.select(
        "user_id", LEVEL_COLUMN, "month", "num_transactions", "total_amount_usd"
    )


# These CTEs shadow the raw tables so that the standard layer CTEs read the parsed landing files.
_LANDED = f"""
WITH raw_transactions AS MATERIALIZED (
    WITH {parsed_archive_ctes("transaction_files", TRANSACTION_SCHEMA)}
    SELECT {column_list_sql(TRANSACTION_SCHEMA)}, NULL AS loaded_at FROM parsed
), user_extracts AS MATERIALIZED (
    WITH {parsed_archive_ctes("user_files", USER_SCHEMA)}
    SELECT {column_list_sql(USER_SCHEMA)}, file_name AS extract_date FROM parsed
), raw_users AS (FROM user_extracts)"""
DAILY_WAREHOUSE_RUN_SQL = f"""{_LANDED}
SELECT user_id, kyc_level_at_transaction, month, num_transactions, total_amount_usd
FROM ({USER_PERIOD_ROLLUP_SQL})"""


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven data tests on the warehouse models, and report each test's outcome."""
    inputs = Inputs(spark, data_dir)
    required_columns = (
        "transaction_id",
        "user_id",
        "status",
        "transaction_date",
        LEVEL_COLUMN,
        "amount_usd",
    )
    enriched = materialize(inputs.enriched().select(*required_columns), "enriched")
    models = {
        silver.STAGED_USERS: inputs.users(),
        silver.STAGED_TRANSACTIONS: inputs.transactions(),
        silver.ENRICHED_VIEW: enriched,
        gold.FACTS: filter_completed(enriched),
        gold.MARTS["day"]: build_user_mart(filter_completed(enriched), "day"),
    }
    report = materialize(data_tests.run_data_tests(models), "test-report")
    data_tests.log_test_results(report)
    return report


DATA_TEST_SUITE_SQL = f"""{LAYER_CTES}, tested(model, column_name) AS (
    VALUES ('stg_users', 'user_id'), ('stg_transactions', 'transaction_id'),
           ('int_transactions_enriched', 'transaction_id'),
           ('fact_transactions', 'transaction_id'), ('agg_transactions_daily', 'user_id')
), cells(model, cell) AS (
    SELECT 'stg_users', CAST(user_id AS BIGINT) FROM users
    UNION ALL SELECT 'stg_transactions', transaction_id FROM transactions
    UNION ALL SELECT 'int_transactions_enriched', transaction_id FROM enriched
    UNION ALL SELECT 'fact_transactions', transaction_id FROM facts
    UNION ALL SELECT 'agg_transactions_daily', user_id FROM facts
              GROUP BY user_id, kyc_level_at_transaction, CAST(transaction_date AS DATE)
), results(model, column_name, test_name, severity, failures) AS (
    SELECT *, 'not_null', 'error',
           (SELECT count(*) FROM cells c WHERE c.model = t.model AND cell IS NULL)
    FROM tested t
    UNION ALL
    SELECT *, 'unique', 'warn',
           (SELECT count(cell)
            FROM (SELECT model, cell FROM cells GROUP BY ALL HAVING count(*) > 1) c
            WHERE c.model = t.model)
    FROM tested t
    UNION ALL
    SELECT 'stg_transactions', 'status', 'accepted_values', 'error', count(DISTINCT status)
    FROM transactions WHERE status NOT IN ('completed', 'canceled', 'canceled_by_system')
)
SELECT *, if(failures = 0, 'pass', severity) AS outcome FROM results"""


def warehouse_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = quality.FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Run the daily job, then the data tests and relationship, freshness and KYC level checks."""
    warehouse = _run_daily_job(Inputs(spark, data_dir), as_of)
    report = data_tests.audit_warehouse(warehouse, BRONZE.rates, as_of)
    data_tests.log_test_results(report)
    return report


WAREHOUSE_AUDIT_SQL = f"""{_LANDED}, further(model, column_name, test_name, failures) AS (
    SELECT 'stg_transactions', 'user_id', 'relationships', count(*)
    FROM ({quality.CHECK_USER_RELATIONSHIP_SQL})
    UNION ALL SELECT 'stg_transactions', 'source_currency', 'relationships', count(*)
    FROM ({quality.CHECK_CURRENCY_RELATIONSHIP_SQL})
    UNION ALL SELECT 'raw_rates', 'close_time', 'freshness', count(*)
    FROM ({quality.CHECK_FRESHNESS_SQL}) WHERE is_stale
    UNION ALL SELECT 'stg_users', 'kyc_level', 'not_null', count(*)
    FROM ({quality.CHECK_KYC_LEVELS_SQL}) WHERE problem = 'missing'
    UNION ALL SELECT 'stg_users', 'kyc_level', 'accepted_values', count(DISTINCT kyc_level)
    FROM ({quality.CHECK_KYC_LEVELS_SQL}) WHERE problem = 'invalid'
)
FROM ({DATA_TEST_SUITE_SQL})
UNION ALL
SELECT model, column_name, test_name, 'error', failures, if(failures = 0, 'pass', 'error')
FROM further"""


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts, cluster each month partition by user and time, and return control totals."""
    inputs = Inputs(spark, data_dir)
    fact_table = inputs.table_for("facts", BY_TRANSACTION_MONTH)
    fact_table.replace(inputs.facts())
    gold.compact_facts(fact_table)
    return compute_control_totals(fact_table.read())


COMPACT_FACT_TABLE_SQL = f"""{LAYER_CTES}
SELECT {month()} AS month, kyc_level_at_transaction, count(DISTINCT user_id) AS num_users, {VOLUME_AGGREGATES}
FROM facts GROUP BY ALL"""
