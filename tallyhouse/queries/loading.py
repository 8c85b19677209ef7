"""Queries that ingest CSV data: exports, landing files and per-symbol candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.records import (
    conform_with_rescue,
    build_schema_drift_report,
    summarize_rescued_values,
)
from tallyhouse.plans import raw_loads
from tallyhouse.queries.files_sql import column_list_sql, parsed_archive_ctes
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import CANDLE_SCHEMA, TRANSACTION_SCHEMA, USER_SCHEMA
from tallyhouse.sources.csv_exports import read_export, write_export_by_symbol
from tallyhouse.sources.landing import extract_archive_headers, extract_archive_records
from tallyhouse.streaming.bronze import (
    get_bronze_table,
    ingest_csv_files,
    append_stream_to_parquet,
)
from tallyhouse.streaming.running import await_all

_REFUSED = "raw.refused_transaction_lines"

_PARSED_TRANSACTIONS = (
    f"WITH {parsed_archive_ctes('transaction_files', TRANSACTION_SCHEMA)}"
)
_EXPECTED = str(TRANSACTION_SCHEMA.names)


def load_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV export of users into the managed raw table using schema inference."""
    inputs = Inputs(spark, data_dir)
    df = inputs.read("raw_users")
    return inputs.load_as_export(
        inputs.warehouse(), df, raw_loads.RAW_USERS, USER_SCHEMA
    )


LOAD_RAW_USERS_SQL = (
    "SELECT * REPLACE (nullif(kyc_level, '') AS kyc_level) FROM raw_users"
)


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV export of transactions into the managed raw table using schema inference."""
    inputs = Inputs(spark, data_dir)
    df = inputs.read("raw_transactions")
    return inputs.load_as_export(
        inputs.warehouse(), df, raw_loads.RAW_TRANSACTIONS, TRANSACTION_SCHEMA
    )


LOAD_RAW_TRANSACTIONS_SQL = """
SELECT txn_id, user_id, nullif(source_currency, '') AS source_currency,
       nullif(destination_currency, '') AS destination_currency, source_amount,
       destination_amount, created_at, nullif(status, '') AS status
FROM raw_transactions"""


def combine_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine a directory of per-symbol candle files into the registered raw rates table."""
    inputs = Inputs(spark, data_dir)
    return raw_loads.combine_rate_files(
        inputs.warehouse(), inputs.landing_folder("rate_files")
    )


COMBINE_RATE_FILES_SQL = f"""WITH {parsed_archive_ctes("rate_files", CANDLE_SCHEMA)}
SELECT {column_list_sql(CANDLE_SCHEMA)} FROM parsed"""


def csv_sink_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rates as CSV partitioned by symbol and read the export back."""
    inputs = Inputs(spark, data_dir)
    export_path = inputs.folder_for("export")
    write_export_by_symbol(inputs.read("raw_rates"), export_path)
    return read_export(spark, export_path, CANDLE_SCHEMA, multi_line=True)


_NAN_AS_NULL = ", ".join(
    f"if(isnan({field.name}), NULL, {field.name}) AS {field.name}"
    for field in CANDLE_SCHEMA
    if field.dataType.simpleString() == "double"
)
CSV_SINK_BY_SYMBOL_SQL = (
    f"SELECT * REPLACE ({_NAN_AS_NULL}) FROM raw_rates WHERE symbol <> ''"
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed transaction lines that match the declared schema and quarantine the rest."""
    inputs = Inputs(spark, data_dir)
    landing_dir = inputs.landing_folder("transaction_files")
    return raw_loads.load_valid_lines(
        inputs.warehouse(), landing_dir, TRANSACTION_SCHEMA, _REFUSED
    )


_UNFIT_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL AND fields[list_position(names, '{name}')] <> '' THEN '{name}' END"
    for name in TRANSACTION_SCHEMA.names
)
_CHECKED_TRANSACTIONS = f"""{_PARSED_TRANSACTIONS}, checked AS (
    SELECT *, [n FOR n IN {_EXPECTED} IF NOT list_contains(names, n)] AS lacking,
           concat_ws(',', {_UNFIT_NAMES}) AS unfit,
           CASE WHEN len(lacking) > 0 THEN 'header lacks ' || array_to_string(lacking, ',')
                WHEN len(fields) <> len(names) THEN 'wrong number of fields'
                WHEN unfit <> '' THEN 'unfit value in ' || unfit END AS reason
    FROM parsed
)"""
CSV_SCAN_TYPED_SQL = f"""{_CHECKED_TRANSACTIONS}
SELECT {column_list_sql(TRANSACTION_SCHEMA)} FROM checked WHERE reason IS NULL"""


def csv_refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction lines rejected by a strict load, with reasons to report upstream."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    landing_dir = inputs.landing_folder("transaction_files")
    raw_loads.load_valid_lines(warehouse, landing_dir, TRANSACTION_SCHEMA, _REFUSED)
    return warehouse.table(_REFUSED)


CSV_REFUSED_LINES_SQL = f"""{_CHECKED_TRANSACTIONS}
SELECT file_name, reason, line FROM checked WHERE reason IS NOT NULL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift for each landed transaction file."""
    archive = Inputs(spark, data_dir).read("transaction_files")
    headers = extract_archive_headers(archive)
    return build_schema_drift_report(
        headers, extract_archive_records(archive, headers), TRANSACTION_SCHEMA
    )


SCHEMA_DRIFT_REPORT_SQL = f"""{_PARSED_TRANSACTIONS}, compared AS (
    SELECT file_name,
           [n FOR n IN {_EXPECTED} IF NOT list_contains(names, n)] AS lacking,
           list_distinct([n FOR n IN names IF NOT list_contains({_EXPECTED}, n)]) AS extra,
           [n FOR n IN names IF list_contains({_EXPECTED}, n)]
               <> [n FOR n IN {_EXPECTED} IF list_contains(names, n)] AS is_reordered
    FROM headers
)
SELECT file_name, coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns, is_reordered,
       count(fields) AS num_lines, count(*) FILTER (len(fields) <> len(names)) AS num_ragged
FROM compared LEFT JOIN records USING (file_name) GROUP BY ALL"""


def _ingest_archive(inputs: Inputs, archive_name: str, schema: StructType) -> DataFrame:
    table = get_bronze_table(inputs.spark, inputs.folder_for("bronze"), schema)
    await_all(ingest_csv_files(inputs.landing_folder(archive_name), table))
    return table.read()


def bronze_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed user files into bronze, rescuing values that do not match the schema."""
    return _ingest_archive(Inputs(spark, data_dir), "user_files", USER_SCHEMA)


def bronze_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed transaction files into bronze, rescuing values that do not match the schema."""
    return _ingest_archive(
        Inputs(spark, data_dir), "transaction_files", TRANSACTION_SCHEMA
    )


def rescued_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that bronze ingestion rescues, per landed transaction file and column."""
    records = extract_archive_records(Inputs(spark, data_dir).read("transaction_files"))
    return summarize_rescued_values(conform_with_rescue(records, TRANSACTION_SCHEMA))


_IS_PLACED = " ".join(
    f"WHEN '{name}' THEN {name} IS NOT NULL" for name in TRANSACTION_SCHEMA.names
)
RESCUED_VALUES_REPORT_SQL = f"""{_PARSED_TRANSACTIONS}, cells AS (
    SELECT *, fields[place] AS cell, coalesce(names[place], '_c' || (place - 1)) AS column_name
    FROM (SELECT *, unnest(generate_series(1, len(fields))) AS place FROM parsed)
)
SELECT file_name, column_name, count(*) AS num_values, min(cell) AS example_value
FROM cells WHERE cell <> '' AND NOT CASE column_name {_IS_PLACED} ELSE false END GROUP BY ALL"""


def bronze_rates_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rates into bronze unchanged, writing each row exactly once."""
    inputs = Inputs(spark, data_dir)
    bronze_dir = inputs.folder_for("bronze")
    await_all(append_stream_to_parquet(inputs.stream("raw_rates"), bronze_dir))
    return spark.read.schema(CANDLE_SCHEMA).parquet(bronze_dir)


BRONZE_RATES_RELAY_SQL = "SELECT * FROM raw_rates"
