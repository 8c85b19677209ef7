"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import INPUT_TABLE_SCHEMAS
from tallyhouse.sources.lookups import BROADCAST_LIMIT_SETTING
from tallyhouse.sources.versioned import VersionedTable

# Disable broadcast joins by treating every table as too large to broadcast.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _as_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the local time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error rarely affects the order."""

    def sort_key(row):
        non_float_key = [
            (0, 0) if isinstance(v, float) else (v is None, v is not None and v)
            for v in row
        ]
        return non_float_key, [
            math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
        ]

    return sorted((tuple(map(_as_utc, row)) for row in rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists have the same rows, including duplicates, in any order."""
    actual, expected = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else sort_rows(data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in `data_dir`; return column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame's columns and rows match the result of a DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def create_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_raw_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, INPUT_TABLE_SCHEMAS[table], list(rows))


def write_inputs(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables with no rows given are empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_trade(
    txn_id, time: str | None, amount=1.0, currency="USD", **overrides
) -> dict:
    """Build a raw transaction record, defaulting to a completed transaction for user 1."""
    defaults = {"user_id": 1, "status": "completed", "loaded_at": at("2024-07-01")}
    fields = {
        "source_amount": amount,
        "source_currency": currency,
        "created_at": time and at(time),
    }
    return {"txn_id": txn_id, **defaults, **fields, **overrides}


def user(
    user_id, level: str | None, updated: str | None, extracted: str = "2024-07-01"
) -> dict:
    """Build a raw user record."""
    time_fields = {
        "updated_at": updated and at(updated),
        "extract_date": at(extracted).date(),
    }
    return {"user_id": user_id, "kyc_level": level, **time_fields}


def make_candle(
    open_time: str, close: float | None, num_trades=1, symbol="BTCUSDT"
) -> dict:
    """Build a raw hourly candle record."""
    time_fields = {
        "open_time": at(open_time),
        "close_time": at(open_time) + timedelta(milliseconds=3_599_999),
    }
    return {"symbol": symbol, "close": close, "num_trades": num_trades, **time_fields}


def rewritten(table: VersionedTable, folders_before: list) -> set:
    """Return the periods whose partition directories differ from `folders_before`."""
    return {period for period, _ in set(table.folders()) ^ set(folders_before)}


def fail_on_evaluation(df: DataFrame) -> DataFrame:
    """Add a filter that makes any job evaluating the DataFrame fail."""
    return df.where(when(rand() < 2, raise_error("stopped")).cast("boolean"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, it shows the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
