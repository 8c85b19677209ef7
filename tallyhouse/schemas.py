"""Schemas for the warehouse tables. All timestamps are in UTC."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of `base` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


TRANSACTION_SCHEMA = build_schema(
    txn_id=LongType(),
    user_id=LongType(),
    source_currency=StringType(),
    destination_currency=StringType(),
    source_amount=DoubleType(),
    destination_amount=DoubleType(),
    created_at=TimestampType(),
    status=StringType(),
)

STAGED_TRANSACTION_SCHEMA = StructType(
    [StructField("transaction_id", LongType()), *TRANSACTION_SCHEMA[1:]]
)

ENRICHED_TRANSACTION_SCHEMA = build_schema(
    transaction_id=LongType(),
    user_id=LongType(),
    source_currency=StringType(),
    destination_currency=StringType(),
    source_amount=DoubleType(),
    destination_amount=DoubleType(),
    close_rate_to_usd=DoubleType(),
    amount_usd=DoubleType(),
    status=StringType(),
    transaction_date=TimestampType(),
    kyc_level_at_transaction=StringType(),
)

USER_SCHEMA = build_schema(
    user_id=LongType(),
    kyc_level=StringType(),
    created_at=TimestampType(),
    updated_at=TimestampType(),
)

# After `symbol`, the column order matches the rate service's JSON array for a candle.
CANDLE_SCHEMA = build_schema(
    symbol=StringType(),
    open_time=TimestampType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=DoubleType(),
    close_time=TimestampType(),
    quote_asset_volume=DoubleType(),
    num_trades=LongType(),
    taker_buy_base=DoubleType(),
    taker_buy_quote=DoubleType(),
    ignore=LongType(),
)

# One row per request to the rate service. `http_status` is null if no response was received.
ATTEMPT_SCHEMA = build_schema(
    symbol=StringType(),
    start_ms=LongType(),
    end_ms=LongType(),
    attempt=IntegerType(),
    http_status=IntegerType(),
    body=StringType(),
)

# Source CSV files, archived as one row per line. A file's lowest `line_no` is its header.
FILE_ARCHIVE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

INPUT_TABLE_SCHEMAS = {
    "raw_transactions": build_schema(TRANSACTION_SCHEMA, loaded_at=TimestampType()),
    "raw_users": USER_SCHEMA,
    "user_extracts": build_schema(USER_SCHEMA, extract_date=DateType()),
    "raw_rates": CANDLE_SCHEMA,
    "rate_responses": ATTEMPT_SCHEMA,
    "transaction_files": FILE_ARCHIVE_SCHEMA,
    "user_files": FILE_ARCHIVE_SCHEMA,
    "rate_files": FILE_ARCHIVE_SCHEMA,
}
