"""Exactly-once ingestion of raw, uncleaned data into the bronze layer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructType

from tallyhouse.operators.records import conform_with_rescue
from tallyhouse.schemas import build_schema
from tallyhouse.sources.batches import BatchTable
from tallyhouse.sources.landing import read_records, stream_file_paths
from tallyhouse.streaming.running import start, start_foreach_batch

_SOURCE_FILE_SCHEMA = build_schema(file_name=StringType())
_RESCUED_DATA_SCHEMA = build_schema(
    num_rescued=IntegerType(), rescued_data=StringType()
)


def get_bronze_table(spark: SparkSession, path: str, schema: StructType) -> BatchTable:
    """Return the bronze table for CSV files of `schema`, with source file and rescued data columns."""
    return BatchTable(
        spark, path, StructType([*_SOURCE_FILE_SCHEMA, *schema, *_RESCUED_DATA_SCHEMA])
    )


def ingest_csv_files(
    source_dir: str,
    table: BatchTable,
    every: timedelta | None = None,
    max_files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append new CSV files in `source_dir` to a table from `get_bronze_table`.

    The table's schema is fixed: values that do not conform to it go to `rescued_data`.
    The stream tracks file paths only, because each file must be parsed using its own header.
    """
    data_schema = StructType(
        [
            field
            for field in table.schema
            if field not in [*_SOURCE_FILE_SCHEMA, *_RESCUED_DATA_SCHEMA]
        ]
    )

    def ingest_batch(new_files_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in new_files_df.collect()]:
            table.write(
                conform_with_rescue(read_records(table.spark, *paths), data_schema),
                batch_id,
            )

    files_df = stream_file_paths(table.spark, source_dir, max_files_per_batch)
    return start_foreach_batch(files_df, table.path, ingest_batch, every)


def append_stream_to_parquet(
    stream_df: DataFrame, path: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append a stream, unchanged, to the Parquet dataset at `path`."""
    return start(
        stream_df.writeStream.format("parquet").option("path", path), path, every
    )
