"""Append-only Parquet tables that a streaming query writes one micro-batch at a time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StructType

from tallyhouse.schemas import build_schema
from tallyhouse.sources.files import list_child_names, escape_glob
from tallyhouse.sources.partitioning import (
    PERIOD_COLUMN,
    Partitioning,
    parse_partition_period,
)

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchTable:
    """A plain Parquet dataset, partitioned by micro-batch ID.

    Writes are idempotent: a batch replayed after a failure overwrites its own partitions.
    Within a period, rows are ordered by `sort_by`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    def stored_schema(self) -> StructType:
        """Return the table schema with the partition columns appended."""
        period_field = {PERIOD_COLUMN: DateType()} if self.partitioning else {}
        return build_schema(self.schema, **period_field, **{BATCH_COLUMN: LongType()})

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch using dynamic partition overwrite."""
        df = df.select(*self.schema.names, lit(batch_id).alias(BATCH_COLUMN))
        if self.partitioning:
            df = self.partitioning.arrange(
                df.withColumn(PERIOD_COLUMN, self.partitioning.period())
            )
            df = df.sortWithinPartitions(PERIOD_COLUMN, BATCH_COLUMN, *self.sort_by)
        writer = df.write.partitionBy(self.stored_schema().names[len(self.schema) :])
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._read_folders(self.path).select(*self.schema.names)

    def read_before(self, batch_id: int, periods: set[date | None]) -> DataFrame:
        """Read rows from earlier batches in `periods`, listing files only in those partitions."""
        dir_names = list_child_names(self.spark, self.path, f"{PERIOD_COLUMN}=*")
        df = self._read_folders(
            *(
                f"{self.path}/{n}"
                for n in dir_names
                if parse_partition_period(n) in periods
            )
        )
        return df.filter(col(BATCH_COLUMN) < batch_id).select(*self.schema.names)

    def _read_folders(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.stored_schema()).option(
            "basePath", self.path
        )
        return reader.parquet(*map(escape_glob, paths))
