"""Read the raw input tables, stored in one folder as `<name>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import INPUT_TABLE_SCHEMAS
from tallyhouse.session import configure
from tallyhouse.sources.files import escape_glob

# By default a file stream silently skips files over a week older than the newest one it has seen,
# which would drop late-arriving files that keep their original modification time.
UNLIMITED_MAX_FILE_AGE = "36500d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Stream an append-only Parquet dataset, splitting any backlog into bounded micro-batches."""
    parent, _, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file source requires a folder or a glob. Using a glob lets `path` be a single file too.
    glob = f"{parent}/{{{name}}}" if name.endswith(".parquet") and parent else path
    reader = spark.readStream.schema(schema).option(
        "maxFileAge", UNLIMITED_MAX_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(glob)


class InputTables:
    """Reads the input tables with their declared schemas, interpreting timestamps as UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(name), INPUT_TABLE_SCHEMAS[name])
