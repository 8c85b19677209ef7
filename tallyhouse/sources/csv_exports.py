"""Write well-formed CSV exports losslessly and read them back."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, isnan, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.files import list_child_names, to_folder_label

_CSV_DIALECT = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "partitionOverwriteMode": "static",
}
_READ_OPTIONS = {**_CSV_DIALECT, "recursiveFileLookup": "true"}

# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}

_EXPORT_ENTRY_PREFIXES = ("pair=", "_SUCCESS", "_temporary")


def write_export(df: DataFrame, folder: str, compressed: bool = False) -> bool:
    """Write CSV to a new folder, with nulls as empty fields and microsecond timestamps.

    Returns whether any value contains a line break, which requires reading with `multi_line`.
    """
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    observation = Observation()
    multi_line_count = count_if(concat_ws("", *string_columns).rlike("[\r\n]"))
    options = _WRITE_OPTIONS | _COMPRESSION_OPTIONS if compressed else _WRITE_OPTIONS
    df.observe(observation, multi_line_count.alias("breaks")).write.options(
        **options
    ).csv(folder)
    return observation.get["breaks"] > 0


def write_export_by_symbol(candles: DataFrame, folder: str) -> None:
    """Replace an export that has one subfolder per symbol, such as `pair=BTCUSDT-<digest>`.

    Candles without a symbol are left out, and NaN is written as an empty field. The lines keep
    their symbol, so any file can be read on its own. A folder that holds anything but an earlier
    export is refused.
    """
    existing_names = list_child_names(candles.sparkSession, folder, "*")
    if unexpected := [
        name for name in existing_names if not name.startswith(_EXPORT_ENTRY_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder} is not an export of candles: it holds {unexpected[0]}"
        )
    folder_name = to_folder_label(col("symbol"))
    nan_to_null = {
        name: when(~isnan(name), col(name))
        for name, data_type in candles.dtypes
        if data_type == "double"
    }
    df = candles.filter(col("symbol") != "").withColumns(
        {**nan_to_null, "pair": folder_name}
    )
    writer = df.hint("rebalance", "pair").write.partitionBy("pair")
    writer.options(**_WRITE_OPTIONS).csv(folder, mode="overwrite")


def read_export(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read an export with an explicit schema, failing on a header mismatch or malformed value.

    Files are split across tasks at line boundaries. Values containing line breaks require
    `multi_line`, which limits parallelism to one task per file.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=multi_line)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")


def read_export_inferred(
    spark: SparkSession, path: str, known_schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read an export using schema inference.

    Inference picks the narrowest type that fits this export, such as int for small IDs.
    Columns in `known_schema` are widened to their declared types to prevent schema drift between
    loads. The load fails if such a column contains a value incompatible with its declared type.
    """
    inferred_df = spark.read.options(**_READ_OPTIONS).csv(
        path, inferSchema=True, multiLine=multi_line
    )
    declared_types = {field.name: field.dataType for field in known_schema}
    fields = []
    for field in inferred_df.schema:
        data_type = declared_types.get(field.name.lower(), field.dataType)
        # A column is inferred as string if it is entirely null or has a non-numeric value.
        if field.dataType == StringType() != data_type:
            if not inferred_df.filter(inferred_df[field.name].isNotNull()).isEmpty():
                raise ValueError(
                    f"{field.name} in {path} is not {data_type.simpleString()}"
                )
        fields.append(StructField(field.name, data_type))
    return read_export(spark, path, StructType(fields), multi_line)
