"""Read landing zone CSV files, whose schemas vary from file to file.

Spark's CSV reader maps fields by position, so a reordered header would silently swap values.
The readers here return *records* instead: one row per non-blank line after a header, with

    file_name  the source file's name
    header     that file's lower-cased column names
    line       the raw line
    fields     the line's parsed fields

`tallyhouse.operators.records` then maps fields to columns by name. Files stay splittable, so a
single large file can be read in parallel.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyhouse.functions.parsing import csv_fields
from tallyhouse.sources import files
from tallyhouse.sources.lookups import as_lookup, materialize_lookup_with_size
from tallyhouse.sources.tables import UNLIMITED_MAX_FILE_AGE

# Match standalone CSV files and Spark part files.
_CSV_FILE_OPTIONS = {
    "pathGlobFilter": "{*.csv,*.CSV,*.csv.gz,part-*}",
    "recursiveFileLookup": "true",
}

# With a newline delimiter and quoting disabled, the CSV reader returns whole lines.
_RAW_LINE_OPTIONS = {"schema": "line string", "sep": "\n", "quote": ""}

_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Restored part files have a label in their path. A sidecar table maps labels to original names.
_RESTORED_PART_PATTERN = r"/delivery=\d+-([^/]*)/[^/]+$"
_RESTORED_NAMES_DIR = "_names"


def _parse_header(line: Column) -> Column:
    return csv_fields(lower(line))


def _is_non_blank(line: Column) -> Column:
    return line.rlike(_NON_BLANK_PATTERN)


def _parse_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", "header", "line", csv_fields(col("line")).alias("fields")
    )


def _with_original_file_name(df: DataFrame, paths: tuple[str, ...]) -> DataFrame:
    """Add `file_name`: the archived name for a restored file, otherwise the file's base name."""
    spark = df.sparkSession
    base_name = url_decode(
        replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
    )
    candidate_paths = (
        path for path in paths if not path.lower().endswith((".csv", ".csv.gz"))
    )
    lookup_globs = [
        f"{files.escape_glob(folder)}/{name}/*.parquet"
        for folder in {
            re.sub(_RESTORED_PART_PATTERN, "", path) for path in candidate_paths
        }
        for name in files.list_child_names(spark, folder, _RESTORED_NAMES_DIR)
    ]
    name_lookup = (
        spark.read.schema("label string, file_name string")
        .parquet(*lookup_globs)
        .distinct()
    )
    labeled_df = df.withColumn(
        "label", regexp_extract("uri", _RESTORED_PART_PATTERN, 1)
    )
    joined_df = labeled_df.join(name_lookup, "label", "left").drop("label")
    return joined_df.withColumn("file_name", coalesce("file_name", base_name))


def read_records(spark: SparkSession, *paths: str, required: bool = False) -> DataFrame:
    """Read records from the given CSV files, or from all CSV files under the given folders.

    A file's first line is its header, even if it is blank. If `required` is set, raises
    FileNotFoundError when no non-empty file is found.
    """
    patterns = [files.escape_glob(path) for path in paths]
    uri = col("_metadata.file_path").alias("uri")
    line = col("line")
    # A single task reads each file's first split, so the generated IDs follow line order.
    first_lines = (
        spark.read.options(**_CSV_FILE_OPTIONS)
        .schema("line string")
        .text(patterns)
        .filter(col("_metadata.file_block_start") == 0)
        .select(uri, line, monotonically_increasing_id().alias("position"))
        .groupBy("uri")
        .agg(
            min_by(line, "position").alias("first"),
            min_by(line, when(_is_non_blank(line), col("position"))).alias(
                "first_filled"
            ),
        )
    )
    # The CSV reader skips the first non-blank line, which is a record if the header is blank.
    skipped_line = when(~_is_non_blank(col("first")), col("first_filled")).alias(
        "skipped"
    )
    headers = first_lines.select(
        "uri", _parse_header(col("first")).alias("header"), skipped_line
    )
    headers, num_bytes = materialize_lookup_with_size(
        _with_original_file_name(headers, paths), "headers"
    )
    if required and not num_bytes:
        raise FileNotFoundError(f"no CSV file found in {', '.join(paths)}")
    data_lines = spark.read.options(**_CSV_FILE_OPTIONS).csv(
        patterns, header=True, **_RAW_LINE_OPTIONS
    )
    records = _parse_records(data_lines.select(uri, line).join(headers, "uri"))
    return records.union(
        _parse_records(headers.dropna().withColumnRenamed("skipped", "line"))
    )


def stream_file_paths(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream the `path` of each CSV file that arrives under `folder`, without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .options(**_CSV_FILE_OPTIONS)
    )
    file_stream = reader.load(
        folder,
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge=UNLIMITED_MAX_FILE_AGE,
    )
    return file_stream.select("path")


def extract_archive_headers(archive: DataFrame) -> DataFrame:
    """Return one row per archived file, with `header_no`, `header_line` and `header`."""
    first_lines = archive.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line", "line_no").alias("header_line"),
    )
    headers = first_lines.withColumn("header", _parse_header(col("header_line")))
    return as_lookup(headers, "headers")


def extract_archive_records(
    archive: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Extract records directly from a line archive.

    Pass the result of `extract_archive_headers` as `headers` if it is already available.
    """
    lines = archive.join(
        extract_archive_headers(archive) if headers is None else headers, "file_name"
    )
    is_record = (col("line_no") > col("header_no")) & _is_non_blank(col("line"))
    return _parse_records(lines.filter(is_record))


def restore_archive(
    archive: DataFrame, folder: str, lines_per_part: int = 250_000
) -> None:
    """Restore a line archive as CSV files in a landing folder for reprocessing.

    Large files are split into parts, each with the header, to spread the write across tasks.
    Parts are written to `delivery=<part>-<label>` subfolders. When reading this folder or its
    files, the readers in this module look up the original file names by label.
    """
    label = files.to_folder_label(col("file_name"))
    headers = extract_archive_headers(archive).withColumn("label", label)
    headers.select("label", "file_name").write.parquet(
        f"{folder}/{_RESTORED_NAMES_DIR}", mode="append"
    )
    part_index = floor((col("line_no") - col("header_no")) / lines_per_part)
    partition_key = concat_ws("-", part_index, "label")
    lines = archive.join(headers, "file_name").withColumn("delivery", partition_key)
    part_headers = lines.select("delivery", "header_no", "header_line").distinct()
    data_lines = lines.filter(col("line_no") > col("header_no"))
    (
        data_lines.select("delivery", "line_no", "line")
        .union(part_headers)
        .repartition("delivery")
        .sortWithinPartitions("delivery", "line_no")
        .drop("line_no")
        .write.partitionBy("delivery")
        .options(maxRecordsPerFile=0)
        .mode("append")
        .text(folder)
    )
