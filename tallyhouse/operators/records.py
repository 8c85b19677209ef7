"""Conform records from landed CSV files to a declared schema, matching columns by header name.

See `tallyhouse.sources.landing` for the input format. There are three policies for invalid values:
`conform_to_schema` sets them to null, `conform_with_rescue` also keeps them in a rescued data
column, and `validate_records` reports a rejection reason for the line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.parsing import parse_as


def _lowercase_field_names(schema: StructType) -> list[str]:
    return [name.lower() for name in schema.names]


def _raw_text_col(name: str) -> Column:
    return col(f"_text_{name}")


def _with_parsed_columns(records: DataFrame, schema: StructType) -> DataFrame:
    """Add a parsed column and a raw text column per schema field. Empty strings become null."""

    def extract_raw_text(name: str) -> Column:
        position = array_position("header", name.lower()).cast("int")
        return nullif(get("fields", position - 1), lit(""))

    df = records.withColumns(
        {f"_text_{name}": extract_raw_text(name) for name in schema.names}
    )
    return df.withColumns(
        {
            field.name: parse_as(_raw_text_col(field.name), field.dataType)
            for field in schema
        }
    )


def _is_type_mismatch(name: str) -> Column:
    return _raw_text_col(name).isNotNull() & col(name).isNull()


def _rescue_entry(column_name: Column, value: Column) -> Column:
    return struct(column_name.alias("column"), value.alias("value"))


def _type_mismatch_entries(schema: StructType) -> Column:
    """Map each schema column to a (column, value) entry if it failed to parse, else null."""
    entries = [
        when(_is_type_mismatch(name), _rescue_entry(lit(name), _raw_text_col(name)))
        for name in schema.names
    ]
    return array(*entries)


def _unexpected_field_entries(schema: StructType) -> Column:
    """Map each field to an entry if it is non-empty and not in the schema or header, else null."""

    def rescue_if_unexpected(text: Column, index: Column) -> Column:
        name = coalesce(get("header", index), concat(lit("_c"), index.cast("string")))
        return when(
            (text != "") & ~name.isin(_lowercase_field_names(schema)),
            _rescue_entry(name, text),
        )

    return transform("fields", rescue_if_unexpected)


def _has_field_count_mismatch() -> Column:
    return size("fields") != size("header")


def conform_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into `schema`. Missing, empty and unparseable values become null."""
    return _with_parsed_columns(records, schema).select(*schema.names)


def conform_with_rescue(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse records like `conform_to_schema`, keeping `file_name` and all nonconforming values.

    `rescued_data` is a JSON array of unparseable or unexpected values with their column names,
    or null if there are none. `num_rescued` counts them.
    """
    # Counting is cheap, so count first and build entries only for the few rows that need them.
    num_non_empty = size(array_remove("fields", ""))
    num_parsed = sum(col(name).isNotNull().cast("int") for name in schema.names)
    entries = array_compact(
        concat(_type_mismatch_entries(schema), _unexpected_field_entries(schema))
    )
    parsed = _with_parsed_columns(records, schema).withColumn(
        "num_rescued", num_non_empty - num_parsed
    )
    rescued_data = when(col("num_rescued") > 0, to_json(entries)).alias("rescued_data")
    return parsed.select("file_name", *schema.names, "num_rescued", rescued_data)


def summarize_rescued_values(conformed: DataFrame) -> DataFrame:
    """Return the count and minimum of values rescued by `conform_with_rescue` per file and column."""
    entries = from_json("rescued_data", "array<struct<column:string,value:string>>")
    return (
        conformed.select("file_name", inline(entries))
        .groupBy("file_name", col("column").alias("column_name"))
        .agg(count("*").alias("num_values"), F.min("value").alias("example_value"))
    )


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into `schema`, with its `file_name`, rejection `reason` and raw `line`.

    A line is rejected if its file is missing a schema column, its field count differs from the
    header's, or a value fails to parse. `reason` and `line` are null for valid records.
    """
    missing_checks = [
        when(~array_contains("header", name), name)
        for name in _lowercase_field_names(schema)
    ]
    missing_cols = concat_ws(",", *missing_checks)
    invalid_cols = concat_ws(
        ",", *(when(_is_type_mismatch(name), name) for name in schema.names)
    )
    reason = (
        when(missing_cols != "", concat(lit("header lacks "), missing_cols))
        .when(_has_field_count_mismatch(), "wrong number of fields")
        .when(invalid_cols != "", concat(lit("unfit value in "), invalid_cols))
    )
    parsed = _with_parsed_columns(records, schema)
    rejected_line = when(col("reason").isNotNull(), col("line"))
    return parsed.withColumn("reason", reason).select(
        *schema.names, "file_name", "reason", rejected_line.alias("line")
    )


def build_schema_drift_report(
    headers: DataFrame, records: DataFrame, schema: StructType
) -> DataFrame:
    """Report missing, extra and reordered columns, and field count mismatches, for each file."""
    expected = lit(_lowercase_field_names(schema))
    header = col("header")
    # Add a placeholder row with null `is_ragged` per file so header-only files get zero counts.
    lines = records.select("file_name", _has_field_count_mismatch().alias("is_ragged"))
    counts = (
        lines.unionByName(headers.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("is_ragged").alias("num_lines"),
            count_if("is_ragged").alias("num_ragged"),
        )
    )
    # array_intersect keeps the order of its first argument.
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return counts.join(headers, "file_name").select(
        "file_name",
        array_join(sort_array(array_except(expected, header)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(header, expected)), ",").alias(
            "extra_columns"
        ),
        is_reordered.alias("is_reordered"),
        "num_lines",
        "num_ragged",
    )
