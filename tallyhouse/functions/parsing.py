"""Strict parsing of raw input strings. Malformed values become null instead of raising an error.

Spark's casts alone are too lenient for ingestion: they accept "2024" as a timestamp and "1d" as a
number. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    overlay,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    timestamp_millis,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

from tallyhouse.functions.cleaning import finite_or_null

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)
_MINUTE_PREFIX_LENGTH = len("2024-01-01T00:00")

# Epoch millisecond bounds for the years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Matches a quoted or unquoted field and its trailing comma. The possessive quantifiers keep the
# regex engine from recursing once per character of a long field.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_long(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a finite double, rejecting thousands separators and unit suffixes."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Assumes UTC if there is no offset."""
    has_seconds = substring(text, _MINUTE_PREFIX_LENGTH + 1, 1) == ":"
    # The cast accepts an offset only after seconds.
    padded = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0)
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), padded.try_cast("timestamp"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse Unix epoch milliseconds as a timestamp."""
    millis = parse_long(text)
    return when(millis.between(*_EPOCH_MS_RANGE), timestamp_millis(millis))


_PARSERS = {
    LongType(): parse_long,
    DoubleType(): parse_double,
    TimestampType(): parse_timestamp,
    StringType(): lambda text: text,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Convert text to a bigint, double, timestamp or string column."""
    if data_type not in _PARSERS:
        raise ValueError(f"cannot read delivered text as {data_type.simpleString()}")
    return _PARSERS[data_type](text)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. Only lines with quotes take the slower path."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def json_rows(body: Column) -> Column:
    """Parse JSON as an array of string arrays. Returns null unless the entire body conforms."""
    # from_json ignores trailing content after the first value. Wrapping the body in an array
    # that ends with a sentinel forces it to parse the entire input.
    nested = concat(lit("["), body, lit(",[]]"))
    parsed = from_json(nested, "array<array<array<string>>>", _STRICT_JSON_OPTIONS)

    def is_valid(wrapper: Column) -> Column:
        return (size(wrapper) == 2) & forall(
            get(wrapper, 0), lambda row: row.isNotNull()
        )

    # Filtering a one-element array validates the parsed value without parsing it again.
    return get(get(F.filter(array(parsed), is_valid), 0), 0)
