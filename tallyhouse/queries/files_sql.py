"""DuckDB SQL fragments that parse the line archives and response log for the reference queries."""

from pyspark.sql.types import StructType

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def strict_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that strictly casts a string expression to bigint, double, timestamp or string."""
    if type_name == "string":
        return expr
    pattern = {
        "bigint": r"[+-]?\d+",
        "double": _NUMBER_PATTERN,
        "timestamp": _ISO_TIMESTAMP_PATTERN,
    }[type_name]
    cast_expr = f"TRY_CAST({expr} AS {type_name})"
    if type_name == "timestamp":
        with_timezone = rf"regexp_replace({expr}, '^(.{{11}}[\d:.]+)$', '\1Z')"
        with_seconds = (
            rf"regexp_replace({with_timezone}, '^(.{{16}})([^:])', '\1:00\2')"
        )
        cast_expr = f"make_timestamp(epoch_us(TRY_CAST({with_seconds} AS TIMESTAMPTZ)))"
    finite_check = f" AND isfinite({cast_expr})" if type_name == "double" else ""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}'){finite_check} THEN {cast_expr} END"


def _split_csv_fields_sql(line: str) -> str:
    return f"""[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def parsed_archive_ctes(archive: str, schema: StructType) -> str:
    """Return the `headers`, `records` and `parsed` CTEs for a line archive."""
    cast_columns = ", ".join(
        strict_cast_sql(
            f"nullif(fields[list_position(names, '{field.name}')], '')",
            field.dataType.simpleString(),
        )
        + f' AS "{field.name}"'
        for field in schema
    )
    non_null_count = " + ".join(
        f'CAST("{name}" IS NOT NULL AS INT)' for name in schema.names
    )
    return rf"""headers AS (
    SELECT file_name, header_no, {_split_csv_fields_sql("lower(header)")} AS names
    FROM (SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header
          FROM {archive} GROUP BY file_name)
), records AS (
    SELECT file_name, line, names, {_split_csv_fields_sql("line")} AS fields
    FROM {archive} JOIN headers USING (file_name)
    WHERE line_no > header_no AND regexp_matches(line, '[^\x00-\x20]')
), parsed AS (
    SELECT *, CAST(len([f FOR f IN fields IF f <> '']) - ({non_null_count}) AS INT) AS num_rescued
    FROM (SELECT *, {cast_columns} FROM records)
)"""


def column_list_sql(schema: StructType) -> str:
    """Return the schema's column names as a quoted, comma-separated SQL list."""
    return ", ".join(f'"{name}"' for name in schema.names)


# The `answers` CTE has one row per attempt, with its candles if the response is valid. The `pages`
# CTE has one row per page, with the first valid response among its five attempts, if any.
RESPONSE_CTES = """answers AS (
    SELECT *, CASE WHEN len([c FOR c IN items IF json_type(c) = 'ARRAY']) = len(items)
                   THEN items END AS candles
    FROM (SELECT *, CASE WHEN json_type(document) = 'ARRAY'
                         THEN json_extract(document, '$[*]') END AS items
          FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                               THEN body END AS document
                FROM rate_responses))
), pages AS (
    SELECT p.symbol, p.start_ms, a.attempt, a.candles
    FROM (SELECT DISTINCT symbol, start_ms FROM rate_responses) p
    LEFT JOIN answers a ON a.symbol = p.symbol AND a.start_ms = p.start_ms
        AND a.attempt BETWEEN 1 AND 5 AND a.candles IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.symbol, p.start_ms ORDER BY a.attempt) = 1
)"""
