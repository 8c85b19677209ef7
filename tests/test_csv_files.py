"""Tests for parsing raw text, reading landing files by header name, and exporting CSV.

The malformed lines and values in this file are synthetic test data.
"""

import csv
import gzip
import io
import json
import math
from random import Random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    json_array_length,
    lit,
    spark_partition_id,
)

from tallyhouse.functions import parsing
from tallyhouse.operators.records import (
    conform_to_schema,
    conform_with_rescue,
    validate_records,
)
from tallyhouse.plans.raw_loads import (
    RAW_RATES,
    RAW_USERS,
    combine_rate_files,
    load_export,
)
from tallyhouse.queries.files_sql import column_list_sql, parsed_archive_ctes
from tallyhouse.queries.loading import bronze_transactions_stream, bronze_users_stream
from tallyhouse.schemas import (
    CANDLE_SCHEMA,
    FILE_ARCHIVE_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
)
from tallyhouse.sources.csv_exports import (
    read_export,
    read_export_inferred,
    write_export,
    write_export_by_symbol,
)
from tallyhouse.sources.landing import (
    extract_archive_records,
    read_records,
    restore_archive,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_candle,
    create_raw_df,
    collect_sorted_rows,
    settings,
    user,
    write_inputs,
)

HEADER = "user_id,kyc_level,created_at,updated_at"


def parse_texts(spark, parse, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = df.select("text", parse(col("text")).alias("value")).toArrow()
    return {row["text"]: row["value"] for row in table.to_pylist()}


@pytest.mark.parametrize(
    ("parse", "fitting", "unfit"),
    [
        (
            parsing.parse_long,
            {"+7": 7, "-007": -7},
            ["1.0", " 1", "1\n", "1" * 20, "٣"],
        ),
        (
            parsing.parse_double,
            {"1.": 1.0, "-.5e1": -5.0},
            ["1d", "NaN", "inf", "1e999", "1,0"],
        ),
        (
            parsing.parse_timestamp,
            {
                "2024-01-01 07:00:00.000001": at("2024-01-01 07:00:00.000001"),
                "2024-01-01T07:00:00-03:30": at("2024-01-01 10:30"),
                "2024-01-01T07:00+07": at("2024-01-01"),
                "2024-01-01T07:00Z": at("2024-01-01 07:00"),
            },
            ["2024", "2024-01-01", "now", "2024-02-30 00:00:00", "01/02/2024 10:00"],
        ),
        (
            parsing.parse_epoch_millis,
            {"1001": at("1970-01-01 00:00:01.001")},
            ["9" * 18, "x"],
        ),
        (
            parsing.json_rows,
            {"[]": [], ' [[1,"a",null],[]] ': [["1", "a", None], []]},
            ["", "null", "[1]", "[null]", "[[1]", "[[1]]]", "[[1]] x", "[['a']]", "{}"],
        ),
    ],
)
def test_parsers_accept_valid_text_and_return_null_otherwise(
    spark, parse, fitting, unfit
):
    assert parse_texts(spark, parse, [*fitting, *unfit]) == fitting | dict.fromkeys(
        unfit
    )


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = Random(0)
    fragments = ["", "a", ",", '"', " ", "\\", "é"]
    records = [
        ["".join(rng.choices(fragments, k=3)) for _ in range(rng.randrange(2, 6))]
        for _ in range(500)
    ]
    expected = {}
    for fields in [*records, ['a long, "quoted" note' * 5000, ""]]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert parse_texts(spark, parsing.csv_fields, expected) == expected


def test_maps_columns_by_header_and_rescues_nonconforming_values(spark, tmp_path):
    (tmp_path / "a 1+[x]%.csv").write_text(
        "﻿KYC_LEVEL,desk,user_id\r\n L1 ,north,u-1,more\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n\n2\n".encode()))
    (tmp_path / "readme.txt").write_text("not\na delivery\n")
    conformed_df = conform_with_rescue(read_records(spark, str(tmp_path)), USER_SCHEMA)
    rescued_row, clean_row = collect_sorted_rows(
        conformed_df, "file_name", "user_id", "kyc_level", "num_rescued", "rescued_data"
    )
    assert rescued_row[:4] == ("a 1+[x]%.csv", None, " L1 ", 3)
    assert json.loads(rescued_row[4]) == [
        {"column": "user_id", "value": "u-1"},
        {"column": "desk", "value": "north"},
        {"column": "_c3", "value": "more"},
    ]
    assert clean_row == ("b.csv.gz", 2, None, 0, None)


def test_validation_assigns_rejection_reason_to_each_invalid_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,L0,,\n2,L0\nx,L0,,soon\n")
    (tmp_path / "b.csv").write_text("user_id,updated_at\n3,\n")
    validated_df = validate_records(read_records(spark, str(tmp_path)), USER_SCHEMA)
    assert collect_sorted_rows(validated_df, "line", "reason") == [
        ("2,L0", "wrong number of fields"),
        ("3,", "header lacks kyc_level,created_at"),
        ("x,L0,,soon", "unfit value in user_id,updated_at"),
        (None, None),
    ]


def test_multi_split_read_skips_only_first_line_as_header(spark, tmp_path):
    lines = [
        line
        for user_id in range(2000)
        for line in (f"L1,{user_id}", "kyc_level,user_id")
    ]
    (tmp_path / "large.csv").write_text("\n".join(["kyc_level,user_id", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ids = collect_sorted_rows(
            conform_to_schema(read_records(spark, str(tmp_path)), USER_SCHEMA),
            "user_id",
        )
    assert ids == [(user_id,) for user_id in range(2000)] + [(None,)] * 2000


def test_restore_archive_splits_large_file_into_parts_with_headers(spark, tmp_path):
    lines = [("users/é.csv", line_no, f"{line_no},L1") for line_no in range(11, 1000)]
    lines += [("users/é.csv", 10, HEADER), ("empty.csv", 1, HEADER)]
    Random(0).shuffle(lines)
    archive_df = spark.createDataFrame(lines, FILE_ARCHIVE_SCHEMA)
    restore_archive(archive_df, str(tmp_path), lines_per_part=100)
    part_files = list(tmp_path.glob("delivery=*/part-*"))
    assert len(part_files) == 11
    assert all(part_file.read_text().startswith(HEADER) for part_file in part_files)
    restored_df = read_records(spark, str(tmp_path))
    expected_df = extract_archive_records(archive_df)
    assert collect_sorted_rows(restored_df, "file_name", "line") == collect_sorted_rows(
        expected_df, "file_name", "line"
    )


@pytest.mark.parametrize(
    ("query", "archive", "schema"),
    [
        (bronze_users_stream, "user_files", USER_SCHEMA),
        (bronze_transactions_stream, "transaction_files", TRANSACTION_SCHEMA),
    ],
)
def test_bronze_preserves_all_source_values(spark, awkward_dir, query, archive, schema):
    bronze_df = query(spark, awkward_dir)
    rescued_count = coalesce(json_array_length("rescued_data"), lit(0)).alias(
        "num_kept"
    )
    reference_sql = f"""WITH {parsed_archive_ctes(archive, schema)}
        SELECT file_name, {column_list_sql(schema)}, num_rescued, num_rescued AS num_kept FROM parsed"""
    assert_matches_sql(
        bronze_df.select("*", rescued_count).drop("rescued_data"),
        reference_sql,
        awkward_dir,
    )


def test_bronze_preserves_rows_with_blank_headers_or_long_file_names(spark, tmp_path):
    long_name = "字" * 200 + ".csv"
    lines_by_file = {
        "blank.csv": ["", " ", "1,L0", "2,L1"],
        long_name: [HEADER, "3"],
        "no.csv": [""],
    }
    archive_rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    bronze_df = bronze_users_stream(
        spark, write_inputs(tmp_path, user_files=archive_rows)
    )
    expected = [("blank.csv", None, 2), ("blank.csv", None, 2), (long_name, 3, 0)]
    assert (
        collect_sorted_rows(bronze_df, "file_name", "user_id", "num_rescued")
        == expected
    )


def test_export_round_trips_and_reload_is_idempotent(spark, warehouse, tmp_path):
    levels = [
        " a ",
        "\t",
        '"',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "#x",
        "null",
        None,
    ]
    levels.append("é" * 9000)
    records = [
        user(n, level, "2024-01-01 00:00:00.000001") for n, level in enumerate(levels)
    ]
    users_df = create_raw_df(spark, "raw_users", *records, {})
    export_path = str(tmp_path / "export")
    assert write_export(users_df, export_path), "some values hold line breaks"
    for _ in range(2):
        loaded_df = load_export(
            warehouse, export_path, RAW_USERS, USER_SCHEMA, multi_line=True
        )
    assert loaded_df.schema == USER_SCHEMA
    assert_same_rows(loaded_df, users_df)
    tables = spark.catalog.listTables(warehouse.catalog_name("raw"))
    assert sorted(table.tableType for table in tables) == ["MANAGED", "VIEW"]
    with pytest.raises(ValueError, match="user_id"):
        load_export(warehouse, export_path, RAW_USERS, USER_SCHEMA)


def test_large_export_round_trips_across_multiple_read_partitions(spark, tmp_path):
    levels = [
        " a ",
        "\t",
        '"',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "null",
        None,
        "é\u2028\x85" * 50,
    ] * 100
    records = [
        user(n, level, "2024-01-01 00:00:00.000001") for n, level in enumerate(levels)
    ]
    users_df = create_raw_df(spark, "raw_users", *records, {})
    export_path = str(tmp_path / "export")
    assert not write_export(users_df.coalesce(1), export_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        loaded_df = read_export_inferred(spark, export_path, USER_SCHEMA)
        assert loaded_df.select(spark_partition_id()).distinct().count() > 3
        assert_same_rows(loaded_df, users_df)


def test_load_infers_new_columns_and_rejects_type_mismatches(warehouse, tmp_path):
    export_path = tmp_path / "users.csv"
    export_path.write_bytes(b"user_id,kyc_level,score\r\n1,01,0.5\r\n")
    loaded_df = load_export(warehouse, str(export_path), RAW_USERS, USER_SCHEMA)
    assert loaded_df.dtypes == [
        ("user_id", "bigint"),
        ("kyc_level", "string"),
        ("score", "double"),
    ]

    export_path.write_text("user_id,kyc_level\nguest,L0\n")
    with pytest.raises(ValueError, match="user_id"):
        load_export(warehouse, str(export_path), RAW_USERS, USER_SCHEMA)
    assert collect_sorted_rows(warehouse.table(RAW_USERS)) == [(1, "01", 0.5)]


def test_export_is_partitioned_by_symbol_and_can_be_recombined(
    spark, warehouse, tmp_path
):
    symbols = ["BTCUSDT", "btcusdt", "../é *", "X" * 400]
    candles = [
        make_candle("2024-01-01", math.nan, symbol=symbol)
        for symbol in [*symbols, "", None] * 2
    ]
    export_path = tmp_path / "export"
    for rows in ([make_candle("2020-01-01", 1.0, symbol="OLD")], candles):
        write_export_by_symbol(
            create_raw_df(spark, "raw_rates", *rows), str(export_path)
        )

    rows_by_partition = [
        collect_sorted_rows(
            read_export(spark, str(partition_dir), CANDLE_SCHEMA), "symbol", "close"
        )
        for partition_dir in export_path.glob("pair=*")
    ]
    assert sorted(rows_by_partition) == [
        [(symbol, None)] * 2 for symbol in sorted(symbols)
    ]
    for _ in range(2):
        combine_rate_files(warehouse, str(export_path))
    assert_same_rows(
        warehouse.table(RAW_RATES), read_export(spark, str(export_path), CANDLE_SCHEMA)
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export_by_symbol(
            create_raw_df(spark, "raw_rates", make_candle("2024-01-01", 1.0)),
            str(tmp_path),
        )
    assert (tmp_path / "notes.txt").exists()
