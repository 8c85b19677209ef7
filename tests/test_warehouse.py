"""Tests for the warehouse layer builds, the daily job, and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_micros, when

from tallyhouse import cli
from tallyhouse.operators import legacy
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.staging import stage_rates, stage_transactions, stage_users
from tallyhouse.plans import dimensions, gold, silver
from tallyhouse.plans.daily_run import BRONZE, Landing, run_daily
from tallyhouse.plans.data_tests import CHECK_REPORT_TABLE, TEST_REPORT_TABLE
from tallyhouse.plans.dimensions import snapshot_export, sync_closes
from tallyhouse.plans.raw_loads import RAW_RATES
from tallyhouse.plans.warehouse import build_legacy_warehouse, build_warehouse
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import ATTEMPT_SCHEMA, TRANSACTION_SCHEMA, USER_SCHEMA
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.streaming.rate_matching import get_matched_table
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    create_raw_df,
    rewritten,
    collect_sorted_rows,
    make_trade,
    user,
)

TRANSACTION_HEADER = "txn_id,user_id,source_currency,source_amount,created_at,status"
USER_HEADER = "user_id,kyc_level,updated_at"
JANUARY = date(2024, 1, 1)
TODAY = at("2024-01-06")


@pytest.fixture
def deliver(tmp_path):
    def write_file(relative_path: str, *lines: str) -> None:
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text("\n".join(lines))

    return write_file


@pytest.fixture
def landing(spark, tmp_path, deliver):
    deliver(
        "transactions/1.csv",
        TRANSACTION_HEADER,
        "1,1,BTC,2,2024-01-05 10:30:00,completed",
    )
    deliver("users/1.csv", USER_HEADER, "1,l0,2024-01-01 00:00:00")
    create_raw_df(
        spark, "raw_rates", make_candle("2024-01-05 10:00", 50.0)
    ).write.parquet(str(tmp_path / "rates"))
    return Landing(
        *(str(tmp_path / name) for name in ("transactions", "users", "rates"))
    )


def collect_monthly_totals(mart_df):
    return collect_sorted_rows(
        mart_df, "month", LEVEL_COLUMN, "num_transactions", "total_amount_usd"
    )


def test_views_match_operator_output(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    build_warehouse(warehouse, inputs.register_raw_tables(warehouse))
    expected_by_view = {
        silver.STAGED_USERS: inputs.extracts(),
        silver.STAGED_TRANSACTIONS: inputs.transactions().drop("loaded_at"),
        silver.STAGED_RATES: inputs.rates(),
        silver.ENRICHED_VIEW: inputs.enriched(),
    }
    for name, expected_df in expected_by_view.items():
        assert spark.catalog.getTable(warehouse.catalog_name(name)).tableType == "VIEW"
        assert warehouse.table(name).dtypes == expected_df.dtypes
        assert_same_rows(warehouse.table(name), expected_df)


def test_legacy_view_matches_legacy_operator_output(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    build_legacy_warehouse(warehouse, inputs.register_raw_tables(warehouse))
    expected_df = legacy.enrich(
        inputs.transactions(), inputs.stored_snapshot(), inputs.rates()
    )
    assert warehouse.table(silver.ENRICHED_VIEW).dtypes == expected_df.dtypes
    assert_same_rows(warehouse.table(silver.ENRICHED_VIEW), expected_df)
    assert dict(warehouse.table(gold.FACTS).dtypes)["amount_usd"] == "float"


def test_daily_run_recovers_from_failure_and_ingests_new_files(
    landing, warehouse, deliver, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(gold, "roll_up", raise_interrupted)
        with pytest.raises(InterruptedError):
            run_daily(landing, warehouse, TODAY)
    assert run_daily(landing, warehouse, TODAY)
    assert collect_monthly_totals(warehouse.table(gold.MARTS["month"])) == [
        (JANUARY, "L0", 1, 100.0)
    ]

    deliver(
        "users/2.csv",
        USER_HEADER,
        "1,L2,2024-01-01 00:00:00",
        "1,L1,2024-01-06 00:00:00",
    )
    deliver(
        "transactions/2.csv",
        TRANSACTION_HEADER,
        "2,1,USD,7,2024-01-07 00:00:00,completed",
        "3,1,USD,9,2024-01-07 00:00:00,pending",
    )
    # Use new namespaces over the same directories to simulate a new session with an empty catalog.
    next_warehouse = replace(warehouse, prefix=f"next_{warehouse.prefix}")
    assert not run_daily(landing, next_warehouse, TODAY)
    assert next_warehouse.table(BRONZE.transactions).count() == 3
    assert next_warehouse.table(BRONZE.rates).count() == 1
    expected = [(JANUARY, "L0", 1, 100.0), (JANUARY, "L1", 1, 7.0)]
    assert collect_monthly_totals(next_warehouse.table(gold.MARTS["month"])) == expected
    errors_df = next_warehouse.table(TEST_REPORT_TABLE).filter("outcome = 'error'")
    assert collect_sorted_rows(errors_df, "test_name", "failures") == [
        ("accepted_values", 1)
    ]


def test_daily_run_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, landing, warehouse, deliver
):
    def make_csv_line(txn_id: int, user_id: int, currency: str, month_day: str) -> str:
        return f"{txn_id},{user_id},{currency},2,2024-{month_day} 10:30:00,completed"

    initial_lines = (
        make_csv_line(2, 2, "USD", "02-05"),
        make_csv_line(3, 1, "USD", "04-05"),
        make_csv_line(4, 2, "USD", "08-05"),
    )
    deliver("transactions/2.csv", TRANSACTION_HEADER, *initial_lines)
    run_daily(landing, warehouse, TODAY)
    tables = [
        gold.get_fact_table(warehouse),
        *(gold.get_mart_table(warehouse, grain) for grain in gold.MARTS),
    ]
    folders_before = [table.folders() for table in tables]

    deliver(
        "transactions/3.csv", TRANSACTION_HEADER, make_csv_line(5, 1, "USD", "01-20")
    )
    deliver("users/2.csv", USER_HEADER, "1,L1,2024-03-01 00:00:00")
    revised_rates_df = create_raw_df(
        spark, "raw_rates", make_candle("2024-01-05 10:00", 40.0, num_trades=2)
    )
    revised_rates_df.write.parquet(landing.rates, mode="append")
    run_daily(landing, warehouse, TODAY)
    affected_days = {date(2024, 1, 5), date(2024, 1, 20), date(2024, 4, 5)}
    affected_months = {JANUARY, date(2024, 4, 1)}
    assert list(map(rewritten, tables, folders_before)) == [
        affected_days,
        affected_days,
        affected_months,
        affected_months,
    ]

    tables += [silver.stored_history(warehouse), silver.get_closes_table(warehouse)]
    versions_before = [table.version() for table in tables]
    run_daily(landing, warehouse, TODAY)
    assert [table.version() for table in tables] == versions_before

    rebuilt_warehouse = Warehouse(
        spark, f"{warehouse.root}-again", f"again_{warehouse.prefix}"
    )
    run_daily(landing, rebuilt_warehouse, TODAY)
    assert_same_rows(warehouse.table(gold.FACTS), rebuilt_warehouse.table(gold.FACTS))
    assert_same_rows(
        *(
            gold.stacked_marts(wh).drop("run_no")
            for wh in (warehouse, rebuilt_warehouse)
        )
    )


@pytest.mark.parametrize("recorded", [True, False])
def test_incremental_update_does_not_require_earlier_commits(
    spark, warehouse, monkeypatch, recorded
):
    history = silver.stored_history(warehouse)
    closes = silver.get_closes_table(warehouse)
    trades = (
        make_trade(month, f"2024-0{month}-05 10:30", 2.0, "BTC") for month in (1, 2, 3)
    )
    transactions_df = stage_transactions(
        create_raw_df(spark, "raw_transactions", *trades)
    )

    def update_dimensions(level: str, updated_at: str, *candles) -> None:
        snapshot_export(
            history,
            stage_users(
                create_raw_df(spark, "user_extracts", user(1, level, updated_at))
            ),
        )
        sync_closes(closes, stage_rates(create_raw_df(spark, "raw_rates", *candles)))

    unchanged_candle = make_candle("2024-02-05 10:00", 5.0)
    update_dimensions(
        "L0", "2024-01-01", make_candle("2024-01-05 10:00", 50.0), unchanged_candle
    )
    gold.update_gold(warehouse, transactions_df, "transaction_id")
    if not recorded:
        monkeypatch.setattr(dimensions, "record_changes", lambda *_: None)
        monkeypatch.setattr(gold, "record_days", lambda *_: None)
    update_dimensions("L1", "2024-03-01", unchanged_candle)
    for table in (history, closes):
        min(Path(table.path, "_commits").glob("*.json")).write_text("")
    fact_table = gold.get_fact_table(warehouse)
    folders_before = fact_table.folders()
    gold.update_gold(warehouse, transactions_df, "transaction_id")

    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    expected = [(JANUARY, "L0", 1), (february, "L0", 0), (march, "L1", 1)]
    assert (
        collect_sorted_rows(
            warehouse.table(gold.MARTS["month"]), "month", LEVEL_COLUMN, "num_unpriced"
        )
        == expected
    )
    assert rewritten(fact_table, folders_before) == {date(2024, 1, 5), date(2024, 3, 5)}


def test_facts_are_priced_only_from_current_raw_rates_version(
    spark, landing, warehouse
):
    landing = replace(landing, rates=None)
    rates_table = warehouse.versioned(RAW_RATES)
    for close in (999.0, 100.0):
        rates_table.replace(
            create_raw_df(spark, "raw_rates", make_candle("2024-01-05 10:00", close))
        )
        uncommitted_df = create_raw_df(
            spark, "raw_rates", make_candle("2024-01-05 10:00", 5555.0, num_trades=9)
        )
        uncommitted_df.write.parquet(
            f"{rates_table.path}/v{rates_table.version() + 1}-stopped"
        )
        run_daily(landing, warehouse, TODAY)
        assert collect_monthly_totals(warehouse.table(gold.MARTS["month"])) == [
            (JANUARY, "L0", 1, 2 * close)
        ]


def test_marts_built_from_exports_preserve_historical_kyc_levels(
    spark, landing, warehouse, deliver
):
    warehouse.versioned(RAW_RATES).replace(spark.read.parquet(landing.rates))
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    export_args = ["--users", landing.users, "--transactions", landing.transactions]
    trade_lines = [
        ",".join(TRANSACTION_SCHEMA.names),
        "1,1,BTC,USD,2,100,2024-01-05 10:30:00,completed",
    ]
    deliver("transactions/1.csv", *trade_lines)
    deliver("users/1.csv", ",".join(USER_SCHEMA.names), "1,L0,,2024-01-01 00:00:00")
    assert (
        cli.main(["export-run", *warehouse_args, *export_args, "--as-of", "2024-01-06"])
        == 0
    )

    deliver(
        "transactions/1.csv",
        *trade_lines,
        "2,1,USD,BTC,7,0.1,2024-01-07 00:00:00,completed",
    )
    deliver("users/1.csv", ",".join(USER_SCHEMA.names), "1,L2,,2024-01-06 00:00:00")
    for table in ("users", "transactions"):
        assert (
            cli.main(
                [
                    "load-export",
                    table,
                    *warehouse_args,
                    "--csv",
                    getattr(landing, table),
                ]
            )
            == 0
        )
    for command in (["snapshot"], ["build"], ["test", "--as-of", "2024-01-06"]):
        assert cli.main([*command, *warehouse_args]) == 0
    expected = [(JANUARY, "L0", 1, 100.0), (JANUARY, "L2", 1, 7.0)]
    assert collect_monthly_totals(warehouse.table(gold.MARTS["month"])) == expected


def test_enriched_view_handles_single_user_skew(spark, warehouse):
    # All transactions, and all versions except the first, fall within a two-second window.
    row_id = col("id")
    raw_tables = silver.RawTables()
    valid_from_micros = when(row_id == 0, -(10**15)).otherwise(row_id * 10)
    history_df = spark.range(200_000).select(
        lit("1").alias("user_id"),
        row_id.cast("string").alias("kyc_level"),
        timestamp_micros(valid_from_micros).alias("valid_from"),
        timestamp_micros(row_id * 10 + 10).alias("valid_to"),
    )
    trade_columns = {
        "txn_id": row_id,
        "user_id": lit(1),
        "created_at": timestamp_micros(row_id),
    }
    trades_df = spark.range(2_000_000).withColumns(trade_columns).drop("id")
    trades_df = create_raw_df(spark, "raw_transactions").unionByName(
        trades_df, allowMissingColumns=True
    )
    warehouse.replace_table(raw_tables.transactions, trades_df)
    warehouse.replace_table(raw_tables.users, create_raw_df(spark, "user_extracts"))
    warehouse.replace_table(raw_tables.rates, create_raw_df(spark, "raw_rates"))
    silver.publish_staging(warehouse, raw_tables)
    silver.stored_history(warehouse).replace(history_df)
    sync_closes(
        silver.get_closes_table(warehouse), warehouse.table(silver.STAGED_RATES)
    )
    silver.publish_silver(warehouse)
    has_expected_level = col(LEVEL_COLUMN) == floor(col("transaction_id") / 10)
    assert (
        warehouse.table(silver.ENRICHED_VIEW).filter(has_expected_level).count()
        == 2_000_000
    )


def test_cli_end_to_end_from_rate_download_to_fact_compaction(
    spark, landing, warehouse, tmp_path
):
    open_time_ms = 1_704_448_800_000
    attempts = [
        (
            "BTCUSDT",
            open_time_ms,
            open_time_ms,
            1,
            200,
            f'[[{open_time_ms},"1","1","1","30","1",{open_time_ms}]]',
        )
    ]
    spark.createDataFrame(attempts, ATTEMPT_SCHEMA).write.parquet(str(tmp_path / "log"))
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    transaction_args = ["--transactions", landing.transactions]
    download_args = [
        "--replay",
        str(tmp_path / "log"),
        "--export",
        str(tmp_path / "export"),
    ]

    assert (
        cli.main(["fetch-rates", *warehouse_args, *transaction_args, *download_args])
        == 0
    )
    assert (
        cli.main(["combine-rates", *warehouse_args, "--csv", str(tmp_path / "export")])
        == 0
    )
    daily_run_args = ["--users", landing.users, "--as-of", "2024-01-06"]
    assert (
        cli.main(["daily-run", *warehouse_args, *transaction_args, *daily_run_args])
        == 0
    )
    daily_mart_folders = gold.get_mart_table(warehouse, "day").folders()
    assert cli.main(["compact-facts", *warehouse_args]) == 0
    assert cli.main(["repair-rates", *warehouse_args, *download_args[:2]]) == 0
    assert gold.get_mart_table(warehouse, "day").folders() == daily_mart_folders
    assert cli.main(["test", *warehouse_args, "--as-of", "2024-02-01"]) == 1
    errors_df = warehouse.table(CHECK_REPORT_TABLE).filter("outcome = 'error'")
    assert collect_sorted_rows(errors_df, "model", "test_name", "failures") == [
        ("raw_rates", "freshness", 1)
    ]
    assert (
        cli.main(["load-export", "users", *warehouse_args, "--csv", landing.users]) == 0
    )

    mart_by_path_df = (
        Warehouse(spark, warehouse.root).versioned(gold.MARTS["month"]).read()
    )
    assert collect_monthly_totals(mart_by_path_df) == [(JANUARY, "L0", 1, 60.0)]
    assert collect_sorted_rows(warehouse.table(gold.FACTS), "amount_usd") == [(60.0,)]


def test_enrich_stream_command_uses_daily_run_dimensions(spark, landing, warehouse):
    run_daily(landing, warehouse, TODAY)
    transactions_dir, output_dir = (
        f"{warehouse.root}-{name}" for name in ("feed", "enriched")
    )
    create_raw_df(
        spark, "raw_transactions", make_trade(5, "2024-01-05 10:59", 3.0, "BTC")
    ).write.parquet(transactions_dir)
    path_args = [
        "--warehouse",
        warehouse.root,
        "--transactions",
        transactions_dir,
        "--output",
        output_dir,
    ]
    assert cli.main(["enrich-stream", *path_args, "--cadence", "until-done"]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), LEVEL_COLUMN, "amount_usd"
    ) == [("L0", 150.0)]


def test_match_rates_command_prices_trade_after_candle_arrives(spark, tmp_path):
    transactions_dir, rates_dir, output_dir = (
        str(tmp_path / name) for name in ("feed", "rates", "matched")
    )
    create_raw_df(
        spark, "raw_transactions", make_trade(5, "2024-01-05 10:59", 3.0, "BTC")
    ).write.parquet(transactions_dir)
    path_args = [
        "--transactions",
        transactions_dir,
        "--rates",
        rates_dir,
        "--output",
        output_dir,
    ]
    for open_time, expected_row in [
        ("09:00", ("pending", None)),
        ("10:00", ("priced", 6.0)),
    ]:
        create_raw_df(
            spark, "raw_rates", make_candle(f"2024-01-05 {open_time}", 2.0)
        ).write.parquet(rates_dir, "append")
        assert cli.main(["match-rates", *path_args, "--cadence", "until-done"]) == 0
        assert collect_sorted_rows(
            get_matched_table(spark, output_dir).read(), "rate_state", "amount_usd"
        ) == [expected_row]


def test_queries_can_be_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "completed_by_kyc" in capsys.readouterr().out

    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(["query", "preview", "--data", data_dir, "--output", output_dir]) == 0
    )
    preview_df = spark.read.parquet(output_dir)
    assert preview_df.count() == 10
    assert preview_df.exceptAll(Inputs(spark, data_dir).read("raw_users")).isEmpty()
