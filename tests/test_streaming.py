"""Multi-batch tests for the streaming jobs, covering restarts and batch replays."""

import os
import time
from datetime import timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import staging
from tallyhouse.operators.enrichment import LEVEL_COLUMN
from tallyhouse.operators.history import HISTORY_COLUMNS
from tallyhouse.plans.dimensions import history_table, snapshot_export
from tallyhouse.queries import loading, streams
from tallyhouse.queries.inputs import Inputs
from tallyhouse.schemas import CANDLE_SCHEMA, INPUT_TABLE_SCHEMAS, USER_SCHEMA
from tallyhouse.sources.tables import stream_parquet
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming import bronze, dimensions, rate_matching, transactions
from tallyhouse.streaming.running import CONTINUOUS_INTERVAL, await_all
from tests.support import (
    assert_matches_sql,
    make_candle,
    create_raw_df,
    collect_sorted_rows,
    make_trade,
    user,
    write_inputs,
)

NUM_DELIVERIES = 3


class FileStreamFeeder:
    """Writes input table rows to the source directory of a file stream."""

    def __init__(self, spark, parent: Path, name: str):
        self.spark = spark
        self.name = name
        self.folder = parent / name
        self.folder.mkdir()

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), INPUT_TABLE_SCHEMAS[self.name]
        )

    def deliver(self, *rows: dict) -> None:
        create_raw_df(self.spark, self.name, *rows).write.mode("append").parquet(
            str(self.folder)
        )

    def deliver_share(self, data_dir: str, split_index: int) -> None:
        """Shuffle the input table with a fixed seed and write one of NUM_DELIVERIES splits."""
        table = pq.read_table(f"{data_dir}/{self.name}.parquet")
        row_indices = Random(0).sample(range(len(table)), len(table))[
            split_index::NUM_DELIVERIES
        ]
        pq.write_table(table.take(row_indices), self.folder / f"{split_index}.parquet")


def delete_last_commit(table_path: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    commits_dir = Path(table_path, "_checkpoint", "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_failures(
    start_query, table_path: str, feeders: list[FileStreamFeeder], data_dir: str
) -> None:
    """Restart a job after each input split, forcing a replay of its last batch each time."""
    for split_index in range(NUM_DELIVERIES):
        for feeder in feeders:
            feeder.deliver_share(data_dir, split_index)
        # A run may terminate after replaying a batch, so run again to process the new files.
        for _ in range(2):
            await_all(start_query())
        if split_index < NUM_DELIVERIES - 1:
            delete_last_commit(table_path)


@pytest.fixture
def trades(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path, "raw_transactions")


@pytest.fixture
def candles(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path, "raw_rates")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    history_df = inputs.stored_history()
    return transactions.Dimensions(lambda: history_df, inputs.rates)


def stage_trade_stream(feeder: FileStreamFeeder):
    return staging.stage_transactions(feeder.stream())


def test_parquet_append_writes_each_row_exactly_once(spark, awkward_dir, candles, path):
    run_with_failures(
        lambda: bronze.append_stream_to_parquet(candles.stream(), path),
        path,
        [candles],
        awkward_dir,
    )
    output_df = spark.read.schema(CANDLE_SCHEMA).parquet(path)
    assert_matches_sql(output_df, loading.BRONZE_RATES_RELAY_SQL, awkward_dir)


def test_stream_enrichment_matches_batch_result(
    spark, awkward_dir, trades, stored, path
):
    table = transactions.get_enriched_table(spark, path)

    def start_query():
        return transactions.enrich_stream(stage_trade_stream(trades), stored, table)

    run_with_failures(start_query, path, [trades], awkward_dir)
    assert_matches_sql(table.read(), streams.STREAM_TRANSACTIONS_SQL, awkward_dir)


def test_removes_duplicates_across_batches(spark, awkward_dir, trades, path):
    table = transactions.get_deduplicated_table(spark, path)

    def start_query():
        return transactions.deduplicate_stream(stage_trade_stream(trades), table)

    run_with_failures(start_query, path, [trades], awkward_dir)
    assert_matches_sql(table.read(), streams.STREAM_DEDUP_TRANSACTIONS_SQL, awkward_dir)


def test_deduplication_prunes_unrelated_partitions(spark, trades, path):
    table = transactions.get_deduplicated_table(spark, path)
    trades.deliver(make_trade(1, "2024-01-01"), make_trade(2, "2024-02-01"))
    await_all(transactions.deduplicate_stream(stage_trade_stream(trades), table))
    # Temporarily corrupt the January file so the next batch fails if it reads that partition.
    (january_file,) = Path(path).glob("period=2024-01-01/*/part-*")
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(original_bytes[::-1])
    trades.deliver(make_trade(2, "2024-02-01"), make_trade(3, "2024-02-01"))
    await_all(transactions.deduplicate_stream(stage_trade_stream(trades), table))
    january_file.write_bytes(original_bytes)
    assert collect_sorted_rows(table.read(), "transaction_id") == [(1,), (2,), (3,)]


def test_history_is_built_once_for_all_batches(spark, tmp_path, trades, monkeypatch):
    data_dir = write_inputs(tmp_path, user_extracts=[user(1, "L1", "2024-01-01")])
    for txn_id in range(NUM_DELIVERIES):
        trades.deliver(make_trade(txn_id, "2024-02-01"))
    rate_limited_stream = stream_parquet(
        spark, str(trades.folder), INPUT_TABLE_SCHEMAS[trades.name], 1
    )
    monkeypatch.setattr(Inputs, "stream", lambda inputs, name: rate_limited_stream)
    with patch.object(
        Inputs, "read", autospec=True, side_effect=Inputs.read
    ) as read_spy:
        enriched_df = streams.stream_transactions(spark, data_dir)
    assert (
        len({Path(file).parent for file in enriched_df.inputFiles()}) == NUM_DELIVERIES
    )
    assert collect_sorted_rows(enriched_df, LEVEL_COLUMN) == [("L1",)] * NUM_DELIVERIES
    assert [call.args[1] for call in read_spy.call_args_list] == [
        "user_extracts",
        "raw_rates",
    ]


def test_hourly_totals_do_not_double_count(spark, awkward_dir, trades, stored, path):
    table = VersionedTable(spark, path)

    def start_query():
        return transactions.maintain_hourly_volume(
            stage_trade_stream(trades), stored, table
        )

    run_with_failures(start_query, path, [trades], awkward_dir)
    assert_matches_sql(table.read(), streams.STREAM_HOURLY_VOLUME_SQL, awkward_dir)


def test_late_arriving_versions_are_merged_into_history(
    spark, awkward_dir, tmp_path, path
):
    feeder = FileStreamFeeder(spark, tmp_path, "user_extracts")
    table = history_table(spark, path)

    def start_query():
        return dimensions.maintain_history(staging.stage_users(feeder.stream()), table)

    run_with_failures(start_query, path, [feeder], awkward_dir)
    history_df = table.read().select(*HISTORY_COLUMNS)
    assert_matches_sql(history_df, streams.STREAM_KYC_HISTORY_SQL, awkward_dir)


def test_older_candle_does_not_overwrite_newer_candle(
    spark, awkward_dir, candles, path
):
    table = VersionedTable(spark, path)

    def start_query():
        return dimensions.maintain_latest_closes(
            staging.stage_rates(candles.stream()), table
        )

    run_with_failures(start_query, path, [candles], awkward_dir)
    assert_matches_sql(table.read(), streams.STREAM_LATEST_RATES_SQL, awkward_dir)


def test_stream_rate_matching_equals_batch_result(
    spark, awkward_dir, trades, candles, path
):
    table = rate_matching.get_matched_table(spark, path)

    def start_query():
        rates_df = staging.stage_rates(candles.stream())
        return rate_matching.match_rates(stage_trade_stream(trades), rates_df, table)

    run_with_failures(start_query, path, [trades, candles], awkward_dir)
    assert_matches_sql(table.read(), streams.STREAM_RATE_MATCHING_SQL, awkward_dir)


def test_transaction_is_pending_until_matching_candle_arrives(
    spark, trades, candles, path
):
    table = rate_matching.get_matched_table(spark, path)

    def run_and_collect():
        rates_df = staging.stage_rates(candles.stream())
        await_all(
            rate_matching.match_rates(stage_trade_stream(trades), rates_df, table)
        )
        return collect_sorted_rows(table.read(), "rate_state", "amount_usd")

    trades.deliver(make_trade(1, "2024-01-01 10:30", 2.0, "BTC"))
    assert run_and_collect() == [("pending", None)]
    candles.deliver(make_candle("2024-01-01 10:00", 5.0, num_trades=2))
    assert run_and_collect() == [("priced", 10.0)]
    candles.deliver(
        make_candle("2024-01-01 10:00", 4.0, 3), make_candle("2024-01-01 10:00", 9.0, 1)
    )
    assert run_and_collect() == [("priced", 8.0)]

    folders_before = table.priced.folders()
    candles.deliver(
        make_candle("2024-01-01 10:00", 4.0, 3), make_candle("2024-01-01 11:00", 6.0)
    )
    assert run_and_collect() == [("priced", 8.0)]
    assert table.priced.folders() == folders_before

    trades.deliver(make_trade(2, "2024-01-01 12:30", 1.0, "BTC"))
    assert run_and_collect() == [("pending", None), ("priced", 8.0)]
    candles.deliver(make_candle("2024-01-01 12:00", 9.0))
    original_add = VersionedTable.add

    def fail_on_pending_write(target_table, df, *args):
        if target_table is table.pending:
            raise InterruptedError("stopped")
        original_add(target_table, df, *args)

    with patch.object(VersionedTable, "add", fail_on_pending_write):
        with pytest.raises(Exception, match="stopped"):
            run_and_collect()
    assert collect_sorted_rows(table.read(), "rate_state") == [
        ("pending",),
        ("priced",),
    ]
    assert run_and_collect() == [("priced", 8.0), ("priced", 9.0)]
    assert set(folders_before) < set(table.priced.folders())


def test_running_stream_picks_up_history_updates(spark, tmp_path, trades, path):
    history = history_table(spark, str(tmp_path / "history"))
    rates_df = staging.stage_rates(create_raw_df(spark, "raw_rates"))
    table = transactions.get_enriched_table(spark, path)
    readers = transactions.Dimensions(history.read, lambda: rates_df)
    query = transactions.enrich_stream(
        stage_trade_stream(trades), readers, table, every=CONTINUOUS_INTERVAL
    )
    try:
        for step, level in [(1, "L0"), (2, "L1")]:
            export_df = create_raw_df(
                spark, "raw_users", user(1, level, f"2024-01-0{step}")
            )
            snapshot_export(history, staging.stage_users(export_df))
            trades.deliver(make_trade(step, "2024-02-01"))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(), "transaction_id", LEVEL_COLUMN) == [
        (1, "L0"),
        (2, "L1"),
    ]


def test_each_landing_file_is_ingested_exactly_once(spark, tmp_path, path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table = bronze.get_bronze_table(spark, path, USER_SCHEMA)

    def ingest_and_collect():
        await_all(
            bronze.ingest_csv_files(str(landing_dir), table, max_files_per_batch=1)
        )
        return collect_sorted_rows(table.read(), "file_name", "user_id")

    assert ingest_and_collect() == []
    (landing_dir / "a.csv").write_text("user_id\n1\n1\n")
    (landing_dir / "b [2] %20.csv").write_text("kyc_level,user_id\nL0,2\n")
    expected = [("a.csv", 1), ("a.csv", 1), ("b [2] %20.csv", 2)]
    assert ingest_and_collect() == expected
    delete_last_commit(path)
    assert ingest_and_collect() == expected

    (landing_dir / "late.csv").write_text("user_id\n3\n")
    old_timestamp = time.time() - timedelta(days=90).total_seconds()
    os.utime(landing_dir / "late.csv", (old_timestamp, old_timestamp))
    assert ingest_and_collect() == [*expected, ("late.csv", 3)]
