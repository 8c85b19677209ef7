"""Test versioned tables, their catalog entries, and the jobs that update them in place."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when

from tallyhouse.operators.enrichment import LEVEL_COLUMN, enrich, to_facts
from tallyhouse.operators.history import history_from_extracts
from tallyhouse.operators.marts import build_user_mart
from tallyhouse.operators.pricing import get_hourly_closes
from tallyhouse.operators.staging import stage_rates, stage_transactions, stage_users
from tallyhouse.plans.dimensions import upsert_closes
from tallyhouse.plans.gold import FACTS, compact_facts
from tallyhouse.plans.incremental import (
    append_newer,
    append_unseen,
    merge_facts,
    refresh_days,
)
from tallyhouse.plans.restatement import (
    find_level_changes,
    find_rate_changes,
    restate_levels,
    restate_rates,
)
from tallyhouse.sources import scratch
from tallyhouse.sources.files import list_child_names
from tallyhouse.sources.partitioning import (
    BY_TRANSACTION_MONTH,
    PERIOD_COLUMN,
    Partitioning,
)
from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    fail_on_evaluation,
    create_raw_df,
    rewritten,
    collect_sorted_rows,
    settings,
    make_trade,
    user,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def load(spark, *trades):
    return stage_transactions(create_raw_df(spark, "raw_transactions", *trades))


def build_user_history(spark, *users):
    return history_from_extracts(
        stage_users(create_raw_df(spark, "user_extracts", *users))
    )


def stage_candles(spark, *candles):
    return stage_rates(create_raw_df(spark, "raw_rates", *candles))


@pytest.fixture(scope="module")
def dimensions(spark):
    history = materialize(
        build_user_history(spark, user(1, "L0", "2023-01-01")), "history"
    )
    return history, stage_candles(spark, make_candle("2024-01-05", 100.0))


@pytest.fixture(scope="module")
def facts_of(spark, dimensions):
    return lambda *trades: to_facts(enrich(load(spark, *trades), *dimensions)).drop(
        "loaded_at"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.versioned(FACTS, BY_TRANSACTION_MONTH)


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "transaction_id")]


def test_write_changes_only_affected_partitions_with_snapshot_isolation(
    warehouse, table, facts_of
):
    table.replace(
        facts_of(
            make_trade(1, "2024-01-01"),
            make_trade(2, "2024-02-01"),
            make_trade(3, None),
        )
    )
    snapshot_df = table.read()
    folders_before = table.folders()
    table.add(facts_of(make_trade(4, "2024-03-01")), replacing=[FEBRUARY], progress=7)

    assert ids(snapshot_df) == [1, 2, 3]
    assert ids(table.read()) == [1, 3, 4]
    assert ids(table.read([None, FEBRUARY])) == [3]
    assert table.progress() == 7
    assert rewritten(table, folders_before) == {FEBRUARY, MARCH}
    assert table.superseded_folders() == [dict(folders_before)[FEBRUARY]]

    published = warehouse.publish(FACTS, table)
    assert collect_sorted_rows(published, "transaction_id", PERIOD_COLUMN) == [
        (1, JANUARY),
        (3, None),
        (4, MARCH),
    ]


def test_failed_write_leaves_table_unchanged(table, facts_of):
    df = facts_of(make_trade(1, "2024-01-01"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(fail_on_evaluation(df))
    assert not table.exists()
    table.replace(df)
    with pytest.raises(Exception, match="stopped"):
        table.add(fail_on_evaluation(df), replacing=[JANUARY])
    assert ids(table.read()) == [1]


def test_add_rejects_schema_or_partitioning_mismatch(table, facts_of):
    table.replace(facts_of(make_trade(1, "2024-01-01")))
    with pytest.raises(ValueError, match="columns"):
        table.add(facts_of(make_trade(2, "2024-01-01")).drop("status"))
    daily_table = replace(table, partitioning=Partitioning("transaction_date", "day"))
    with pytest.raises(ValueError, match="month"):
        daily_table.add(facts_of(make_trade(2, "2024-01-01")), replacing=[JANUARY])


def test_table_path_supports_special_characters(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "it's [a] {b}*"))
    table.replace(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "example")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(f"{checkpoint_dir.rstrip('/')}/example-")


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope():
        parent_dir, _, inner_name = create_scratch_folder(spark, "inner").rpartition(
            "/"
        )
        assert list_child_names(spark, parent_dir, inner_name) == [inner_name]
    assert list_child_names(spark, parent_dir, inner_name) == []
    assert outer_df.count() == 1


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(monkeypatch):
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://cluster/warehouse"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    monkeypatch.setattr(
        scratch, "TemporaryFolder", lambda _, path, __: SimpleNamespace(path=path)
    )
    assert create_scratch_folder(session, "example").startswith(
        "hdfs://cluster/warehouse/"
    )


@pytest.mark.parametrize("managed", [False, True], ids=["published", "managed"])
def test_publish_is_atomic_when_interrupted_after_any_catalog_statement(
    spark, warehouse, table, facts_of, monkeypatch, managed
):
    old_df, new_df = (
        materialize(facts_of(make_trade(n, f"2024-0{n}-01")), "facts") for n in (1, 2)
    )

    def publish(df):
        if managed:
            return warehouse.replace_managed_table(FACTS, df)
        return warehouse.publish(FACTS, table)

    table.replace(old_df)
    publish(old_df)
    table.replace(new_df)
    original_sql = spark.sql
    for statement_limit in count():
        remaining_statements = iter(range(statement_limit))

        def execute_then_interrupt(statement):
            result = original_sql(statement)
            if (
                not statement.startswith("SHOW")
                and next(remaining_statements, None) is None
            ):
                raise InterruptedError
            return result

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", execute_then_interrupt)
            try:
                assert ids(publish(new_df)) == [2]
                break
            except InterruptedError:
                assert ids(warehouse.table(FACTS)) in ([1], [2])
    assert len(spark.catalog.listTables(warehouse.catalog_name("gold"))) == 2


def test_append_newer_adds_only_rows_after_watermark_without_rewrites(table, facts_of):
    trades = [make_trade(1, None)]
    append_newer(table, facts_of(*trades), run_no=1)
    trades += [make_trade(2, "2024-01-02")]
    append_newer(table, facts_of(*trades), run_no=2)
    folders_before = table.folders()
    trades += [
        make_trade(3, "2024-01-02"),
        make_trade(4, "2024-01-02 00:00:00.000001"),
        make_trade(5, None),
    ]
    for _ in range(2):
        append_newer(table, facts_of(*trades), run_no=3)
    assert collect_sorted_rows(table.read(), "transaction_id", "run_no") == [
        (1, 2),
        (2, 2),
        (4, 3),
    ]
    assert set(folders_before) < set(table.folders())


def test_late_arriving_ids_are_appended_exactly_once(spark, table, dimensions):
    def run_append(run_no):
        append_unseen(table, enrich(load(spark, *trades), *dimensions), run_no)

    trades = [make_trade(1, "2024-02-01")]
    run_append(1)
    late_load = {"loaded_at": at("2024-07-02")}
    trades += [
        make_trade(2, "2024-02-01"),
        make_trade(3, "2019-01-01", **late_load),
        make_trade(4, None, **late_load),
    ]
    trades.append(make_trade(1, "2024-03-01", **late_load))
    run_append(2)
    run_append(3)
    assert collect_sorted_rows(table.read(), "transaction_id", "run_no") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_merge_upserts_and_deletes_by_id_across_partitions(spark, table, dimensions):
    first_batch = [
        make_trade(1, "2024-01-01"),
        make_trade(2, "2024-02-01"),
        make_trade(3, None),
    ]
    merge_facts(table, load(spark, *first_batch), *dimensions, run_no=1)
    folders_before = table.folders()
    second_batch = [
        make_trade(2, None, status="canceled"),
        make_trade(3, "2024-03-01"),
        make_trade(4, "2024-03-02"),
    ]
    for _ in range(2):
        merge_facts(table, load(spark, *second_batch), *dimensions, run_no=2)
        assert collect_sorted_rows(table.read(), "transaction_id", "run_no") == [
            (1, 1),
            (3, 2),
            (4, 2),
        ]
    assert rewritten(table, folders_before) == {FEBRUARY, MARCH, None}


@pytest.mark.parametrize("grain", ["day", "quarter"])
def test_incremental_refresh_matches_full_rebuild(warehouse, table, facts_of, grain):
    mart = warehouse.versioned("gold.daily", Partitioning("day", grain))
    table.replace(
        facts_of(
            make_trade(1, "2024-02-01"),
            make_trade(2, "2024-02-02"),
            make_trade(3, "2024-04-01"),
        )
    )
    mart.replace(build_user_mart(table.read(), "day"))
    folders_before = mart.folders()
    new_facts = facts_of(make_trade(4, "2024-02-02 12:00"), make_trade(5, None))
    table.add(new_facts)
    for _ in range(2):
        assert refresh_days(mart, table, new_facts) == {date(2024, 2, 2), None}
    assert_same_rows(mart.read(), build_user_mart(table.read(), "day"))
    assert date(2024, 4, 1) not in rewritten(mart, folders_before)


def test_upsert_replaces_existing_candle(spark, warehouse):
    closes = warehouse.versioned("silver.closes")
    upsert_closes(
        closes,
        stage_candles(
            spark, make_candle("2024-01-01", 1.0, 9), make_candle("2024-01-02", 2.0)
        ),
    )
    incoming = stage_candles(
        spark, make_candle("2024-01-01", 1.0, None), make_candle("2024-01-03", 3.0)
    )
    merged = upsert_closes(closes, incoming).select(
        "close_price", "num_trades", "action"
    )
    assert_same_rows(
        merged, [(1.0, None, "updated"), (2.0, 1, "kept"), (3.0, 1, "inserted")]
    )
    assert (
        collect_sorted_rows(upsert_closes(closes, incoming), "action")
        == [("kept",)] * 3
    )


def test_late_arriving_candles_reprice_only_affected_facts(spark, table, facts_of):
    table.replace(
        facts_of(
            make_trade(1, "2024-01-05", 2.0, "BTC"),
            make_trade(2, "2024-02-05", 2.0, "BTC"),
        )
    )
    folders_before = table.folders()
    closes = get_hourly_closes(stage_candles(spark, make_candle("2024-02-05", 7.0)))
    changes = restate_rates(table, closes)
    assert collect_sorted_rows(
        changes, "transaction_id", "old_rate", "new_amount_usd"
    ) == [(2, None, 14.0)]
    assert collect_sorted_rows(table.read(), "transaction_id", "amount_usd") == [
        (1, 200.0),
        (2, 14.0),
    ]
    assert rewritten(table, folders_before) == {FEBRUARY}

    folders_before = table.folders()
    assert restate_rates(table, closes).isEmpty()
    assert table.folders() == folders_before


def test_late_arriving_kyc_version_restates_only_affected_facts(spark, table, facts_of):
    duplicate = make_trade(2, "2024-02-05")
    table.replace(
        facts_of(
            make_trade(1, "2024-01-05"),
            duplicate,
            duplicate,
            make_trade(3, "2024-03-05"),
        )
    )
    folders_before = table.folders()
    versions = {"2023-01-01": "L0", "2024-02-01": "L1", "2024-03-01": None}
    history = build_user_history(
        spark, *(user(1, level, valid_from) for valid_from, level in versions.items())
    )
    assert ids(restate_levels(table, history)) == [2, 2, 3]
    expected_levels = [(1, "L0"), (2, "L1"), (2, "L1"), (3, None)]
    assert (
        collect_sorted_rows(table.read(), "transaction_id", LEVEL_COLUMN)
        == expected_levels
    )
    assert rewritten(table, folders_before) == {FEBRUARY, MARCH}
    assert restate_levels(table, history).isEmpty()


def test_restatements_prune_unaffected_partitions(spark, table, facts_of):
    table.replace(
        facts_of(
            *(make_trade(n, f"2024-0{n}-05") for n in (1, 2, 3)), make_trade(4, None)
        )
    )

    def get_scanned_partitions(df) -> set:
        files = " ".join(df.inputFiles())
        return {period for period, folder in table.folders() if folder in files}

    closes = get_hourly_closes(stage_candles(spark, make_candle("2024-02-05", 7.0)))
    assert get_scanned_partitions(find_rate_changes(table, closes, closes)) == {
        FEBRUARY
    }
    versions = build_user_history(spark, user(1, "L1", "2024-02-20"))
    assert get_scanned_partitions(find_level_changes(table, versions)) == {
        FEBRUARY,
        MARCH,
    }


def test_compaction_sorts_each_month_by_user_and_splits_duplicates_across_files(
    spark, table
):
    is_duplicate = col("id") % 3 == 0
    seconds = when(is_duplicate, 0).otherwise(pmod(F.hash("id"), lit(5_000_000)))
    df = spark.range(0, 30_000, numPartitions=8).select(
        when(is_duplicate, 7).otherwise(col("id") % 100).alias("user_id"),
        timestamp_seconds(seconds).alias("transaction_date"),
    )
    table.replace(df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compact_facts(table)

    assert_same_rows(table.read(), df)
    for _, folder in table.folders():
        rows_by_file = [
            spark.read.parquet(str(file)).collect()
            for file in Path(folder).glob("part-*")
        ]
        rows_in_file_order = [
            row
            for file_rows in sorted(rows_by_file, key=lambda f: (f[0], f[-1]))
            for row in file_rows
        ]
        assert rows_in_file_order == sorted(rows_in_file_order)
        assert max(map(len, rows_by_file)) < 30_000 / 4
