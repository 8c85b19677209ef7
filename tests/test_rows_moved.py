"""Test that jobs writing tables avoid unnecessary shuffles and writes."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.operators import enrichment
from tallyhouse.operators.staging import stage_rates, stage_transactions, stage_users
from tallyhouse.plans import gold, incremental, silver
from tallyhouse.plans.dimensions import snapshot_export, sync_closes
from tallyhouse.sources.csv_exports import read_export, write_export
from tallyhouse.sources.partitioning import BY_TRANSACTION_MONTH
from tests.support import (
    NO_BROADCAST_CONF,
    make_candle,
    get_physical_plan,
    create_raw_df,
    collect_sorted_rows,
    settings,
    make_trade,
    user,
)

TRADES = [
    make_trade(1, "2024-01-05 10:30", 2.0, "BTC"),
    make_trade(2, "2024-01-05 11:30"),
]


@pytest.fixture
def last_write(spark, monkeypatch):
    """Yield a lookup for a table's last write plan. Broadcasts rely on measured sizes, not estimates."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **kwargs):
        plans.append((path, get_physical_plan(writer._df)))
        original_write(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda table: [
            plan for path, plan in plans if path.startswith(f"{table.path}/v")
        ][-1]


def get_shuffle_inputs(plan: str) -> str:
    """Return the plan nodes that feed into a shuffle exchange."""
    nodes, shuffle_depth = [], None
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if shuffle_depth is not None and depth > shuffle_depth:
            nodes.append(node)
        else:
            shuffle_depth = depth if node.startswith("Exchange") else None
    return "\n".join(nodes)


def stage_trades(spark, *trades):
    return stage_transactions(create_raw_df(spark, "raw_transactions", *trades))


def merge_dimensions(
    warehouse, level: str = "L0", valid_from: str = "2024-01-01", close: float = 50.0
):
    spark = warehouse.spark
    history = silver.stored_history(warehouse)
    closes = silver.get_closes_table(warehouse)
    snapshot_export(
        history,
        stage_users(create_raw_df(spark, "user_extracts", user(1, level, valid_from))),
    )
    sync_closes(
        closes,
        stage_rates(
            create_raw_df(spark, "raw_rates", make_candle("2024-01-05 10:00", close))
        ),
    )
    return history.read(), closes.read()


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_rebuild_prices_after_shuffle_and_shuffles_small_mart_once(
    spark, warehouse, last_write, small
):
    merge_dimensions(warehouse)
    with settings(spark, {} if small else NO_BROADCAST_CONF):
        gold.rebuild_gold(warehouse, stage_trades(spark, *TRADES))
    monthly_mart = gold.get_mart_table(warehouse, "month")
    totals = collect_sorted_rows(
        monthly_mart.read(), "month", enrichment.LEVEL_COLUMN, "total_amount_usd"
    )
    assert totals == [(date(2024, 1, 1), "L0", 101.0)]
    assert (
        "amount_usd" in get_shuffle_inputs(last_write(gold.get_fact_table(warehouse)))
    ) != small
    assert last_write(monthly_mart).count("Exchange") == 1


def test_compressed_export_splits_into_files_and_round_trips(spark, tmp_path):
    df = spark.range(300_000, numPartitions=1)
    folder = tmp_path / "export"
    write_export(df, str(folder), compressed=True)
    assert len(list(folder.glob("*.csv.gz"))) == 2
    reloaded_df = read_export(spark, str(folder), df.schema)
    assert (reloaded_df.count(), df.exceptAll(reloaded_df).count()) == (300_000, 0)


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_merge_copies_unchanged_facts_without_shuffle(
    spark, warehouse, last_write, small
):
    dimensions = merge_dimensions(warehouse)
    facts = gold.get_fact_table(warehouse)
    incremental.merge_facts(facts, stage_trades(spark, *TRADES), *dimensions, run_no=1)
    assert "SortAggregate(key=[transaction_id" not in last_write(facts)
    batch = (
        make_trade(2, "2024-01-05", 3.0),
        make_trade(2, "2024-01-05", 4.0),
        make_trade(3, "2024-01-05"),
    )
    with settings(spark, {} if small else NO_BROADCAST_CONF):
        incremental.merge_facts(
            facts, stage_trades(spark, *batch), *dimensions, run_no=2
        )
    merged = collect_sorted_rows(facts.read(), "transaction_id", "amount_usd", "run_no")
    assert merged == [(1, 100.0, 1), (2, 4.0, 2), (3, 1.0, 2)]
    assert ("amount_usd" in get_shuffle_inputs(last_write(facts))) != small


@pytest.mark.parametrize("small", [True, False], ids=["broadcast", "shuffled"])
def test_update_restates_existing_facts_without_shuffle(
    spark, warehouse, last_write, small
):
    merge_dimensions(warehouse)
    gold.update_gold(warehouse, stage_trades(spark, *TRADES), "transaction_id")
    merge_dimensions(warehouse, "L1", "2024-01-05 11:00", 40.0)
    transactions = stage_trades(spark, *TRADES, make_trade(3, "2024-01-05 12:00"))
    with settings(spark, {} if small else NO_BROADCAST_CONF):
        gold.update_gold(warehouse, transactions, "transaction_id")
    facts = gold.get_fact_table(warehouse)
    updated = collect_sorted_rows(
        facts.read(), "transaction_id", enrichment.LEVEL_COLUMN, "amount_usd"
    )
    assert updated == [(1, "L0", 80.0), (2, "L1", 1.0), (3, "L1", 1.0)]
    assert ("amount_usd" in get_shuffle_inputs(last_write(facts))) != small


def test_batch_with_few_partitions_is_appended_without_shuffle(
    spark, warehouse, last_write
):
    dimensions = merge_dimensions(warehouse)
    table = warehouse.versioned("silver.enriched", BY_TRANSACTION_MONTH)
    for run_no in (1, 2):
        enriched = enrichment.enrich(stage_trades(spark, *TRADES[:run_no]), *dimensions)
        incremental.append_unseen(table, enriched, run_no)
        assert not get_shuffle_inputs(last_write(table))
    assert collect_sorted_rows(table.read(), "transaction_id", "run_no") == [
        (1, 1),
        (2, 2),
    ]
