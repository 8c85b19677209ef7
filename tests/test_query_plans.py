"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.queries import (
    enrichment,
    kyc,
    quality,
    rates,
    reports,
    staging,
    warehouse,
)
from tallyhouse.queries.inputs import Inputs
from tallyhouse.sources.partitioning import within_ranges
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings


@pytest.fixture
def plan_of(spark, data_root):
    def get_query_plan(query, broadcast: bool = True) -> str:
        conf = {"spark.sql.maxMetadataStringLength": "2000"}
        if not broadcast:
            conf |= NO_BROADCAST_CONF
        with settings(spark, conf):
            return get_physical_plan(query(spark, str(data_root / "sf0.001")))

    return get_query_plan


def find_transaction_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_transactions" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_transactions,
        enrichment.rate_join_asof,
        kyc.kyc_population_daily,
        kyc.kyc_upgrade_effect,
        quality.check_extract_changes,
        quality.volume_as_reported,
        rates.candle_page_plan,
        rates.rate_backfill_plan,
        reports.cohort_activity,
        reports.user_rolling_volume,
    ],
)
def test_plan_requires_no_broadcast_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", plan_of(query, broadcast=False)
    )


def test_volume_report_scans_once_with_column_pruning_and_predicate_pushdown(plan_of):
    (scan,) = find_transaction_scans(plan_of(reports.volume_by_period))
    columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert columns == [
        "txn_id",
        "source_currency",
        "source_amount",
        "created_at",
        "status",
    ]
    assert "PushedFilters: [IsNotNull(" in scan
    assert "= completed" in scan


def test_small_dimensions_are_broadcast_without_shuffling_transactions(plan_of):
    plan = plan_of(enrichment.enrich_transactions)
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange" not in plan[: plan.index("raw_transactions")]


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(staging.dedup_latest_transactions)
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_top_users_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(reports.top_users_by_month)
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (warehouse.data_test_suite, "raw_transactions", 2),
        (reports.user_rolling_volume, "raw_transactions", 1),
        (kyc.scd2_merge_current, "raw_users", 1),
    ],
)
def test_multi_step_jobs_avoid_redundant_scans(
    plan_of, monkeypatch, query, table, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(query))
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", "\n".join(plans))) == scans


def test_id_range_filters_are_pushed_down(spark, data_root):
    df = Inputs(spark, str(data_root / "sf0.001")).read("raw_transactions")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            df.where(within_ranges("txn_id", [(1, 5), (70, 70), (90, 99)]))
        )
    assert plan.split("PushedFilters: ")[1].count("LessThanOrEqual(txn_id") == 3
