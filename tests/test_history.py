"""Tests for the SCD Type 2 KYC history: versioning rules and merges into the stored table."""

from datetime import date
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyhouse.operators.history import (
    first_sightings,
    history_as_snapshotted,
    history_from_extracts,
)
from tallyhouse.operators.staging import stage_users
from tallyhouse.plans import dimensions
from tallyhouse.plans.dimensions import (
    history_table,
    merge_records,
    snapshot_export,
    snapshot_extracts,
)
from tests.support import (
    assert_same_rows,
    at,
    fail_on_evaluation,
    create_raw_df,
    rewritten,
    collect_sorted_rows,
    user,
)

VERSION_COLUMNS = ("user_id", "kyc_level", "valid_from", "valid_to")
DAYS = [f"2024-01-0{day}" for day in range(1, 6)]

USER_RECORD_STRATEGY = st.builds(
    user,
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "L0", "L1"]),
    st.sampled_from([None, *DAYS]),
    st.sampled_from(DAYS[:4]),
)


def stage_user_extracts(spark, *users):
    return stage_users(create_raw_df(spark, "user_extracts", *users))


@pytest.fixture
def table(spark, tmp_path):
    return history_table(spark, str(tmp_path / "history"))


def test_snapshot_inserts_versions_only_for_newer_records(spark, table):
    snapshot_export(
        table,
        stage_user_extracts(
            spark, *(user(id_, "L0", "2024-01-02") for id_ in range(1, 6))
        ),
    )
    export_df = stage_user_extracts(
        spark,
        user(1, "L0", "2024-01-03"),
        user(2, "L2", "2024-01-02"),
        user(3, "L2", "2024-01-01"),
        user(4, "L2", None),
        user(6, "L1", "2024-01-01"),
    )
    jan_1, jan_2, jan_3 = map(at, DAYS[:3])
    assert collect_sorted_rows(
        snapshot_export(table, export_df), *VERSION_COLUMNS, "action"
    ) == [
        ("1", "L0", jan_2, jan_3, "closed"),
        ("1", "L0", jan_3, None, "inserted"),
        *((str(id_), "L0", jan_2, None, "kept") for id_ in range(2, 6)),
        ("6", "L1", jan_1, None, "inserted"),
    ]

    merged_once_df = table.read()
    assert set(collect_sorted_rows(snapshot_export(table, export_df), "action")) == {
        ("kept",)
    }
    assert_same_rows(table.read(), merged_once_df)


def test_snapshot_does_not_rewrite_previously_closed_versions(spark, table):
    for level, updated_at in [("L0", "2023-01-01"), ("L1", "2023-05-01")]:
        snapshot_export(table, stage_user_extracts(spark, user(1, level, updated_at)))
    partitions_before = table.folders()
    export_df = stage_user_extracts(spark, user(1, "L2", "2024-02-01"))
    snapshot_export(table, export_df)
    assert rewritten(table, partitions_before) == {None, date(2024, 1, 1)}
    version = table.version()
    snapshot_export(table, export_df)
    assert table.version() == version


def test_late_arriving_record_rewrites_only_affected_partitions(spark, table):
    records = [user(1, "L0", "2023-01-01"), user(1, "L2", "2023-08-01")]
    records.append(user(2, "L0", "2024-01-01"))
    merge_records(
        table, stage_user_extracts(spark, *records), first_sightings, progress=0
    )
    partitions_before = table.folders()
    merge_records(
        table, stage_user_extracts(spark, *records), first_sightings, progress=1
    )
    assert (table.folders(), table.progress()) == (partitions_before, 1)

    late_record = user(1, "L1", "2023-05-01")
    merge_records(
        table, stage_user_extracts(spark, late_record), first_sightings, progress=2
    )
    assert rewritten(table, partitions_before) == {date(2023, 4, 1), date(2023, 7, 1)}
    rebuilt_df = history_from_extracts(
        stage_user_extracts(spark, *records, late_record)
    )
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == collect_sorted_rows(
        rebuilt_df, *VERSION_COLUMNS
    )


def test_failed_merge_leaves_history_unchanged(spark, table):
    snapshot_export(table, stage_user_extracts(spark, user(1, "L0", "2024-01-01")))
    with pytest.raises(Exception, match="stopped"):
        snapshot_export(
            table,
            fail_on_evaluation(stage_user_extracts(spark, user(1, "L1", "2024-01-02"))),
        )
    assert collect_sorted_rows(table.read(), *VERSION_COLUMNS) == [
        ("1", "L0", at("2024-01-01"), None)
    ]


def test_snapshots_resume_after_last_merged_extract(spark, table, monkeypatch):
    extracts_df = stage_user_extracts(
        spark, *(user(1, "L0", day, extracted=day) for day in DAYS[:3])
    )
    attempted_dates = []

    def merge_failing_on_second_call(history, export_df, progress):
        attempted_dates.append(progress)
        return snapshot_export(
            history,
            fail_on_evaluation(export_df) if len(attempted_dates) == 2 else export_df,
            progress,
        )

    monkeypatch.setattr(dimensions, "snapshot_export", merge_failing_on_second_call)
    with pytest.raises(Exception, match="stopped"):
        snapshot_extracts(table, extracts_df)
    snapshot_extracts(table, extracts_df)
    snapshot_extracts(table, extracts_df)
    assert attempted_dates == [DAYS[0], DAYS[1], DAYS[1], DAYS[2]]
    assert_same_rows(table.read(), history_from_extracts(extracts_df))


@examples(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(USER_RECORD_STRATEGY, min_size=8, max_size=30))
def test_validity_intervals_have_no_gaps_or_overlaps_per_user(spark, users):
    extracts_df = stage_user_extracts(spark, *users)
    backfilled, snapshotted = (
        collect_sorted_rows(
            build_history(extracts_df), "user_id", "valid_from", "valid_to"
        )
        for build_history in (history_from_extracts, history_as_snapshotted)
    )
    for history in (backfilled, snapshotted):
        for _, versions in groupby(history, key=lambda version: version[0]):
            versions = list(versions)
            assert all(earlier[2] == later[1] for earlier, later in pairwise(versions))
            assert versions[-1][2] is None

    keys = {(record["user_id"], record["updated_at"]) for record in users}
    non_null_keys = {
        (str(user_id), updated_at)
        for user_id, updated_at in keys
        if user_id and updated_at
    }
    assert [version[:2] for version in backfilled] == sorted(non_null_keys)
    assert {version[:2] for version in snapshotted} <= non_null_keys
