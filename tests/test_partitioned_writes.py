"""Test how partitioned writes are distributed across tasks."""

import re

import pytest

from tallyhouse.session import tuned
from tallyhouse.sources.partitioning import BY_TRANSACTION_DAY
from tallyhouse.sources.versioned import VersionedTable
from tests.support import settings


def test_small_daily_partitions_are_written_in_parallel_with_one_file_each(
    spark, tmp_path
):
    date_expr = "timestamp_seconds(id % 24 * 86400) AS transaction_date"
    table = VersionedTable(spark, str(tmp_path / "facts"), BY_TRANSACTION_DAY)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionNum": "4"}
    ):
        table.replace(
            spark.range(40_000).selectExpr("xxhash64(id) AS txn_id", date_expr)
        )
    files = table.read().inputFiles()
    assert len(files) == 24
    assert len({re.search(r"/part-(\d+)", path)[1] for path in files}) > 1


def test_tuning_preserves_explicit_settings_and_resets_on_exit(spark):
    explicit_key = "spark.tallyhouse.own"
    unset_key = "spark.tallyhouse.other"
    with settings(spark, {explicit_key: "mine"}):
        with pytest.raises(InterruptedError), tuned(
            spark, {explicit_key: "tuned", unset_key: "tuned"}
        ):
            assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
                "mine",
                "tuned",
            )
            raise InterruptedError
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
            "mine",
            None,
        )
