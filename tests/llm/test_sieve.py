"""Tests for the Bloom filter and the joins that use it to avoid shuffling most rows."""

import pytest

from tallyhouse.llm import sieve
from tallyhouse.llm.corpus import join_with_prefilter, prefilter_by_keys
from tallyhouse.llm.sieve import Sieve
from tests.llm.corpora import table
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(params=["broadcast", "sieve", "too many keys"])
def any_size(request, spark, monkeypatch):
    """Treat a lookup table as small, too large to broadcast, or too large for a Bloom filter."""
    if request.param == "too many keys":
        monkeypatch.setattr(sieve, "_MOST_KEYS_PER_BLOCK", 0)
    with settings(spark, {} if request.param == "broadcast" else NO_BROADCAST_CONF):
        yield


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    bloom_filter = Sieve.of(df.filter("id % 10 = 0"), "id")
    candidates_df = bloom_filter.passed(df)
    rejected_df = bloom_filter.held_back(df)
    assert candidates_df.filter("id % 10 = 0").count() == 5000
    assert 44_000 < rejected_df.count() == 50_000 - candidates_df.count()
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidates_df.union(rejected_df)
    )


def test_bloom_filter_size_is_bounded(spark):
    assert Sieve.of(spark.range(1000), "id", max_blocks=10).blocks.count() == 10
    assert Sieve.of(spark.range(2000), "id", max_blocks=10) is None
    assert Sieve.of(spark.range(0), "id").passed(spark.range(9)).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefiltered_join_matches_regular_join_at_any_size(spark, any_size, how):
    df = table(
        spark,
        "text string, doc_id int",
        [(str(i), i) for i in (*range(40), 3, 4, None)],
    )
    lookup_df = spark.createDataFrame(
        [(3, 1), (3, 2), (99, 3), (None, 4)], "doc_id long, found int"
    )
    actual_df = join_with_prefilter(df, lookup_df, "doc_id", how, "few")
    expected_df = df.join(lookup_df, "doc_id", how)
    added_columns = ["found"] * (how in ("inner", "left"))
    assert actual_df.columns == [*df.columns, *added_columns]
    assert collect_sorted_rows(
        actual_df, "text", "doc_id", *added_columns
    ) == collect_sorted_rows(expected_df, "text", "doc_id", *added_columns)


def test_prefilter_keeps_all_matching_keys_without_shuffle(spark, any_size):
    filtered_df = prefilter_by_keys(
        spark.range(500), spark.range(0, 500, 7), "id", "sevens"
    )
    assert {row.id for row in filtered_df.collect()} >= set(range(0, 500, 7))
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
