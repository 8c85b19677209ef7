"""Tests for exact deduplication against a brute-force grouping by full text."""

import random
from collections import defaultdict

from pyspark.sql.functions import pmod, xxhash64

from tallyhouse.llm import exact_dedup, queries
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import assert_matches_sql, documents, with_duplicate_and_null_ids
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def brute_force_exact_dedup(texts: dict, fold_case: bool = True) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        content = (text or "").encode()
        groups[content.lower() if fold_case else content].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


def make_edge_case_texts() -> dict:
    rng = random.Random(7)
    short_texts = ["".join(rng.choices("aAb", k=rng.randrange(8))) for _ in range(150)]
    prefixes = ["ab" * length for length in range(9)] * 2
    edge_cases = [None, "", " ", "É", "é", "İ", "i̇", "a\0", "a", "😀😀😀", "😀😀😁"]
    return dict(
        enumerate(
            [*short_texts, *prefixes, *edge_cases, *["one hot text"] * 90], start=-5
        )
    )


def test_finds_duplicates_across_block_levels_and_partitions(spark):
    texts = make_edge_case_texts()
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            find_exact_duplicates(
                with_duplicate_and_null_ids(spark, texts), block_bytes=2
            )
        )
    assert actual == brute_force_exact_dedup(texts)


def test_sort_key_collisions_do_not_affect_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_sort_key", lambda content: pmod(xxhash64(content), 2)
    )
    texts = make_edge_case_texts()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups_df = find_exact_duplicates(
            documents(spark, texts), fold_case=False, block_bytes=5
        )
    assert collect_sorted_rows(groups_df) == brute_force_exact_dedup(
        texts, fold_case=False
    )


def test_sorts_only_candidate_duplicates(spark, monkeypatch):
    texts = {i: f"text {i}" for i in range(200)} | {200: "TEXT 7"}
    sorted_ids = []
    original_named = exact_dedup._named

    def spy_named(blocks_df):
        sorted_ids.extend(collect_sorted_rows(blocks_df, "doc_id"))
        return original_named(blocks_df)

    monkeypatch.setattr(exact_dedup, "_named", spy_named)
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, texts))
    ) == brute_force_exact_dedup(texts)
    assert sorted_ids == [(7,), (200,)]


def test_block_hash_collisions_do_not_merge_groups_and_labels_use_full_text(
    spark, monkeypatch
):
    original_hashed_blocks = exact_dedup._hashed_blocks

    def hash_blocks_with_collisions(batch, **kwargs):
        *position_columns, hashes, labels = original_hashed_blocks(batch, **kwargs)
        return *position_columns, hashes % 2, labels

    monkeypatch.setattr(exact_dedup, "_hashed_blocks", hash_blocks_with_collisions)
    texts = {1: "abcDÉ", 2: "ABCdÉ", 3: "abcdé", 4: None, 5: "x", 6: "y"}
    groups_df = find_exact_duplicates(
        documents(spark, texts), block_bytes=5, label=bytes.decode
    )
    assert collect_sorted_rows(groups_df.drop("label")) == brute_force_exact_dedup(
        texts
    )
    expected_labels = ["abcdÉ", "abcdÉ", "abcdé", "", "x", "y"]
    assert collect_sorted_rows(groups_df, "doc_id", "label") == list(
        enumerate(expected_labels, start=1)
    )


def test_compares_very_long_texts_in_full(spark):
    prefix = "long text " * 30_000
    docs = documents(
        spark, {1: prefix + "a", 2: prefix.upper() + "A", 3: prefix + "b", 4: prefix}
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (3,), (4,)]


def test_empty_input_returns_no_groups(spark):
    groups_df = find_exact_duplicates(documents(spark, {}))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "keep_id", "group_size", "kept"],
        0,
    )


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(
        report_df, queries.EXACT_DUPLICATE_GROUPS_SQL, sample_dir, "documents"
    )
