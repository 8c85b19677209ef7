"""Tests for the word hashing, graph and DataFrame utilities shared by the operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import components
from tallyhouse.llm.batches import SLICE_ROWS, split_batch
from tallyhouse.llm.components import connected_components, local_components
from tallyhouse.llm.corpus import merge_spans, deduplicate_by_id
from tallyhouse.llm.words import Words, hash_ngrams, lower_ascii, sliding_argmin
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    table,
    with_duplicate_and_null_ids,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x00\xa0éZ😀", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert [words.passage(i, i + 1).decode() for i in range(len(expected))] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@given(TEXTS_STRATEGY)
def test_lower_ascii_lowercases_only_ascii_letters(texts):
    lowercased = lower_ascii(pa.array(texts, pa.string())).to_pylist()
    assert lowercased == [(text or "").encode().lower() for text in texts]


@given(st.lists(st.sampled_from("abc"), max_size=40), st.integers(1, 12))
def test_ngram_hashes_and_sliding_argmin_match_brute_force(words, n):
    word_hashes = Words.of(pa.array([" ".join(words)])).hashes()
    windows = [tuple(word_hashes[i : i + n]) for i in range(len(words) - n + 1)]
    hashes = hash_ngrams(word_hashes, n).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    expected_argmin = [
        i + window.index(min(window)) for i, window in enumerate(windows)
    ]
    assert sliding_argmin(word_hashes, n).tolist() == expected_argmin


def test_split_batch_respects_size_limit_and_preserves_rows():
    texts = pa.array(["x" * 5000, *["y"] * 3 * SLICE_ROWS])
    slices = list(split_batch(texts, 1000))
    assert pa.concat_arrays(slices) == texts
    assert all(len(part) == 1 or part.nbytes <= 1000 for part in slices)


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = list(range(120))
    random.Random(1).shuffle(nodes)
    chains = nodes[:70], nodes[70:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = {node: min(chain) for chain in chains for node in chain}
    assert dict(enumerate(local_components(120, *np.array(edges).T))) == expected
    components_df = connected_components(table(spark, "node long, parent long", edges))
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_small_graph_skips_distributed_pass(spark, monkeypatch):
    monkeypatch.delattr(components, "_large_star")
    edges_df = table(
        spark, "node long, parent long", [(node + 1, node) for node in range(500)]
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node + 1, 0) for node in range(500)
    ]


def test_chains_spanning_partitions_converge_to_star_graphs(spark):
    edges = [(node + 2, node) for node in range(-2, 30)] * 2
    random.Random(2).shuffle(edges)
    edges_df = table(spark, "node long, parent long", edges).repartition(6)
    components_df = connected_components(edges_df, edges_per_task=5)
    assert collect_sorted_rows(components_df) == [
        (node, node % 2 - 2) for node in range(32)
    ]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    deduplicated_df = deduplicate_by_id(
        with_duplicate_and_null_ids(spark, {1: "a", 2: None})
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (2, None),
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 4),
        (1, 2, 4),
        (1, 9, 11),
        (1, 12, 13),
        (1, 12, 13),
        (2, 3, 5),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start int, end int")
    )
    assert collect_sorted_rows(merged_df) == [(1, 0, 11), (1, 12, 13), (2, 3, 5)]
