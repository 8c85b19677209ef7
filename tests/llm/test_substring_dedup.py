"""Tests for substring deduplication against a brute-force sliding-window scan."""

import random

import pytest

from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.substring_dedup import duplicate_spans, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    sha256,
    with_duplicate_and_null_ids,
    split_on_whitespace,
)
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def find_repeated_word_positions(texts: dict, n: int) -> dict[int, set[int]]:
    seen, repeated_positions = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_on_whitespace(text)
        windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        starts = [i for i, window in enumerate(windows) if window in seen]
        repeated_positions[doc_id] = {
            position for start in starts for position in range(start, start + n)
        }
        seen.update(windows)
    return repeated_positions


def assert_spans_are_exact(spans_df, texts: dict, n: int) -> None:
    actual_positions = {doc_id: set() for doc_id in texts}
    for doc_id, start, end in collect_sorted_rows(spans_df):
        assert not actual_positions[doc_id] & set(
            range(start - 1, end + 1)
        ), "spans must be maximal"
        actual_positions[doc_id].update(range(start, end))
    assert actual_positions == find_repeated_word_positions(texts, n)


@pytest.mark.parametrize(
    ("n", "block_words", "vocabulary"), [(9, 7, 3), (12, 2048, 2), (1, 3, 900)]
)
def test_finds_random_duplicates_with_small_vocabulary(
    spark, n, block_words, vocabulary
):
    rng = random.Random(n)
    texts = {
        i: " ".join(generate_words(rng, rng.randrange(60), vocabulary))
        for i in range(-5, 75)
    }
    with settings(spark, NO_BROADCAST_CONF):
        spans_df = duplicate_spans(
            with_duplicate_and_null_ids(spark, texts), n, block_words
        )
    assert_spans_are_exact(spans_df, texts, n)


def test_finds_spans_in_chained_near_duplicates_and_frequent_passage(spark):
    rng = random.Random(2)
    passage, word_lists = generate_words(rng, 70), [generate_words(rng, 5000)]
    for _ in range(8):
        word_lists.append(apply_random_edits(rng, rng.choice(word_lists), 40))
    for _ in range(60):
        word_lists.append(
            generate_words(rng, 30, 2)
            + passage[rng.randrange(30) :]
            + generate_words(rng, 30, 2)
        )
    word_lists += [
        ["same"] * 3000,
        ["same"] * 49,
        ["same"] * 2500,
        ["a", "b"] * 60,
        ["b", "a"] * 25,
    ]
    rng.shuffle(word_lists)
    texts = {
        i: rng.choice([" ", "\n", " \t"]).join(words)
        for i, words in enumerate(word_lists)
    }
    assert_spans_are_exact(duplicate_spans(documents(spark, texts)), texts, 50)


def test_frequent_passage_missing_from_references_is_deduplicated_within_tasks(
    spark, monkeypatch
):
    passage = generate_words(random.Random(4), 80)
    fragments = [[*passage[start : start + 49], f"end{start}"] for start in range(32)]
    texts = dict(enumerate(map(" ".join, fragments + [passage] * 1000)))
    row_counts = {}
    original_materialize = substring_dedup.materialize

    def spy_materialize(df, label):
        df = original_materialize(df, label)
        row_counts[label] = df.count()
        return df

    monkeypatch.setattr(substring_dedup, "materialize", spy_materialize)
    assert_spans_are_exact(duplicate_spans(documents(spark, texts)), texts, 50)
    assert row_counts["factors"] < 2 * len(texts)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: "a b c a b c",
        2: " é\n\na  b\tc d\n",
        3: "a b c",
        4: None,
        5: "",
        6: "A b c a b",
    }
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, texts), min_words=3)
    ) == [
        (1, 6, 0, "a b c a b c"),
        (2, 5, 3, " é\n\nd\n"),
        (3, 3, 3, ""),
        (4, 0, 0, None),
        (5, 0, 0, ""),
        (6, 5, 4, "A "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).count() == 0


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, removed in find_repeated_word_positions(sample_texts, 50).items():
        words = split_on_whitespace(sample_texts[doc_id])
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), sha256(cleaned_text)))
    assert (
        collect_sorted_rows(queries.deduplicated_passages(spark, sample_dir))
        == expected
    )
