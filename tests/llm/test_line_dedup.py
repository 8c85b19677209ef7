"""Tests for winnowing-based line deduplication against a brute-force scan of all runs of lines."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import WHITE_SPACE
from tallyhouse.llm.line_dedup import remove_repeated_lines, repeated_runs
from tests.llm.corpora import documents, with_duplicate_and_null_ids
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def brute_force_line_dedup(texts: dict, *run_lengths: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = [] if text is None else text.split("\n"), set()
        nonblank = [i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)]
        for indices in (
            nonblank[i : i + n]
            for n in run_lengths
            for i in range(len(nonblank) - n + 1)
        ):
            run = tuple(lines[i].strip(WHITE_SPACE) for i in indices)
            if run in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        rows.append((doc_id, len(lines), len(removed), text and cleaned_text))
    return rows


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_all_repeated_runs(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", " a\r", "b", "c", "é", "", " \t"]
    texts = {
        i: "\n".join(rng.choices(lines, k=rng.randrange(25))) for i in range(-3, 80)
    }
    texts[99] = None
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            remove_repeated_lines(with_duplicate_and_null_ids(spark, texts), min_run)
        )
    assert actual == brute_force_line_dedup(texts, min_run)


def test_removes_repeated_runs_of_any_length_by_default(spark):
    rng = random.Random(0)
    lines = [*map(str, range(60)), *["a", " a\r", "é", "", " \t"] * 12]
    texts = {
        i: "\n".join(rng.choices(lines, k=rng.randrange(12))) for i in range(-3, 80)
    }
    texts[99] = None
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            remove_repeated_lines(with_duplicate_and_null_ids(spark, texts))
        )
    assert actual == brute_force_line_dedup(texts, *range(1, 12))


def test_extends_match_to_full_run_in_very_long_text(spark):
    lines = [f"line {number}" for number in range(40_000)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(["new", *lines[100:30_100], "newer", *lines[:2]]),
    }
    assert collect_sorted_rows(repeated_runs(documents(spark, texts))) == [
        (2, 1, 30_001)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, {})).count() == 0


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_line_dedup(sample_texts, 1, 2, 3)
    assert (
        collect_sorted_rows(queries.deduplicated_lines(spark, sample_dir)) == expected
    )


def test_report_removes_one_and_two_line_duplicates(spark, tmp_path):
    # These texts are synthetic test data.
    long_line = " ".join(f"word{number}" for number in range(60))
    cases = [
        ("one line", 0, "one line"),
        ("one line", 1, ""),
        (f"a\n{long_line}\nb", 0, f"a\n{long_line}\nb"),
        (f"c\n{long_line}\nd", 1, "c\nd"),
        ("e\nboilerplate\nf", 0, "e\nboilerplate\nf"),
        ("g\nboilerplate\nh", 1, "g\nh"),
        ("i\n\n\nj", 0, "i\n\n\nj"),
        ("i\n\n\nj", 4, ""),
    ]
    texts = {doc_id: text for doc_id, (text, _, _) in enumerate(cases)}
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.deduplicated_lines(spark, str(tmp_path))
    expected = [
        (doc_id, n_removed, cleaned_text)
        for doc_id, (_, n_removed, cleaned_text) in enumerate(cases)
    ]
    assert collect_sorted_rows(report_df, "doc_id", "n_removed", "text") == expected
