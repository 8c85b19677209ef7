"""Tests for source mixing: targets against reference water-filling, positions against schedules."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.curriculum import assign_schedules_round_robin, mix, with_steps
from tests.llm.corpora import table, split_on_whitespace
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_water_filling_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    remaining_budget = sum(source_sizes.values())
    while uncapped_weights:
        rate = remaining_budget / sum(uncapped_weights.values())
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if rate * weight > 3 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]
    return targets


def assert_mix_meets_targets(report: list[tuple], rows: list[tuple]) -> None:
    doc_sources = {doc_id: source for doc_id, _, source in rows}
    doc_sizes = {doc_id: len(split_on_whitespace(text)) for doc_id, text, _ in rows}
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source in doc_sources.items():
        source_sizes[source] += doc_sizes[doc_id]
        max_doc_sizes[source] = max(max_doc_sizes[source], doc_sizes[doc_id])
    targets = compute_water_filling_targets(source_sizes)
    assert [row[0] for row in report] == sorted(doc_sources)
    for doc_id, word_count, source_size, target, sampled_words, _ in report:
        source = doc_sources[doc_id]
        assert (word_count, source_size) == (doc_sizes[doc_id], source_sizes[source])
        assert target == pytest.approx(targets[source])
        assert sampled_words in (0, word_count, 2 * word_count, 3 * word_count)
        sampled_sizes[source] += sampled_words
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )


def test_mix_handles_edge_case_sources_and_cascading_epoch_caps(spark):
    rng = random.Random(6)
    doc_counts = {"hot": 900, "B": 2, "a": 25, "～": 40, "😀": 50, "": 1, None: 60}
    sources = Counter(doc_counts).elements()
    rows = [
        (i, "w " * rng.randrange(1, 30), source) for i, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "hot"),
        (-2, " \n", "wordless"),
        (-3, "", None),
        (-4, "w\t" * 2000, "hot"),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, "w", "hot")])
    report = collect_sorted_rows(
        mix(docs, assign_schedules_round_robin(docs)).per_document()
    )
    assert_mix_meets_targets(report, rows)
    with settings(spark, NO_BROADCAST_CONF):
        repartitioned_df = docs.repartition(5)
        assert (
            collect_sorted_rows(
                mix(
                    repartitioned_df, assign_schedules_round_robin(repartitioned_df)
                ).per_document()
            )
            == report
        )


def test_training_order_follows_schedules(spark):
    sources = ["fading", "rising", "late", "unscheduled"]
    docs = table(
        spark, DOCUMENT_SCHEMA, [(i, "one two", sources[i % 4]) for i in range(1200)]
    )
    schedules = [
        ("fading", [2.0, 0.0]),
        ("rising", [None, 2.0]),
        ("late", [-1.0, 0.0, 4.0]),
    ]
    curriculum = mix(docs, table(spark, SCHEDULE_SCHEMA, schedules))
    ordered_df = curriculum.in_training_order(docs)
    assert ordered_df.columns == docs.columns
    doc_ids = [row.doc_id for row in ordered_df.collect()]
    placements = collect_sorted_rows(
        curriculum.placements, "step", "doc_id", "position"
    )
    assert [row[:2] for row in placements] == list(enumerate(doc_ids, start=1))
    assert [row[2] for row in placements] == sorted(row[2] for row in placements)
    for progress in (0.1, 0.25, 0.5, 0.8, 1):
        doc_counts = Counter(
            sources[doc_id % 4]
            for _, doc_id, position in placements
            if position <= progress
        )
        cumulative_weights = (
            2 * progress - progress**2,
            progress**2,
            max(2 * progress - 1, 0) ** 2,
            0,
        )
        assert [doc_counts[source] for source in sources] == pytest.approx(
            [400 * w for w in cumulative_weights], abs=1
        )


def test_recovers_steps_from_files_read_out_of_order(spark, tmp_path):
    # Later files are larger, and Spark reads the largest first.
    text_expr = (
        "array_join(transform(sequence(0, id), n -> hex(xxhash64(id, n))), '') AS text"
    )
    ordered_df = spark.range(1, 121, numPartitions=12).selectExpr(
        "id AS doc_id", text_expr, "0 AS step"
    )
    ordered_df.write.option("maxRecordsPerFile", 4).parquet(str(tmp_path / "mix"))
    reloaded_df = spark.read.parquet(str(tmp_path / "mix"))
    assert [row.doc_id for row in reloaded_df.collect()] != list(range(1, 121))
    for df in (reloaded_df, ordered_df):
        assert collect_sorted_rows(with_steps(df, "doc_id")) == [
            (step, step) for step in range(1, 121)
        ]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "a b", "x"), (2, "c", "y")])
    curriculum = mix(
        docs, assign_schedules_round_robin(docs, [[1], [5]]), budget=10, max_epochs=2
    )
    assert collect_sorted_rows(
        curriculum.per_document(), "doc_id", "target", "taken"
    ) == [(1, 4, 4), (2, 2, 2)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "x")]], ids=["empty", "wordless"]
)
def test_input_without_words_yields_no_samples(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    report_df = mix(docs, assign_schedules_round_robin(docs)).per_document()
    assert collect_sorted_rows(report_df) == [
        (row[0], 0, 0, 0, 0, None) for row in rows
    ]


def test_report_meets_source_targets(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample_documents]
    assert_mix_meets_targets(
        collect_sorted_rows(queries.source_mix(spark, sample_dir)), rows
    )
