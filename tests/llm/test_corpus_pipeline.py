"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import corpus_pipeline
from tallyhouse.llm import byte_bpe, curriculum
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import table
from tests.llm.test_language_id import generate_sentence
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, rows: list[tuple]) -> dict:
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    results = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = results[name] = materialize(stage(spark, docs, "unused"), name)
    return results


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(5)
    languages = {i: rng.choice(["aa", "bb"]) for i in range(60)}
    texts = {
        i: generate_sentence(rng, language, 60) for i, language in languages.items()
    }
    texts[9] = generate_sentence(rng, languages[9], 20_000)
    texts |= {
        100: None,
        101: "",
        102: "123 456",
        103: texts[1].upper(),
        104: f"{texts[2]} more",
    }
    rows = [
        (i, text, languages.get(i), ["x", "y", None][i % 3], None)
        for i, text in texts.items()
    ]
    results = run_stages(spark, [*rows, rows[3], (None, texts[4], None, None, None)])
    id_counts = {
        name: Counter(i for (i,) in collect_sorted_rows(docs, "doc_id"))
        for name, docs in results.items()
    }

    assert id_counts["language_id"] == Counter([*range(60), 103, 104, 3, None])
    assert id_counts["exact_dedup"] == Counter({*range(60), 103, 104} - {1})
    assert id_counts["jaccard_join"] == Counter({*range(60), 103} - {1})
    assert set(id_counts["source_mix"]) < set(id_counts["jaccard_join"])
    assert max(id_counts["source_mix"].values()) == 3
    assert id_counts["byte_bpe"] == id_counts["source_mix"]
    decoded = collect_sorted_rows(
        byte_bpe.decode(results["byte_bpe"]), "doc_id", "text"
    )
    assert all(text == texts[doc_id] for doc_id, text in decoded)
    deduplicated_df = results["jaccard_join"]
    placements_df = curriculum.mix(
        deduplicated_df, curriculum.assign_schedules_round_robin(deduplicated_df)
    ).placements
    assert collect_sorted_rows(
        results["byte_bpe"], "step", "doc_id"
    ) == collect_sorted_rows(placements_df, "step", "doc_id")
    assert set(collect_sorted_rows(results["byte_bpe"], "lossless")) == {(True,)}


def test_all_stages_handle_empty_input(spark):
    assert [docs.count() for docs in run_stages(spark, []).values()] == [0] * 5


def test_end_to_end_run_tokenizes_deduplicated_texts(spark, sample_dir, sample_texts):
    token_counts = collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "n_tokens"
    )
    doc_ids = {doc_id for doc_id, _ in token_counts}
    assert (
        len({sample_texts[doc_id] for doc_id in doc_ids})
        == len(doc_ids)
        > len(sample_texts) / 2
    )
    assert all(count > 0 for _, count in token_counts)
