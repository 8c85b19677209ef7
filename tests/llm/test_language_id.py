"""Tests for language identification: features, optimizer and held-out accuracy."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.char_ngrams import NUM_FEATURES, count_ngrams, tf_idf
from tallyhouse.llm.softmax import Ftrl, fit_temperature, softmax
from tests.llm.corpora import documents, table
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {"aa": "ka lo mi tu", "bb": "sch ei un ter", "cc": "да ни ко ре"}


def generate_sentence(rng: random.Random, language: str, num_words: int = 20) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


def make_labelled_rows(counts_by_language: dict[str, int]) -> list[tuple]:
    rng = random.Random(4)
    languages = Counter(counts_by_language).elements()
    return [
        (i, generate_sentence(rng, language), language)
        for i, language in enumerate(languages)
    ]


def test_features_count_ngrams_over_full_text():
    features = count_ngrams(pa.array(["Abab, 12  ÉA", None, "b"]))
    for row, normalized in enumerate([" abab éa ", " ", " b "]):
        ngram_counts = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(
            features.values[slice(*features.bounds[row : row + 2])]
        ) == sorted(ngram_counts.values())
    tfidf_features = tf_idf(pa.array(["some words", ""]), np.ones(NUM_FEATURES))
    assert tfidf_features.row_sums(tfidf_features.values**2) == pytest.approx([1, 1])


def test_l1_penalty_produces_sparse_weights():
    _, texts, languages = zip(*make_labelled_rows({"aa": 20, "bb": 20}), strict=True)
    features = tf_idf(pa.array(texts), np.ones(NUM_FEATURES))
    labels = np.equal(languages, "bb") * 1

    def count_nonzero_weights(optimizer: Ftrl) -> int:
        z, n = np.zeros((2, NUM_FEATURES, 2))
        optimizer.learn(z, n, features, labels)
        return np.count_nonzero(optimizer.weights(z, n))

    assert (
        0 < count_nonzero_weights(Ftrl(l1=0.3)) < count_nonzero_weights(Ftrl(l1=0)) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_learns_rare_languages_and_handles_edge_case_rows(spark):
    rows = [
        *make_labelled_rows({"aa": 400, "bb": 30, "cc": 3}),
        (-1, None, "xx"),
        (-2, "ka", None),
    ]
    model = language_id.train(table(spark, LABELLED_SCHEMA, rows * 2), max_rows=90)
    assert model.languages == ("aa", "bb", "cc")
    retrained_model = language_id.train(
        table(spark, LABELLED_SCHEMA, rows[::-1] * 2).repartition(5), max_rows=90
    )
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-4)

    rng = random.Random(8)
    mixed_language_text = (
        f"{generate_sentence(rng, 'aa', 2000)} {generate_sentence(rng, 'bb', 200_000)}"
    )
    texts = [
        (1, generate_sentence(rng, "cc")),
        (2, mixed_language_text),
        (3, None),
        (4, ""),
        (5, "12 + 3 = 15!"),
    ]
    docs = table(
        spark, "doc_id long, text string", [*texts, texts[0], (None, "kalomi tukalo")]
    )
    predictions = collect_sorted_rows(language_id.predict(docs, model))
    assert [row[1] for row in predictions] == [
        "cc",
        "cc",
        "bb",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert all(
        score == 0 if language == "und" else 0.5 < score <= 1
        for _, language, score in predictions
    )
    identified_df = language_id.filter_identified_languages(docs, model)
    assert identified_df.columns == docs.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [(1,), (1,), (2,), (None,)]


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_predicts_with_zero_or_one_trained_language(spark, rows, answer):
    model = language_id.train(table(spark, LABELLED_SCHEMA, rows))
    assert collect_sorted_rows(
        language_id.predict(documents(spark, {7: "word"}), model)
    ) == [(7, *answer)]
    assert language_id.predict(documents(spark, {}), model).count() == 0


def test_report_is_accurate_and_calibrated_on_held_out_data(
    spark, sample_dir, sample_documents
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    report = collect_sorted_rows(queries.document_languages(spark, sample_dir))
    expected_split = [(i, zlib.crc32(b"%d" % i) % 5 == 0) for i in sorted(true_labels)]
    assert [row[:2] for row in report] == expected_split
    correct, scores = zip(
        *(
            (language == true_labels[i], score)
            for i, held_out, language, score in report
            if held_out
        )
    )
    assert np.mean(correct) >= 0.98
    assert np.mean(scores) == pytest.approx(np.mean(correct), abs=0.05)
