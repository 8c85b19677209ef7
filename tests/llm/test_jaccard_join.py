"""Tests for the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.llm import queries, tile_product
from tallyhouse.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    with_duplicate_and_null_ids,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)


def get_shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + n]) for start in starts)


def find_similar_pairs(shingle_sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = []
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if overlap and overlap >= threshold * union_size:
            pairs.append((left, right, overlap, overlap / union_size))
    return pairs


def brute_force_jaccard_clusters(
    texts: dict, n: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, n) for doc_id, text in sorted(texts.items())
    }
    component_ids, link_counts, representatives = (
        {i: i for i in shingle_sets},
        dict.fromkeys(shingle_sets, 0),
        {},
    )
    for left, right, *_ in find_similar_pairs(shingle_sets, threshold):
        link_counts[left], link_counts[right] = (
            link_counts[left] + 1,
            link_counts[right] + 1,
        )
        low, high = sorted((component_ids[left], component_ids[right]))
        if low < high:
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return [
        (
            i,
            len(shingles),
            component_ids[i],
            representatives.setdefault(shingles, i) if shingles else i,
            link_counts[i],
        )
        for i, shingles in shingle_sets.items()
    ]


def make_mixed_corpus() -> dict:
    """Build a corpus of many near-duplicates, chained overlaps, boilerplate, short and empty texts."""
    rng = random.Random(3)
    base = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    chain_words = generate_words(rng, 200)
    word_lists = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(90)]
    word_lists += [chain_words[start : start + 80] for start in range(0, 120, 8)]
    word_lists += [
        boilerplate + generate_words(rng, rng.randrange(25)) for _ in range(40)
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, "", " \n", "a", "A\t", "a b", "a b c d", "a b c d e", "É", "é"]
    texts += ["a " * 9, "a " * 5]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-10))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(tile_rows=8)], ids=["whole", "tiled"]
)
def test_components_and_link_counts_match_brute_force(spark, join):
    texts = make_mixed_corpus()
    with settings(spark, NO_BROADCAST_CONF if join.tile_rows == 8 else {}):
        assert collect_sorted_rows(
            join.components(with_duplicate_and_null_ids(spark, texts))
        ) == brute_force_jaccard_clusters(texts)


def test_templated_documents_link_directly_transitively_or_not_at_all(spark):
    rng = random.Random(4)
    standalone_template = generate_words(rng, 64)
    prefix_only_template = generate_words(rng, 64)
    word_lists = [standalone_template] * 2
    for template in (standalone_template, prefix_only_template):
        # Exactly at the threshold: two 10-word suffixes, or a 20-word suffix vs. the template alone.
        word_lists += [
            template + generate_words(rng, suffix_len)
            for suffix_len in (9, 10, 11, 20, 21)
            for _ in range(3)
        ]
    word_lists += word_lists[::4]
    rng.shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists)))
    components_df = JaccardJoin(tile_rows=2).components(documents(spark, texts))
    assert collect_sorted_rows(components_df) == brute_force_jaccard_clusters(texts)


def test_large_template_group_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(8)
    template = generate_words(rng, 104)
    sidebars = [generate_words(rng, 5, 10**12) for _ in range(500)]
    similar = [
        template + generate_words(rng, rng.randrange(1, 9), 10**12) for _ in range(2000)
    ]
    other_template = generate_words(rng, 104)
    dissimilar = [
        other_template + sidebars[i % 500] + generate_words(rng, 20 + i % 7, 10**12)
        for i in range(2000)
    ]
    texts = dict(enumerate(map(" ".join, similar + dissimilar)))
    compared_row_count = spark.sparkContext.accumulator(0)
    original_link_summary = tile_product.link_summary

    def spy_link_summary(rows, threshold):
        compared_row_count.add(len(rows))
        return original_link_summary(rows, threshold)

    monkeypatch.setattr(tile_product, "link_summary", spy_link_summary)
    actual = collect_sorted_rows(
        JaccardJoin().components(documents(spark, texts)), "component_id", "n_links"
    )
    assert actual == [(0, 1999)] * 2000 + [(i, 0) for i in range(2000, 4000)]
    assert 0 < compared_row_count.value <= 8


def test_pairs_link_representatives_of_distinct_shingle_sets(spark):
    rng = random.Random(5)
    texts = {
        i: " ".join(generate_words(rng, rng.randrange(1, 14), vocabulary=4))
        for i in range(150)
    }
    join = JaccardJoin(words=2, threshold=0.6, tile_rows=16)
    pairs_df, members_df = join.pairs(documents(spark, texts))
    expected_members = [
        (row[0], row[3])
        for row in brute_force_jaccard_clusters(texts, 2, Fraction(3, 5))
    ]
    assert collect_sorted_rows(members_df) == expected_members
    shingle_sets = {
        class_id: get_shingles(texts[class_id], 2) for _, class_id in expected_members
    }
    assert_same_rows(pairs_df, find_similar_pairs(shingle_sets, Fraction(3, 5)))


def test_pair_at_threshold_matches_regardless_of_length(spark):
    rng = random.Random(9)
    at_threshold = generate_words(rng, 40_004, 10**12)
    below_threshold = generate_words(rng, 404)
    word_lists = (
        at_threshold,
        at_threshold[:30_004],
        below_threshold,
        below_threshold[:303],
    )
    docs = documents(spark, dict(enumerate(map(" ".join, word_lists))))
    deduplicated_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (2,), (3,)]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, {})).count() == 0


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_jaccard_clusters(sample_texts)
