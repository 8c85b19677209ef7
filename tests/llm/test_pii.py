"""Tests for PII detection: built-in rules against reference regexes, and learned patterns.

All addresses, phone numbers, card numbers and staff codes here are synthetic test data.
"""

import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.pii import PiiFinder
from tests.llm.corpora import documents, sha256, with_duplicate_and_null_ids
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_learned_values(spans_df, texts: dict) -> set[tuple]:
    learned_spans = collect_sorted_rows(spans_df.filter("learned"))
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, kind, start, end, *_ in learned_spans
    }


def test_builtin_rules_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "x.y_z@m-1.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0143"]
    fragments += ["+4", "9" * 25, *"@.._-+ ( 07é😀\n"]
    rng = random.Random(1)
    texts = {
        i: "".join(rng.choices(fragments, k=rng.randrange(14))) for i in range(1500)
    }
    texts |= {-1: None, -2: "a@b.c_d@e.f", -3: "١٢٣.٤.٥.٦"}
    spans_df = (
        PiiFinder()
        .spans(with_duplicate_and_null_ids(spark, texts))
        .filter("NOT learned")
    )
    expected = sorted(
        (i, *span) for i, text in texts.items() for span in find_reference_spans(text)
    )
    assert collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end") == expected


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    size = 200_000
    texts = {1: "a" * size, 2: "1" * size, 3: "1 " * size, 4: "x@" + "b." * size}
    texts[5] = "a@b.c " * 20_000
    counts_df = (
        PiiFinder().spans(documents(spark, texts)).groupBy("doc_id", "kind").count()
    )
    assert collect_sorted_rows(counts_df) == [(4, "email", 1), (5, "email", 20_000)]


def test_bootstrapping_learns_patterns_and_identifiers_iteratively(spark):
    lines = [f"Please ring: +1 202 555 01{n:02} today" for n in range(20)]
    lines += [
        f"Please ring: 555-02{n:02}. Or the hotline 555-02{n:02}" for n in range(6)
    ]
    lines += ["My hotline 555/0999", "and 555/0999 again", "order number 555-0777"]
    # "the" precedes phone numbers more often than other codes, but mostly precedes neither.
    lines += [f"the +1 202 555 03{n:02} and {'the cat, ' * 9}" for n in range(9)] + [
        "the 1234567"
    ]
    texts = dict(enumerate(lines))
    first_iteration_values = {("phone", f"555-02{n:02}") for n in range(6)}
    docs = documents(spark, texts)
    assert (
        extract_learned_values(PiiFinder(max_iterations=1).spans(docs), texts)
        == first_iteration_values
    )
    with settings(spark, NO_BROADCAST_CONF):
        learned_values = extract_learned_values(PiiFinder().spans(docs), texts)
    assert learned_values == first_iteration_values | {("phone", "555/0999")}


def test_learns_new_pii_kind_from_custom_seeds(spark):
    texts = {n: f"staff code EMP-100{n} signed" for n in range(5)}
    seeds_df = spark.createDataFrame(
        [("staff", f"EMP-100{n}") for n in range(4)], ["kind", "value"]
    )
    spans_df = PiiFinder().spans(documents(spark, texts), seeds_df)
    assert extract_learned_values(spans_df, texts) == {
        ("staff", f"EMP-100{n}") for n in range(5)
    }


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = {1: "😀 me@10.0.0.1, 10.0.0.2", 2: "clean", 3: None, 4: ""}
    redacted_df = PiiFinder().redact(documents(spark, texts), "#")
    assert collect_sorted_rows(redacted_df) == [
        (1, "😀 #, #"),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_spans(spark):
    assert PiiFinder().spans(documents(spark, {})).count() == 0


def test_report_matches_reference_rules(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans), serialized_spans, 0)
        )
    assert collect_sorted_rows(queries.personal_data(spark, sample_dir)) == expected
