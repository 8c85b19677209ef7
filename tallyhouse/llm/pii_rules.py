"""Fixed PII detection rules and regex match extraction with character offsets.

The patterns use lookbehinds and possessive quantifiers. They match the same text as the plain
forms, but run in linear time and avoid stack overflows on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

# Maximum number of characters before a match to keep as context.
_CONTEXT_CHARACTERS = 80


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.try_cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class Rule:
    """A regex detection rule for one kind of text.

    `sign` is a cheap prefilter regex that every match must contain, and `accepts` validates a match.
    """

    kind: str
    pattern: str
    sign: str
    accepts: Callable[[Column], Column] = isnotnull

    def describes(self, value: Column) -> Column:
        """Check whether `value` fully matches the pattern and passes validation."""
        return when(
            value.rlike(rf"\A(?:{self.pattern})\z"), self.accepts(value)
        ).otherwise(False)


RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Rule(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _has_valid_octets
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _passes_luhn),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


def find_matches(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Find each rule's leftmost non-overlapping matches in one pass, keeping the valid ones.

    Returns doc_id, kind, start, end (code point offsets, 0-based and end-exclusive), the matched
    `value`, and the `context` between the rule's previous match and this one.
    """

    def extract_matches_with_gaps(rule: Rule) -> Column:
        values = regexp_extract_all("text", lit(rule.pattern), 0)
        pairs = arrays_zip(
            split("text", rule.pattern).alias("gap"), values.alias("value")
        )
        rule_matches = when(col("text").rlike(rule.sign), pairs)
        return struct(lit(rule.kind).alias("kind"), rule_matches.alias("found"))

    by_kind = docs.select(
        "doc_id", inline(array(*map(extract_matches_with_gaps, rules)))
    )
    matches = by_kind.select(
        "doc_id", "kind", posexplode("found").alias("number", "match")
    )
    matches = matches.filter(col("match.value").isNotNull()).select(
        *("doc_id", "kind", "number", "match.value"),
        (length("match.gap") + length("match.value")).alias("advance"),
        right("match.gap", lit(_CONTEXT_CHARACTERS)).alias("context"),
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    validity_checks = (
        when(col("kind") == rule.kind, rule.accepts(col("value"))) for rule in rules
    )
    matches = matches.withColumn("end", end).filter(coalesce(*validity_checks))
    start = (col("end") - length("value")).alias("start")
    return matches.select("doc_id", "kind", start, "end", "value", "context")
