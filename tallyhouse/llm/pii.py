"""Detect PII by bootstrapping context patterns from fixed rules.

Each identifier-like token is a *mention* of an *instance*, its value. The unigram and bigram
preceding a mention are its *patterns*. Instances that match a fixed rule are the seeds. Scores are
then propagated iteratively over the bipartite pattern-instance graph: a pattern's reliability for
a PII kind is the mean confidence of its instances, and an instance's confidence is that of its best
trusted pattern. For example, "call me on +44 ..." is evidence that "call me on 020 ..." is also a
phone number, which may in turn reveal another pattern. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import (
    materialize_lookup,
    materialize_lookup_or_none,
    merge_spans,
    deduplicate_by_id,
    prefilter_by_keys,
    with_spans,
)
from tallyhouse.llm.pii_rules import RULES, Rule, find_matches
from tallyhouse.sources.scratch import keeps_only_its_result, materialize

# Candidate identifiers: email addresses, including "[at]" and "[dot]" obfuscation; codes made of
# letters, digits and colons; and groups of digits.
_ADDRESS_PATTERN = r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
_CODE_PATTERN = r"(?=[0-9]*+[A-Za-z:])(?:[A-Za-z]++-?)?+[0-9][A-Za-z0-9]*+(?:[:_-]{1,2}[A-Za-z0-9]++)*+"
_NUMBER_PATTERN = r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++(?!\p{L}))*+"
_IDENTIFIER_RULE = Rule(
    "identifier",
    rf"{_ADDRESS_PATTERN}|(?<![\p{{L}}\p{{N}}])(?:{_CODE_PATTERN}|{_NUMBER_PATTERN})",
    r"[0-9@\])]",
    lambda value: length(value) >= 6,
)

_CONTEXT_WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class PiiFinder:
    """Detects PII in (doc_id, text) documents.

    A pattern is trusted for a kind once it precedes `min_support` known instances and its
    reliability reaches `min_confidence`. `doubt` is a smoothing pseudocount of unknown instances
    that lowers reliability when evidence is sparse. A pattern must also precede an identifier in at
    least `min_density` of its occurrences in the corpus, which excludes common words such as "the".

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored,
    and empty input produces empty output.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_density: float = 0.2
    doubt: float = 1.0
    max_iterations: int = 5

    @keeps_only_its_result
    def spans(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return PII spans: doc_id, kind, start, end (in code points), `learned` and `confidence`.

        All fixed-rule matches are returned with confidence 1, along with learned spans that do not
        overlap them. If two kinds tie for an instance, the one whose name sorts last is used.
        `seeds` can supply additional known (kind, value) rows, including new kinds. Null and empty
        texts have no spans, and long texts are not truncated.
        """
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        matches = materialize(
            find_matches(texts, (*RULES, _IDENTIFIER_RULE)), "matches"
        )
        is_mention = col("kind") == _IDENTIFIER_RULE.kind
        mentions = (
            matches.filter(is_mention)
            .withColumn("instance", lower("value"))
            .drop("kind")
        )
        instances = self._bootstrap(
            self._graph(texts, mentions), _seed_instances(mentions, seeds)
        )
        best_kind = F.max(struct("confidence", "kind")).alias("best")
        instances = materialize_lookup(
            instances.groupBy("instance").agg(best_kind).select("instance", "best.*"),
            "known",
        )

        columns = "doc_id", "kind", "start", "end", "learned", "confidence"
        rule_spans = matches.filter(~is_mention)
        rule_spans = rule_spans.withColumns(
            {"learned": lit(False), "confidence": lit(1.0)}
        )
        learned_spans = mentions.join(instances, "instance").withColumn(
            "learned", lit(True)
        )
        return _drop_overlapping_learned_spans(
            rule_spans.select(*columns).union(learned_spans.select(*columns))
        )

    def redact(self, docs: DataFrame, placeholder: str = "<PII>") -> DataFrame:
        """Return doc_id and `text`, with each merged PII span replaced by `placeholder`."""
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        annotated = with_spans(
            texts, merge_spans(self.spans(texts).select("doc_id", "start", "end"))
        )
        retained_segments = zip_with(
            array_prepend("spans.end", lit(0).cast("long")),
            array_append("spans.start", length("text").cast("long")),
            lambda start, end: substring("text", start + 1, end - start),
        )
        redacted = coalesce(array_join(retained_segments, placeholder), "text")
        return annotated.select("doc_id", redacted.alias("text"))

    def _graph(self, texts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Build (pattern, instance) edges for candidate patterns, with each pattern's `degree`."""
        words = col("words")
        last_word, prev_word = (try_element_at(words, lit(index)) for index in (-1, -2))
        pairs = mentions.withColumn("words", _extract_context_words("context")).filter(
            last_word.isNotNull()
        )
        pairs = pairs.select("instance", _explode_patterns(prev_word, last_word))
        edges = pairs.groupBy("pattern", "instance").agg(count("*").alias("mentions"))
        edges = materialize(edges, "pattern_instances")
        patterns = edges.groupBy("pattern").agg(
            count("*").alias("degree"), F.sum("mentions").alias("mentions")
        )
        patterns = patterns.filter(col("degree") >= self.min_support)
        patterns = patterns.join(
            _count_pattern_occurrences(texts, patterns), "pattern", "left"
        )
        occurrence_count = coalesce("uses", lit(0))
        candidates = patterns.filter(
            col("mentions") >= self.min_density * occurrence_count
        )
        candidates = materialize_lookup(
            candidates.select("pattern", "degree"), "patterns"
        )
        return materialize(edges.drop("mentions").join(candidates, "pattern"), "graph")

    def _bootstrap(self, graph: DataFrame, seeds: DataFrame) -> DataFrame:
        """Propagate scores; return (instance, kind, confidence) for seed and inferred instances."""
        instances = seeds = materialize(seeds, "seeds")
        for _ in range(self.max_iterations):
            votes = graph.join(instances, "instance").groupBy(
                "pattern", "degree", "kind"
            )
            # Sum as decimals so the result does not depend on aggregation order.
            confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)")).cast(
                "double"
            )
            reliability = (confidence_sum / (col("degree") + self.doubt)).alias(
                "confidence"
            )
            scored = votes.agg(
                reliability, (count("*") >= self.min_support).alias("supported")
            )
            trusted = scored.filter("supported").filter(
                col("confidence") >= self.min_confidence
            )
            trusted = materialize_lookup_or_none(
                trusted.select("pattern", "kind", "confidence"), "trusted"
            )
            if trusted is None:
                break
            updated = graph.join(trusted, "pattern").select(*seeds.columns).union(seeds)
            updated = updated.groupBy("instance", "kind").agg(
                F.max("confidence").alias("confidence")
            )
            previous = instances
            instances = materialize(updated, "instances")
            if instances.exceptAll(previous).isEmpty():
                break
        return instances


def _extract_context_words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_CONTEXT_WORD_PATTERN), 0)


def _explode_patterns(prev_word: Column, last_word: Column) -> Column:
    """Emit one row for the unigram, and one for the bigram if both words are present."""
    bigram = concat(prev_word, lit(" "), last_word)
    return explode(array_compact(array(last_word, bigram))).alias("pattern")


def _count_pattern_occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's occurrences in `texts`, shuffling only the counts.

    The result may also include n-grams that are not in `patterns`.
    """
    last_words = patterns.select(
        substring_index("pattern", " ", -1).alias("last")
    ).distinct()
    tokenized = texts.select(_extract_context_words("text").alias("last"))
    prev_words = array_prepend("last", lit(None).cast("string")).alias("before")
    bigrams = tokenized.select(inline_outer(arrays_zip(prev_words, "last")))
    bigrams = prefilter_by_keys(bigrams, last_words, "last", "pattern_endings")
    occurrences = bigrams.select(_explode_patterns(col("before"), col("last")))
    occurrences = prefilter_by_keys(occurrences, patterns, "pattern", "candidates")
    return occurrences.groupBy("pattern").agg(count("*").alias("uses"))


def _seed_instances(mentions: DataFrame, extra_seeds: DataFrame | None) -> DataFrame:
    kinds = (when(rule.describes(col("instance")), lit(rule.kind)) for rule in RULES)
    seeds = mentions.select("instance", coalesce(*kinds).alias("kind"))
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select(lower("value"), "kind"))
    return seeds.dropna().distinct().withColumn("confidence", lit(1.0))


def _drop_overlapping_learned_spans(spans: DataFrame) -> DataFrame:
    """Drop learned spans that overlap a preceding or following rule-based span."""
    is_rule_span = ~col("learned")
    asc_window = Window.partitionBy("doc_id").orderBy("start")
    desc_window = Window.partitionBy("doc_id").orderBy(desc("start"))
    max_rule_end = F.max(when(is_rule_span, col("end"))).over(asc_window)
    next_rule_start = F.min(when(is_rule_span, col("start"))).over(desc_window)
    overlaps = (max_rule_end > col("start")) | (next_rule_start < col("end"))
    should_keep = is_rule_span | ~coalesce(overlaps, lit(False))
    return spans.withColumn("kept", should_keep).filter("kept").drop("kept")
