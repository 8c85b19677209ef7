"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

The minimum hash in each sliding window of `min_run` lines is selected as a fingerprint. Every
occurrence of a repeated run of that length forms a window, so all occurrences are guaranteed to
select the same line. Only fingerprints selected more than once become candidates. Their positions
are joined and expanded in both directions, and any run identical to an earlier one is removed.
Positions are compared by aggregation rather than pairwise, so boilerplate that appears in a third
of the corpus costs no more than any other line.

An isolated duplicate line does not fill a window, so single lines are all compared directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    WHITE_SPACE,
    materialize_lookup,
    merge_spans,
    deduplicate_by_id,
    with_spans,
)
from tallyhouse.sources.scratch import keeps_only_its_result, materialize

MIN_RUN = 3


def remove_repeated_lines(docs: DataFrame, min_run: int | None = None) -> DataFrame:
    """Return doc_id, n_lines, n_removed and the deduplicated `text` per (doc_id, text) document.

    Removes the spans from `all_repeats` or, if `min_run` is set, only the `repeated_runs` of at
    least that length. A null text stays null and has zero lines; an empty text has one. A fully
    duplicated document ends up with an empty text.

    Long texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by
    id. Other columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    duplicate_spans = (
        all_repeats(texts) if min_run is None else repeated_runs(texts, min_run)
    )
    annotated = with_spans(texts, duplicate_spans).withColumn("lines", _split_lines())
    n_lines = coalesce(array_size("lines"), lit(0))
    retained_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", n_lines),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    n_removed = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return annotated.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        coalesce(n_removed, lit(0)).cast("long").alias("n_removed"),
        coalesce(array_join(flatten(retained_segments), "\n"), "text").alias("text"),
    )


@keeps_only_its_result
def repeated_runs(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Return maximal duplicate runs as (doc_id, start, end) line spans, 0-based and end-exclusive.

    A line is a duplicate if it belongs to `min_run` consecutive lines that also start earlier,
    either in a document with a smaller id or in the same document. Lines are trimmed and compared
    by 64-bit hashes. Blank lines neither count toward a run nor break it, and are included in any
    run that encloses them.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    return _find_duplicate_run_spans(
        _find_candidate_runs(_hash_lines(deduplicate_by_id(docs)), min_run)
    )


@keeps_only_its_result
def all_repeats(docs: DataFrame) -> DataFrame:
    """Return spans like `repeated_runs`, but for every non-blank line that also occurs earlier.

    Runs of two or more lines are still detected as runs, so enclosed blank lines are included.
    """
    hashes = _hash_lines(deduplicate_by_id(docs))
    single_lines = hashes.select("doc_id", inline("lines")).select(
        "doc_id",
        array("hash").alias("run"),
        col("number").alias("start"),
        (col("number") + 1).alias("end"),
    )
    return _find_duplicate_run_spans(
        _find_candidate_runs(hashes, 2).unionByName(single_lines)
    )


def _find_candidate_runs(hashes: DataFrame, min_run: int) -> DataFrame:
    """Return runs of `min_run` lines with a duplicate fingerprint, as (doc_id, run, start, end)."""
    positions = _select_fingerprints(hashes, min_run)
    counts = positions.groupBy("fingerprint").agg(count("*").alias("times"))
    duplicates = materialize_lookup(
        counts.filter("times > 1").select("fingerprint"), "fingerprints"
    )
    return _expand_to_runs(
        positions.join(duplicates, "fingerprint", "left_semi"), min_run
    )


def _find_duplicate_run_spans(runs: DataFrame) -> DataFrame:
    """Return the merged spans of duplicate runs, excluding the first occurrence of each."""
    position = struct("doc_id", "start")
    first_runs = runs.groupBy("run").agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    first_runs = materialize_lookup(
        first_runs.filter("times > 1").select("run", "first"), "first_runs"
    )
    duplicates = runs.join(first_runs, "run").filter(position > col("first"))
    return merge_spans(duplicates.select("doc_id", "start", "end"))


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Materialize each document's non-blank `lines` as an array of (number, hash) structs."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(WHITE_SPACE))
        entry = struct(line_number.alias("number"), xxhash64(trimmed).alias("hash"))
        return when(trimmed != "", entry)

    lines = array_compact(transform(_split_lines(), hash_line))
    return materialize(docs.select("doc_id", lines.alias("lines")), "line_hashes")


def _select_fingerprints(hashes: DataFrame, min_run: int) -> DataFrame:
    """Return each selected line's `fingerprint` and the lines its windows cover (`around`)."""

    def window_argmin(start: Column) -> Column:
        window = F.slice("lines", start, min_run)["hash"]
        return (start + array_position(window, array_min(window)) - 1).cast("int")

    def attach_context(position: Column) -> Column:
        context_start = greatest(position - (min_run - 1), lit(1))
        return struct(
            element_at("lines", position)["hash"].alias("fingerprint"),
            F.slice("lines", context_start, position + min_run - context_start).alias(
                "around"
            ),
        )

    starts = sequence(lit(1), size("lines") - (min_run - 1))
    positions = array_distinct(transform(starts, window_argmin))
    fingerprints = transform(positions, attach_context)
    return hashes.select("doc_id", inline(when(size("lines") >= min_run, fingerprints)))


def _expand_to_runs(positions: DataFrame, min_run: int) -> DataFrame:
    """Expand each position in both directions into every run that has it as its fingerprint."""
    starts = sequence(lit(1), size("around") - (min_run - 1))
    windows = explode(
        transform(starts, lambda start: F.slice("around", start, min_run))
    )
    runs = positions.withColumn("lines", windows)
    return runs.filter(array_min("lines.hash") == col("fingerprint")).select(
        "doc_id",
        col("lines.hash").alias("run"),
        array_min("lines.number").alias("start"),
        (array_max("lines.number") + 1).alias("end"),
    )
