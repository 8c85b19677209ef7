"""Mix data sources using weights that vary over the course of training.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the
end, linearly interpolated. The schedule's integral determines the source's share of the budget, and
the integral up to any point is its cumulative demand for words. A source's documents follow the
same pseudo-random order in every epoch, and each copy is positioned where the cumulative demand
reaches its midpoint. Sorting all copies by that position interleaves the sources as scheduled.
Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import WORD_PATTERN, materialize_lookup, deduplicate_by_id
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.sources.lookups import as_lookup
from tallyhouse.sources.scratch import materialize

MAX_EPOCHS = 3

# Schedules with mean weights 1, 2 and 3: ramping down, peaking halfway, and ramping up.
DEFAULT_SCHEDULES = ((1.5, 0.5), (1.5, 2.5, 1.5), (2.0, 4.0))

# Each source is split into buckets of about this many documents, each summed by one task.
_DOCUMENTS_PER_BUCKET = 100
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Curriculum:
    """A data mixture, represented by three materialized tables.

    documents: doc_id, source, size (in words).
    sources: source, source_size, target (in words).
    placements: one row per sampled copy: doc_id, epoch (from 0), size, position (0 to 1), and step,
        the copy's 1-based index in training order.
    """

    documents: DataFrame
    sources: DataFrame
    placements: DataFrame

    def per_document(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words sampled) and first_step."""
        usage = self.placements.groupBy("doc_id").agg(
            F.sum("size").alias("taken"), F.min("step").alias("first_step")
        )
        joined = _join_on_source(self.documents, self.sources).join(
            usage, "doc_id", "left"
        )
        columns = "doc_id", "size", "source_size", "target", "taken", "first_step"
        return joined.fillna({"taken": 0}).select(*columns)

    def in_training_order(self, docs: DataFrame) -> DataFrame:
        """Return one full document row per sampled copy, globally sorted by position."""
        packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
        steps = materialize_lookup(self.placements.select("doc_id", "step"), "steps")
        return packed.join(steps, "doc_id").orderBy("step").select("row.*")


def with_steps(sorted_df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from rows written in training order and add a 1-based `step`.

    Spark reads a table's files by size rather than in write order, so the order is recovered from
    part numbers and row counts. Input that is not read directly from files is materialized first.
    """
    try:
        metadata = sorted_df.metadataColumn("_metadata")
    except AnalysisException:
        return with_steps(materialize(sorted_df.select(*columns), "ordered"), *columns)
    df = sorted_df.select(
        struct(*columns).alias("row"), metadata.file_path, metadata.row_index
    )
    df = df.toDF("row", "path", "index").withColumn("file", xxhash64("path"))
    part_id = regexp_extract("path", r"part-(\d+)[^/]*$", 1).try_cast("long")
    # This unpartitioned window has only one row per file.
    start = F.sum("count").over(Window.orderBy(part_id, length("path"), "path")) - col(
        "count"
    )
    file_offsets = (
        df.groupBy("path", "file").count().select("file", start.alias("start"))
    )
    joined = df.join(as_lookup(file_offsets, "file_starts"), "file")
    return joined.select("row.*", (col("start") + col("index") + 1).alias("step"))


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, ordered by code point with nulls last."""
    sort_key = struct(col("source").isNull().alias("unnamed"), "source")
    sources = docs.select("source").distinct().withColumn("order", sort_key)
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = ((col("rank") - 1) % len(schedules)).cast("int")
    ranked = with_global_row_number(sources, "order", "rank")
    return ranked.select("source", choices[schedule_index].alias("weights"))


def mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> Curriculum:
    """Mix (doc_id, text, source) documents by `schedules`, which has (source, weights) rows.

    The sources share `budget` times the corpus word count. Each is capped at `max_epochs` times its
    own size, and the excess is redistributed by weight. Documents are never split, so a source
    misses its target by at most half a document. Position ties are broken by id and epoch.

    Null is treated as a regular source. Missing schedules and null or negative weights count as
    zero weight. Documents with null text or no words have size 0 and are never sampled.

    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input produces empty output.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    documents = deduplicate_by_id(docs).select(
        "doc_id", "source", word_count.alias("size")
    )
    documents = materialize(documents, "sizes")
    sources = _compute_source_targets(documents, schedules, budget, max_epochs)

    copies = _join_on_source(
        _with_shuffled_offsets(documents.filter("size > 0"), sources, seed), sources
    )
    copies = copies.withColumn("epoch", explode(lit(list(range(max_epochs)))))
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    position = _invert_cumulative_demand(midpoint / col("target") * col("weight"))
    copies = copies.filter(midpoint < col("target")).withColumn("position", position)
    copies = copies.select(struct("position", "doc_id", "epoch").alias("order"), "size")
    placements = with_global_row_number(materialize(copies, "copies"), "order", "step")
    placements = placements.select(
        "order.doc_id", "order.epoch", "size", "order.position", "step"
    )
    targets = sources.select("source", "source_size", "target")
    return Curriculum(documents, targets, materialize(placements, "placements"))


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    other = sources.withColumnRenamed("source", "same_source")
    join_condition = col("source").eqNullSafe(col("same_source"))
    return df.join(other, join_condition, how).drop("same_source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return sanitized `weights` (at least two) and the cumulative `demand` at each, per source."""
    max_weights = F.max(col("weights").cast("array<double>")).alias("weights")
    schedules = schedules.filter(size("weights") > 0).groupBy("source").agg(max_weights)
    clean = transform("weights", lambda weight: greatest(nanvl(weight, lit(0)), lit(0)))
    weights = when(size("weights") > 1, clean).otherwise(concat(clean, clean))
    num_segments = size("weights") - 1

    def add_trapezoid(demand: Column, segment: Column) -> Column:
        area = (
            (col("weights")[segment] + col("weights")[segment + 1]) / 2 / num_segments
        )
        return array_append(demand, demand[segment] + area)

    demand = aggregate(sequence(lit(0), num_segments - 1), lit([0.0]), add_trapezoid)
    return schedules.select("source", weights.alias("weights")).withColumn(
        "demand", demand
    )


def _invert_cumulative_demand(target_demand: Column) -> Column:
    """Find the position where demand reaches `target_demand` by solving its segment's quadratic."""
    num_segments = size("weights") - 1
    num_below_target = size(F.filter("demand", lambda demand: demand < target_demand))
    segment = least(num_below_target, num_segments) - 1
    start_weight = col("weights")[segment]
    slope = (col("weights")[segment + 1] - start_weight) * num_segments
    remaining = target_demand - col("demand")[segment]
    final_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining, lit(0))
    )
    return segment / num_segments + 2 * remaining / (start_weight + final_weight)


def _compute_source_targets(
    documents: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's schedule, `documents`, `source_size`, mean `weight` and `target`."""
    sizes = documents.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = _join_on_source(sizes, _integrate_schedules(schedules), "left")
    weight = coalesce(element_at("demand", -1), lit(0.0))
    sources = materialize(sources.withColumn("weight", weight), "sources")

    # `rate` is the number of words allocated per unit of weight. It rises as sources hit their cap.
    rate = 0.0
    prev_num_capped = -1
    cap = (max_epochs * col("source_size")).cast("double")
    while True:
        is_capped = rate * col("weight") >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_rate = try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        new_rate, num_capped = sources.agg(new_rate, count_if(is_capped)).first()
        if new_rate is None or num_capped <= prev_num_capped:
            break
        rate, prev_num_capped = new_rate, num_capped
    return materialize_lookup(
        sources.withColumn("target", least(rate * col("weight"), cap)), "targets"
    )


def _with_shuffled_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add `offset`: the number of words before each document in its source's shuffled order.

    The prefix sum runs within buckets and then over bucket totals, so no task holds a whole source.
    """
    num_buckets = least(
        ceil(col("documents") / _DOCUMENTS_PER_BUCKET), lit(_MAX_BUCKETS)
    )
    doc_hash = xxhash64("doc_id", lit(seed))
    bucket = struct("source", pmod(doc_hash, num_buckets).alias("number")).alias(
        "stretch"
    )
    bucketed = _join_on_source(documents, sources).select(
        "doc_id", "source", "size", bucket
    )

    totals = bucketed.groupBy("stretch").agg(F.sum("size").alias("size"))
    source_window = Window.partitionBy("stretch.source").orderBy("stretch.number")
    bucket_window = Window.partitionBy("stretch").orderBy(doc_hash, "doc_id")
    starts = totals.select(
        "stretch", (F.sum("size").over(source_window) - col("size")).alias("start")
    )
    offset = col("start") + F.sum("size").over(bucket_window) - col("size")
    return bucketed.join(starts, "stretch").select(
        "doc_id", "source", "size", offset.alias("offset")
    )
