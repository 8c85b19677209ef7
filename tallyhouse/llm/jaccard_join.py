"""Exact Jaccard self-join on word n-gram sets, using blocked sparse matrix multiplication.

If A is the incidence matrix of documents (rows) by n-grams (columns), A times its transpose gives
all pairwise overlaps. A row of size s needs an overlap of at least `threshold * s` to match another
row, and this bound prunes most of the product before it is computed:

1. Group identical rows into an equivalence class, represented by its minimum document id.
2. Count document frequencies for one block of columns. Prune rows with too many unique n-grams in
   that block to reach the bound. This eliminates most rows.
3. Apply prefix filtering: keep only shared columns, sorted by ascending frequency. Two rows can
   reach the bound only if their prefixes (`lead`), the first `s - bound + 1` columns, intersect.
   Boilerplate sorts last, so it generates no candidate pairs on its own.
4. Group similar rows into a *family*, partitioned into tiles of bounded size. Replicate each row to
   the tiles its prefix intersects. One task multiplies each tile pair, one column block at a time.

Three exact optimizations avoid the full product for large families, such as templated pages.
Equivalent rows (*twins*) differ only in n-grams unique to each, so one row represents the group.
*Core* rows of a family are guaranteed to match each other, and *loose* rows are guaranteed not to.

N-grams are compared by 64-bit hashes. Nothing is sampled, capped or estimated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import tile_product
from tallyhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    run_start_mask,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    join_with_prefilter,
    materialize_lookup,
    materialize_lookup_or_none,
    deduplicate_by_id,
    exclude_doc_ids,
)
from tallyhouse.llm.words import Words, hash_ngrams, lower_ascii
from tallyhouse.sources.scratch import keeps_only_its_result, materialize

# Width of the pruning block, as a multiple of the maximum fraction of unique n-grams in a row.
_BLOCK_MARGIN = Fraction(4, 3)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches (doc_id, text) documents whose n-gram Jaccard similarity is at least `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `words`
    words yields a single n-gram. A null text, or one without words, yields none and never matches.
    The threshold is compared in exact arithmetic, so a pair exactly at the threshold matches.

    Long texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by
    id. Other columns are ignored, and empty input produces empty output.

    Each tile is limited to roughly `tile_rows` rows and `tile_entries` n-grams. These limits bound
    task memory and do not affect results.
    """

    words: int = 5
    threshold: float = 0.75
    tile_rows: int = 512
    tile_entries: int = 2**18

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @keeps_only_its_result
    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id, class_id and n_links for each document.

        `component_id` is the minimum id in the connected component, and `class_id` is the minimum
        id with the same n-gram set. `n_links` counts the other documents this one matches. Pairs
        are not enumerated, and near-duplicates in a large family's core skip pairwise comparison.
        """
        classes, matrix = self._classes_and_matrix(docs)
        equivalent_rows = _find_equivalent_rows(matrix)
        matrix = self._with_cores(
            matrix
            if equivalent_rows is None
            else _collapse_equivalent_rows(matrix, equivalent_rows)
        )
        links = self._multiply(
            matrix, tile_product.link_summary, tile_product.LINK_SUMMARY
        )
        links = materialize(links.unionByName(_summarize_core_links(matrix)), "links")
        if equivalent_rows is not None:
            links = links.unionByName(_expand_equivalent_links(equivalent_rows, links))
        edges = links.filter("parent < class_id").select(
            col("class_id").alias("node"), "parent"
        )
        roots = connected_components(edges).withColumnRenamed("node", "class_id")
        summary = links.drop("parent").unionByName(roots, allowMissingColumns=True)
        agg_exprs = F.sum("links").alias("links"), F.min("parent").alias("parent")
        summary = materialize_lookup(
            _repartition_per_core(summary.groupBy("class_id").agg(*agg_exprs)), "linked"
        )
        return classes.join(summary, "class_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("parent", "class_id").alias("component_id"),
            "class_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct n-gram sets, and each document's class membership.

        Links are (left_id, right_id, overlap, similarity) rows between class ids, with
        left_id < right_id. Memberships are (doc_id, class_id) rows.
        """
        classes, matrix = self._classes_and_matrix(docs)
        links = self._multiply(
            matrix, tile_product.linked_pairs, tile_product.LINKED_PAIRS
        )
        return links, classes.select("doc_id", "class_id")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, preserving all columns."""
        return exclude_doc_ids(
            deduplicate_by_id(docs),
            self.components(docs).filter("doc_id != component_id"),
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _least_overlap(self) -> Column:
        """Return the minimum overlap required for a match: `ceil(threshold * size)`."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _classes_and_matrix(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        shingler = _Shingler(
            self.words, min(Fraction(1), (1 - self._ratio) * _BLOCK_MARGIN)
        )
        classes = _assign_equivalence_classes(texts, shingler)

        block = map_batches(texts, shingler.first_block, "doc_id long, gram long")
        doc_freqs = block.groupBy("gram").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
        unique_counts = (
            doc_freqs.filter("n = 1").groupBy("doc_id").agg(count("*").alias("private"))
        )
        candidates = classes.filter("doc_id = class_id AND size > 0").join(
            unique_counts, "doc_id", "left"
        )
        can_match = col("size") - coalesce("private", lit(0)) >= self._least_overlap()
        candidates = materialize_lookup(
            candidates.filter(can_match).select("class_id", "size", "copies"), "rows"
        )

        candidate_ids = candidates.select(col("class_id").alias("doc_id"))
        texts = join_with_prefilter(
            texts, candidate_ids, "doc_id", "left_semi", "within_reach"
        )
        ngram_sets = map_batches(
            texts, shingler.whole_sets, "class_id long, grams array<long>"
        )
        return classes, self._shared_columns(
            materialize(ngram_sets, "sets"), candidates
        )

    def _shared_columns(
        self, ngram_sets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Build the matrix: class_id, size, copies, shared `grams`, `lead` and `family`.

        `lead` is the prefix length. A row's family is keyed on the minimum class id that contains
        any n-gram in its prefix.
        """
        entries = ngram_sets.select("class_id", explode("grams").alias("gram"))
        columns = entries.groupBy("gram").agg(
            count("*").alias("n"), F.min("class_id").alias("first")
        )
        shared_entries = entries.join(
            materialize(columns.filter("n > 1"), "columns"), "gram"
        )
        ngrams_by_freq = sort_array(collect_list(struct("n", "gram", "first")))
        matrix = (
            shared_entries.groupBy("class_id")
            .agg(ngrams_by_freq.alias("shared"))
            .join(candidates, "class_id")
        )
        prefix_length = (size("shared") - self._least_overlap() + 1).cast("int")
        min_class_id = array_min(F.slice("shared.first", 1, col("lead")))
        matrix = matrix.withColumn("lead", prefix_length).filter("lead > 0")
        columns = (
            "class_id",
            "size",
            "copies",
            col("shared.gram").alias("grams"),
            "lead",
        )
        family = struct(
            min_class_id.alias("head"), lit(False).alias("core"), self._is_loose()
        )
        return materialize(matrix.select(*columns, family.alias("family")), "matrix")

    def _is_loose(self) -> Column:
        """Check whether a row has too few shared n-grams to match any row of equal or larger size.

        Two loose rows therefore never match, and equivalent rows match iff they are not loose.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        shared_count = size("shared").cast("long")
        return (
            shared_count * (denominator + numerator) < 2 * numerator * col("size")
        ).alias("loose")

    def _tile_counts(self, matrix: DataFrame) -> DataFrame:
        load_factor = greatest(
            count("*") / self.tile_rows, F.sum(size("grams")) / self.tile_entries
        )
        agg_exprs = ceil(load_factor).alias("tiles"), count("*").alias("members")
        return _repartition_per_core(matrix.groupBy("family").agg(*agg_exprs))

    def _with_cores(self, matrix: DataFrame) -> DataFrame:
        """Split a core (a clique of matching rows) out of each multi-tile family.

        Let M be the n-grams present in a majority of the family. The overlap of two rows is at
        least M minus what each lacks, and their union is at most M plus what each adds. They
        therefore match if each uses at most half of the slack, `(1 - threshold) * |M|`.
        """
        large_families = materialize_lookup_or_none(
            self._tile_counts(matrix).filter("tiles > 1"), "large_families"
        )
        if large_families is None:
            return matrix
        members = matrix.join(large_families, "family", "left_semi")
        entries = members.select(
            "family", "class_id", "size", explode("grams").alias("gram")
        )
        ngram_counts = entries.groupBy("family", "gram").agg(
            count("*").alias("holders")
        )
        majority_ngrams = (
            _repartition_per_core(ngram_counts)
            .join(large_families, "family")
            .filter("2 * holders > members")
        )
        majority_ngrams = materialize_lookup(
            majority_ngrams.select("family", "gram"), "usual_columns"
        )
        overlaps = entries.join(majority_ngrams, ["family", "gram"]).groupBy(
            "family", "class_id", "size"
        )
        majority_sizes = materialize_lookup(
            _repartition_per_core(
                majority_ngrams.groupBy("family").agg(count("*").alias("width"))
            ),
            "widths",
        )
        overlaps = _repartition_per_core(overlaps.agg(count("*").alias("held"))).join(
            majority_sizes, "family"
        )
        numerator, denominator = self._ratio.as_integer_ratio()
        slack_used = denominator * (col("width") - col("held")) + numerator * (
            col("size") - col("held")
        )
        core_rows = overlaps.filter(
            2 * slack_used <= (denominator - numerator) * col("width")
        )
        core_rows = materialize_lookup(
            core_rows.select("class_id", lit(True).alias("core")), "cores"
        )
        family = col("family").withField("core", col("core").isNotNull())
        return (
            matrix.join(core_rows, "class_id", "left")
            .withColumn("family", family)
            .drop("core")
        )

    def _multiply(
        self,
        matrix: DataFrame,
        product_fn: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group candidate rows by tile pair and apply `product_fn` to each group."""
        tiled = matrix.join(
            materialize_lookup(self._tile_counts(matrix), "tile_counts"), "family"
        )
        tiled = tiled.withColumn("part", pmod(xxhash64("class_id"), col("tiles")))
        prefix_ngram = explode(F.slice("grams", 1, col("lead"))).alias("gram")
        prefixes = tiled.select("class_id", "family", "part", prefix_ngram)
        prefix_index = prefixes.groupBy(
            "gram", col("family").alias("other_family")
        ).agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
        targets = prefixes.join(materialize(prefix_index, "holders"), "gram")
        targets = targets.filter("NOT family.core OR family != other_family")
        targets = targets.filter("NOT (family.loose AND other_family.loose)")
        targets = targets.select(
            "class_id", "other_family", "first_part", "last_part"
        ).distinct()
        targets = targets.withColumn(
            "other_part", explode(sequence("first_part", "last_part"))
        )
        targets = targets.select("class_id", "other_family", "other_part").distinct()

        tile = struct("family", "part")
        other_tile = struct(
            col("other_family").alias("family"), col("other_part").alias("part")
        )
        replicated = tiled.join(targets, "class_id").select(
            least(tile, other_tile).alias("left_tile"),
            greatest(tile, other_tile).alias("right_tile"),
            (tile <= other_tile).alias("on_left"),
            (tile >= other_tile).alias("on_right"),
            *("class_id", "size", "copies", "grams"),
        )
        ratio = self._ratio
        tile_pairs = replicated.groupBy("left_tile", "right_tile")
        return tile_pairs.applyInArrow(lambda rows: product_fn(rows, ratio), schema)


def _repartition_per_core(df: DataFrame) -> DataFrame:
    """Coalesce an aggregate to one partition per CPU core before it is materialized.

    The session's shuffle partitions are sized for the full n-gram table. For these much smaller
    tables, writing and reading one file per partition would cost more than the computation.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _find_equivalent_rows(matrix: DataFrame) -> DataFrame | None:
    """Return rows with the same size and shared n-grams as another row, or None if there are none.

    Each row has class_id, copies, `loose`, its group's minimum class id (`least_twin`) and its
    group's document count (`documents`).
    """
    digest = struct(*(xxhash64(lit(seed), "size", "grams") for seed in (0, 1)))
    rows = matrix.select("class_id", "copies", "family.loose", digest.alias("digest"))
    groups = rows.groupBy("digest").agg(
        F.min("class_id").alias("least_twin"),
        F.sum("copies").alias("documents"),
        count("*").alias("rows"),
    )
    groups = materialize_lookup_or_none(
        _repartition_per_core(groups).filter("rows > 1").drop("rows"), "twin_groups"
    )
    if groups is None:
        return None
    return materialize(rows.join(groups, "digest").drop("digest"), "twins")


def _collapse_equivalent_rows(
    matrix: DataFrame, equivalent_rows: DataFrame
) -> DataFrame:
    """Collapse each group of equivalent rows into its minimum class id, summing `copies`."""
    groups = materialize_lookup(
        equivalent_rows.select("class_id", "least_twin", "documents"), "least_twins"
    )
    representatives = matrix.join(groups, "class_id", "left").filter(
        "class_id = nvl(least_twin, class_id)"
    )
    return representatives.withColumn("copies", coalesce("documents", "copies")).select(
        *matrix.columns
    )


def _expand_equivalent_links(equivalent_rows: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize links within equivalent groups and links inherited from their representatives."""
    external_links = links.groupBy(col("class_id").alias("least_twin"))
    external_links = materialize_lookup(
        _repartition_per_core(external_links.agg(F.sum("links").alias("outward"))),
        "outward_links",
    )
    internal_count = when(~col("loose"), col("documents") - col("copies"))
    inherited_count = when(col("class_id") != col("least_twin"), col("outward"))
    total = (zeroifnull(internal_count) + zeroifnull(inherited_count)).alias("links")
    summary = equivalent_rows.join(external_links, "least_twin", "left")
    return summary.select("class_id", col("least_twin").alias("parent"), total).filter(
        "links > 0"
    )


def _summarize_core_links(matrix: DataFrame) -> DataFrame:
    """Summarize links within each core, where all pairs of rows are known to match."""
    core_rows = matrix.filter("family.core").select("family", "class_id", "copies")
    totals = core_rows.groupBy("family").agg(
        F.min("class_id").alias("parent"), F.sum("copies").alias("documents")
    )
    link_count = (col("documents") - col("copies")).alias("links")
    totals = materialize_lookup(_repartition_per_core(totals), "core_totals")
    return core_rows.join(totals, "family").select("class_id", "parent", link_count)


def _assign_equivalence_classes(texts: DataFrame, shingler: "_Shingler") -> DataFrame:
    """Return doc_id, n-gram set `size`, class_id and class size (`copies`) for each document."""
    digests = map_batches(
        texts, shingler.digests, "doc_id long, size long, digest binary"
    )
    digests = materialize(digests, "digests")
    groups = digests.filter("size > 0").groupBy("digest")
    groups = _repartition_per_core(
        groups.agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
    )
    return digests.join(
        materialize_lookup(groups.filter("copies > 1"), "classes"), "digest", "left"
    ).select(
        "doc_id",
        "size",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


@dataclass(frozen=True)
class _Shingler:
    """Converts batches of (id, text) into rows of the incidence matrix."""

    words: int
    block_share: Fraction

    def digests(self, batch: pa.RecordBatch) -> Columns:
        ngram_sets = self._sets(batch["text"])
        return (
            batch[0],
            list(map(len, ngram_sets)),
            list(map(xxhash.xxh3_128_digest, ngram_sets)),
        )

    def first_block(self, batch: pa.RecordBatch) -> Columns:
        ngram_sets = self._sets(batch["text"])
        ids = np.repeat(batch[0].to_numpy(), list(map(len, ngram_sets)))
        ngrams = np.concatenate(ngram_sets)
        in_block = ngrams <= np.uint64(int((2**64 - 1) * self.block_share))
        return ids[in_block], ngrams[in_block].view(np.int64)

    def whole_sets(self, batch: pa.RecordBatch) -> Columns:
        ngram_sets = self._sets(batch["text"])
        return batch[0], to_list_array(
            np.concatenate(ngram_sets).view(np.int64),
            lengths_to_offsets(list(map(len, ngram_sets))),
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct n-gram hashes, padding short texts to one n-gram."""
        words = Words.of(lower_ascii(texts))
        counts = words.counts()
        padding = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        ngrams = hash_ngrams(padded, self.words)
        starts = lengths_to_offsets(counts + padding)[:-1]
        ends = starts + np.maximum(counts + padding - self.words + 1, 0)
        sorted_hashes = (
            np.sort(ngrams[start:end]) for start, end in zip(starts, ends, strict=True)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]
