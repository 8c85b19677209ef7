"""Remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks so that each window of `min_words` words fits in one.
Each block is indexed by *seeds*: the minimizer (lowest-hash n-gram) of each of its windows. Equal
windows have the same seed at the same offset. A seed's *reference* is its first occurrence.

1. Each block is factored greedily, from left to right, against the reference blocks of its seeds.
   Factors are found by direct word comparison. Those of at least `min_words` are duplicates.
2. Windows that have a shared seed but cross a factor boundary remain unresolved. They can only
   duplicate other unresolved windows, so they are compared with each other: first within each
   task, which forwards a shared window only for its earliest document, and then across tasks.

The result is exact. A block is compared with one reference per seed, regardless of how many
documents share the passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, flatten, struct

from tallyhouse.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    run_start_mask,
    expand_counts,
)
from tallyhouse.llm.corpus import (
    join_with_prefilter,
    merge_spans,
    deduplicate_by_id,
    with_spans,
)
from tallyhouse.llm.words import Words, hash_ngrams, sliding_argmin
from tallyhouse.sources.scratch import keeps_only_its_result, materialize

MIN_WORDS = 50
BLOCK_WORDS = 2048

# Caps the per-task window cache to bound memory. Evicted windows are still compared across tasks.
_REMEMBERED_WINDOWS = 2**17


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Deduplicate passages in (doc_id, text) rows; return doc_id, n_words, n_removed and text.

    Each span from `duplicate_spans` is removed along with its trailing whitespace. The remaining
    text keeps its formatting. A null text stays null and has no words.

    Long texts are not truncated. Rows with a null id are dropped, and the rest are deduplicated by
    id. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    annotated = with_spans(texts, duplicate_spans(texts, min_words))
    cleaned = map_batches(
        annotated,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return cleaned.withColumn("text", col("text").cast("string"))


@keeps_only_its_result
def duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return maximal duplicate spans as (doc_id, start, end): 0-based, half-open word ranges.

    A word is a duplicate if it is among `min_words` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared verbatim. Repeats within one
    document are ignored, as are texts that are null or shorter than `min_words`. `block_words`
    limits the size of the rows that a very long text is split into, and does not affect the result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    parser = _BlockParser(min_words, block_words)
    links = _link_seeds_to_references(texts, parser)
    schema = "doc_id long, start int, end int, window binary"
    parsed = map_partitions(
        _with_references(texts, links, parser), parser.parse, schema
    )
    parsed = materialize(parsed, "factors")

    boundary_windows = parsed.filter(col("window").isNotNull())
    stats = boundary_windows.groupBy("window").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared = materialize(
        stats.filter("first_doc < last_doc").drop("last_doc"), "boundary_windows"
    )
    duplicates = boundary_windows.join(shared, "window").filter("doc_id > first_doc")
    spans = parsed.filter(col("window").isNull()).unionByName(
        duplicates.drop("first_doc")
    )
    return merge_spans(spans.drop("window"))


def _link_seeds_to_references(texts: DataFrame, parser: "_BlockParser") -> DataFrame:
    """For each seed shared by multiple documents, link every later occurrence to the first.

    Links are grouped by block pair: (doc_id, block, ref_doc, ref_block, seeds). Each entry in
    `seeds` holds the seed's word offset in the two blocks, (at, ref_at).
    """
    index = map_batches(
        texts, parser.seeds, "seed long, doc_id long, block int, at int"
    )
    index = materialize(index, "seeds")
    stats = index.groupBy("seed").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    postings = index.join(
        materialize(stats.filter("shared").select("seed"), "shared"), "seed"
    )
    postings = materialize(postings, "places")
    position = struct("doc_id", "block", "at")
    references = materialize(
        postings.groupBy("seed").agg(F.min(position).alias("ref")), "references"
    )
    links = postings.join(references, "seed").filter(position > col("ref"))
    ref_block = col("ref.doc_id").alias("ref_doc"), col("ref.block").alias("ref_block")
    seeds = collect_list(struct("at", col("ref.at").alias("ref_at"))).alias("seeds")
    return materialize(links.groupBy("doc_id", "block", *ref_block).agg(seeds), "links")


def _with_references(
    texts: DataFrame, links: DataFrame, parser: "_BlockParser"
) -> DataFrame:
    """Return each linked block's text, `linked` seeds and `references` in earlier documents."""
    linked_seeds = flatten(collect_list("seeds.at")).alias("linked")
    targets = links.groupBy("doc_id", "block").agg(linked_seeds)
    links = links.filter("ref_doc < doc_id")
    required_blocks = targets.select("doc_id", "block").union(
        links.select("ref_doc", "ref_block")
    )
    required_blocks = required_blocks.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )
    blocks = join_with_prefilter(
        texts, required_blocks, "doc_id", "inner", "wanted_blocks"
    )
    blocks = map_batches(blocks, parser.blocks, "doc_id long, block int, text binary")
    blocks = materialize(blocks, "blocks")

    excerpts = links.join(
        blocks.toDF("ref_doc", "ref_block", "text"), ["ref_doc", "ref_block"]
    )
    excerpts = excerpts.select("doc_id", "block", "text", "seeds.at", "seeds.ref_at")
    excerpts = map_batches(excerpts, parser.excerpts, excerpts.schema.toDDL())
    references = collect_list(struct("text", "at", "ref_at")).alias("references")
    references = excerpts.groupBy("doc_id", "block").agg(references)
    return blocks.join(targets, ["doc_id", "block"]).join(
        references, ["doc_id", "block"], "left"
    )


@dataclass(frozen=True)
class _BlockParser:
    """Arrow batch transforms. A window at word `start` belongs to block `start // block_words`."""

    min_words: int
    block_words: int

    @property
    def _seed_words(self) -> int:
        return (self.min_words + 2) // 3

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        """Build the seed index entries for a batch of (doc_id, text) documents."""
        words = Words.of(batch["text"])
        ngram_hashes, window_seeds = self._seeds_of(words)
        row, start = expand_counts(np.maximum(words.counts() - self.min_words + 1, 0))
        seed = window_seeds[words.bounds[row] + start]
        block = start // self.block_words
        is_run_start = run_start_mask(seed) | run_start_mask(block)
        row = row[is_run_start]
        seed = seed[is_run_start]
        block = block[is_run_start]
        offset = seed - words.bounds[row] - block * self.block_words
        return (
            ngram_hashes[seed].view(np.int64),
            batch["doc_id"].take(row),
            block,
            offset,
        )

    def blocks(self, batch: pa.RecordBatch) -> Columns:
        """Extract the text of the requested `blocks` from each (doc_id, text) document."""
        words = Words.of(batch["text"])
        row, _ = expand_counts(batch["blocks"].value_lengths().to_numpy())
        block = batch["blocks"].flatten().to_numpy()
        starts = words.bounds[row] + block.astype(np.int64) * self.block_words
        ends = np.minimum(
            starts + self.block_words + self.min_words - 1, words.bounds[row + 1]
        )
        return batch["doc_id"].take(row), block, list(map(words.passage, starts, ends))

    def excerpts(self, batch: pa.RecordBatch) -> Columns:
        """Trim reference blocks to the windows around their seeds, and shift `ref_at` to match."""
        words = Words.of(batch["text"])
        texts = []
        shifted_offsets = []
        for row, ref_offsets in enumerate(batch["ref_at"].to_pylist()):
            block_start, block_end = words.bounds[row : row + 2]
            start = max(min(ref_offsets) + self._seed_words - self.min_words, 0)
            end = min(block_start + max(ref_offsets) + self.min_words, block_end)
            texts.append(words.passage(block_start + start, end))
            shifted_offsets.append([offset - start for offset in ref_offsets])
        return batch["doc_id"], batch["block"], texts, batch["at"], shifted_offsets

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's confirmed duplicate spans and its unresolved windows with digests."""
        min_doc_ids = {}
        for batch in batches:
            if len(min_doc_ids) > _REMEMBERED_WINDOWS:
                min_doc_ids.clear()
            duplicates, unresolved = [], []
            for doc_id, start, end, digest in sorted(
                self._spans(batch), key=lambda span: span[:2]
            ):
                if digest is not None and doc_id <= min_doc_ids.get(digest, doc_id):
                    min_doc_ids[digest] = doc_id
                    unresolved.append((doc_id, start, end, digest))
                elif (
                    duplicates
                    and duplicates[-1][0] == doc_id
                    and start <= duplicates[-1][2]
                ):
                    duplicates[-1][2] = max(duplicates[-1][2], end)
                else:
                    duplicates.append([doc_id, start, end, None])
            yield list(zip(*duplicates, *unresolved, strict=True)) or [[]] * 4

    def _spans(self, batch: pa.RecordBatch) -> list[tuple[int, int, int, bytes | None]]:
        """Return each block's factors of at least `min_words` and boundary windows with digests."""
        words = Words.of(batch["text"])
        _, window_seeds = self._seeds_of(words)
        spans = []
        for offset, block in zip(words.bounds, batch.to_pylist(), strict=False):
            target_words = block["text"].split()
            seeds = (
                window_seeds[offset : offset + len(target_words) - self.min_words + 1]
                - offset
            )
            block_start = block["block"] * self.block_words
            for start, end, digest in self._parse_block(target_words, seeds, block):
                spans.append(
                    (block["doc_id"], block_start + start, block_start + end, digest)
                )
        return spans

    def _seeds_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash and the window's seed position for each starting word."""
        ngram_hashes = hash_ngrams(words.hashes(), self._seed_words)
        return ngram_hashes, sliding_argmin(
            ngram_hashes, self.min_words - self._seed_words + 1
        )

    def _parse_block(
        self, target_words: list[bytes], window_seeds: np.ndarray, block: dict
    ) -> Iterator[tuple[int, int, bytes | None]]:
        links = []
        for reference in block["references"] or ():
            ref_words = reference["text"].split()
            links += [
                (*pair, ref_words) for pair in zip(reference["at"], reference["ref_at"])
            ]
        is_unresolved = np.isin(window_seeds, block["linked"])
        first_window = np.searchsorted(
            window_seeds, np.arange(len(target_words) + 1)
        ).tolist()
        for pos, ref_pos, ref_words in sorted(links, key=lambda link: link[0]):
            if is_unresolved[first_window[pos] : first_window[pos + 1]].any():
                start, end = _longest_match(target_words, pos, ref_words, ref_pos)
                if end - start >= self.min_words:
                    is_unresolved[start : end - self.min_words + 1] = False
                    yield start, end, None
        for start in np.flatnonzero(is_unresolved).tolist():
            end = start + self.min_words
            yield start, end, xxhash.xxh3_128_digest(b" ".join(target_words[start:end]))


def _longest_match(
    words: list[bytes], pos: int, ref_words: list[bytes], ref_pos: int
) -> tuple[int, int]:
    """Extend the match at `pos` and `ref_pos` both ways, and return its range in `words`."""
    shift, start, end = ref_pos - pos, pos, pos
    min_start = max(0, -shift)
    max_end = min(len(words), len(ref_words) - shift)
    while start > min_start and words[start - 1] == ref_words[start - 1 + shift]:
        start -= 1
    while end < max_end and words[end] == ref_words[end + shift]:
        end += 1
    return start, end


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    num_removed = np.zeros(len(batch), np.int64)
    text_end = 0
    for row, spans in enumerate(batch["spans"].to_pylist()):
        cursor = text_end
        text_end = text_end + len(texts[row] or b"")
        if spans:
            starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
            )
            segments = []
            for span in spans:
                segments.append(words.data[cursor : starts[span["start"]]])
                cursor = starts[span["end"]]
                num_removed[row] += span["end"] - span["start"]
            texts[row] = b"".join([*segments, words.data[cursor:text_end]])
    return batch["doc_id"], words.counts(), num_removed, texts
