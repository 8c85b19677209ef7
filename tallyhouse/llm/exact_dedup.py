"""Exact deduplication by deterministic block labeling.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each run is assigned an
integer content id (the `name` column). Adjacent ids are then paired and the pairs labeled the same
way, level by level, until each text has a single id. Two texts are equal if and only if they end
with the same id at the same level. Ids come from comparing contents, so hash collisions cannot
merge distinct texts.

A block with a unique hash is assigned its id in place, so only texts that may share a block are
shuffled. Each later level shuffles only integers, and half as many as the previous level.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_partitions,
    expand_counts,
)
from tallyhouse.llm.corpus import (
    materialize_lookup,
    deduplicate_by_id,
    prefilter_by_keys,
    exclude_doc_ids,
)
from tallyhouse.llm.words import lower_ascii
from tallyhouse.sources.scratch import keeps_only_its_result, materialize

BLOCK_BYTES = 8192

# Each sorted partition assigns content ids from its own range of this size.
_NAMES_PER_PARTITION = 2**36

# A piece is a block or a pair of content ids. `pieces` is the text's piece count at this level.
_PLACE = "doc_id long, position int, pieces int"

# Computes a short label, such as a checksum, from a text's bytes after any case folding.
Labeller = Callable[[bytes], str]


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
    label: Labeller | None = None,
) -> DataFrame:
    """Return doc_id, keep_id, group_size and kept for each (doc_id, text) document.

    The largest id in each duplicate group is kept. With `fold_case`, ASCII case is ignored. Null
    text equals the empty string, and very long texts only need more levels. If `label` is given, a
    `label` column is added without an extra pass over the texts.

    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input produces empty output.
    """
    identities = document_identities(docs, fold_case, block_bytes, label)
    groups = identities.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize_lookup(groups.filter("group_size > 1"), "groups")
    keep_id = coalesce("keep_id", "doc_id")
    return identities.join(duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        *(["label"] if label else []),
    )


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        find_exact_duplicates(docs, fold_case).filter("NOT kept").select("doc_id")
    )
    return exclude_doc_ids(deduplicate_by_id(docs), duplicate_ids)


@keeps_only_its_result
def document_identities(
    docs: DataFrame,
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
    label: Labeller | None = None,
) -> DataFrame:
    """Return doc_id, level, name and the optional `label` for each document.

    The (level, name) identities are only comparable within a single result.
    """
    split_fn = partial(_split_into_blocks, fold_case=fold_case, block_bytes=block_bytes)
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    hash_blocks = partial(_hashed_blocks, cut=split_fn, label=label)
    hashed = map_batches(texts, hash_blocks, f"{_PLACE}, hash long, label string")
    # Fallback ids are negative so they cannot collide with the ids assigned by sorting.
    hashed = materialize(
        hashed.withColumn("own", -1 - monotonically_increasing_id()), "hashed"
    )
    levels = [_label_blocks(texts, hashed, split_fn)]
    max_blocks = levels[0].agg(F.max("pieces")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_named(_pair_adjacent_labels(levels[-1].filter("pieces > 1"))))
    identities_by_level = (
        level_df.filter("pieces = 1").select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, level_df in enumerate(levels)
    )
    identities = reduce(DataFrame.union, identities_by_level)
    if label is None:
        return identities
    return identities.join(
        hashed.filter("position = 0").select("doc_id", "label"), "doc_id"
    )


def _label_blocks(
    texts: DataFrame, hashed: DataFrame, cut: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Assign first-level content ids.

    Blocks of texts with a duplicate hash are sorted; other blocks keep their fallback id, `own`.
    """
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = hashed.join(
        materialize_lookup(duplicate_hashes, "repeated_hashes"), "hash", "left_semi"
    )
    texts = prefilter_by_keys(texts, candidates, "doc_id", "contested")
    # Materialize because range partitioning reads its input a second time to sample boundaries.
    blocks = materialize(map_batches(texts, cut, f"{_PLACE}, content binary"), "blocks")
    join_keys = ["doc_id", "position", "pieces"]
    labeled = hashed.join(_named(blocks), join_keys, "left")
    return materialize(
        labeled.select(*join_keys, coalesce("name", "own").alias("name")), "first_level"
    )


def _split_into_blocks(
    batch: pa.RecordBatch, fold_case: bool, block_bytes: int
) -> Columns:
    data, bounds = flatten_bytes(
        lower_ascii(batch["text"]) if fold_case else batch["text"]
    )
    counts = np.maximum(1, -(-np.diff(bounds) // block_bytes))
    row, position = expand_counts(counts)
    block_bounds = np.append(bounds[row] + position * block_bytes, bounds[-1])
    return (
        batch["doc_id"].take(row),
        position,
        counts[row],
        to_binary_array(data, block_bounds),
    )


def _hashed_blocks(
    batch: pa.RecordBatch,
    cut: Callable[[pa.RecordBatch], Columns],
    label: Labeller | None,
) -> Columns:
    """Return each block's location and hash, with the text's `label` on its first block."""
    doc_id, position, pieces, contents = cut(batch)
    contents = contents.to_pylist()
    labels = [None] * len(position)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(contents)
    )
    if label:
        for start in np.flatnonzero(position == 0).tolist():
            labels[start] = label(b"".join(contents[start : start + pieces[start]]))
    return doc_id, position, pieces, hashes.view(np.int64), labels


def _pair_adjacent_labels(level_df: DataFrame) -> DataFrame:
    """Pair adjacent content ids into the next level's pieces. An odd last id stays unpaired."""
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    return level_df.groupBy(
        "doc_id",
        shiftright("position", 1).alias("position"),
        shiftright(col("pieces") + 1, 1).alias("pieces"),
    ).agg(concat_ws(" ", left, right).cast("binary").alias("content"))


def _sort_key(content_col: str) -> Column:
    """Hash the content into a compact sort key. Collisions do not affect correctness."""
    return xxhash64(content_col)


def _named(pieces: DataFrame) -> DataFrame:
    """Replace each piece's content with an id shared only by equal contents.

    Range partitioning includes doc_id to avoid skew, so a block found in a third of the corpus is
    spread over many tasks. The ids it receives in different partitions are then merged.
    """
    partitioned = pieces.withColumn("key", _sort_key("content")).repartitionByRange(
        "key", "doc_id"
    )
    sorted_df = partitioned.sortWithinPartitions("key", "content")
    labeled = map_partitions(
        sorted_df, _label_sorted_runs, f"{_PLACE}, name long, edge binary"
    )
    labeled = materialize(labeled, "names")
    boundary_runs = labeled.filter(col("edge").isNotNull()).select("edge", "name")
    merged = boundary_runs.join(
        boundary_runs.groupBy("edge").agg(F.min("name").alias("united")), "edge"
    )
    id_map = materialize_lookup(
        merged.filter("name != united").select("name", "united"), "renamed"
    )
    return labeled.join(id_map, "name", "left").select(
        "doc_id", "position", "pieces", coalesce("united", "name").alias("name")
    )


def _label_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Assign an id to each run of equal contents in one sorted partition.

    Only contents with the partition's first or last key can also occur in another partition. These
    boundary runs are emitted again at the end, with their content in `edge` and a null location.
    """
    last_id = TaskContext.get().partitionId() * _NAMES_PER_PARTITION
    prev_content, first_key, boundary_runs = None, None, []
    for batch in batches:
        contents = batch["content"]
        keys = batch["key"].to_numpy()
        changes = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[contents[0].as_py() != prev_content], changes])
        content_ids = last_id + np.cumsum(is_run_start)
        last_id = content_ids[-1]
        prev_content = contents[-1].as_py()
        first_key = keys[0] if first_key is None else first_key
        boundary_keys = first_key, keys[-1]
        boundary_runs = [run for run in boundary_runs if run[0] in boundary_keys]
        for row in np.flatnonzero(is_run_start & np.isin(keys, boundary_keys)):
            boundary_runs.append((keys[row], content_ids[row], contents[row].as_py()))
        yield batch["doc_id"], batch["position"], batch["pieces"], content_ids, [
            None
        ] * len(batch)
    for _, content_id, content in boundary_runs:
        yield [None], [None], [None], [content_id], [content]
