"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

The approximation file quantizes each vector component to a grid cell index. Scanning it gives lower
and upper bounds on every score, and a vector is pruned if its upper bound is below the lower bounds
of k others. The remaining candidates are scored exactly, highest upper bound first, until no
unscored candidate can displace the k-th result.

Queries and approximations are cogrouped by block, so neither is broadcast or must fit in one task.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm.batches import flatten_lists, to_list_array, expand_counts
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.sources.scratch import (
    keeps_only_its_result,
    materialize,
    materialize_with_count,
)

NUM_CELLS = 256
BLOCK_ROWS = 8192

# One row per block of vectors. `lows` and `highs` hold each cell's bounds, per dimension.
APPROXIMATION_SCHEMA = (
    "block long, ids array<long>, cells binary, lows array<double>, highs array<double>"
)

_QUERIES_PER_SCAN = 128

# Fraction of each tail excluded when fitting the grid, so outliers do not reduce its resolution.
_OUTLIER_FRACTION = 0.001

# Bounds are widened by this fraction of a score's largest possible terms to cover rounding error.
_ROUNDING_TOLERANCE = 2.0**-32

# Candidates scored per query in each round, as multiples of k. A final round scores all the rest.
_REFINEMENT_ROUND_SIZES = 2, 32


def to_fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """Return valid (vec_id, embedding) rows, quantizing each component x to floor(scale * x)."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(_is_finite()).select("vec_id", quantized.alias("embedding"))


@keeps_only_its_result
def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = False,
    cells: int = NUM_CELLS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, embedding) rows. Ties go to the smaller id, and `exclude_self` skips
    the query's own id. Scores are exact integers if both inputs are integral, otherwise doubles.
    Vectors that are null or contain a null or non-finite component are dropped. Shorter vectors are
    treated as zero-padded. `cells` (at most 256) and `block_rows` do not affect the result.

    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored,
    and empty input returns no rows.
    """
    queries, num_queries = materialize_with_count(_clean_vectors(queries), "queries")
    # Identical vectors tie for every query, so only the first few by id can reach the top k.
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = (
        _clean_vectors(vectors)
        .withColumn("copy", row_num)
        .filter(col("copy") <= k + exclude_self)
    )
    vectors, num_vectors = materialize_with_count(vectors.drop("copy"), "vectors")

    num_query_blocks, num_blocks = (
        max(1, ceil(n / block_rows)) for n in (num_queries, num_vectors)
    )
    query_blocks = queries.withColumn("query_block", _hash_block_id(num_query_blocks))
    query_blocks = query_blocks.withColumn("block", _explode_block_ids(num_blocks))
    approximations = build_approximation_file(vectors, num_blocks, cells)
    approximations = approximations.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )
    group_keys = "query_block", "block"
    cogrouped = query_blocks.groupBy(*group_keys).cogroup(
        approximations.groupBy(*group_keys)
    )
    scan = partial(_scan_block, k=k, exclude_self=exclude_self)
    bounds = cogrouped.applyInArrow(
        lambda query_block, block: scan(query_block, block),
        "query_id long, vec_id long, lower double, upper double",
    )
    return _refine_top_k(materialize(bounds, "bounds"), queries, vectors, k)


def build_approximation_file(
    vectors: DataFrame, num_blocks: int, cells: int = NUM_CELLS
) -> DataFrame:
    """Quantize finite vectors on per-block grids and materialize as `APPROXIMATION_SCHEMA` rows."""
    if not 1 <= cells <= 256:
        raise ValueError("a cell's number must fit in a byte")
    grouped = vectors.withColumn("block", _hash_block_id(num_blocks)).groupBy("block")
    approximations = grouped.applyInArrow(
        lambda block: _quantize_block(block, cells), APPROXIMATION_SCHEMA
    )
    return materialize(approximations, "approximations")


def _is_finite() -> Column:
    return forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    upcast_embedding = col("embedding").cast(
        "array<long>" if is_integral else "array<double>"
    )
    vectors = vectors.filter(_is_finite()).select(
        col("vec_id").cast("long"), upcast_embedding
    )
    return deduplicate_by_id(vectors, "vec_id", "embedding")


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1).cast("long")))


def _top_k_per_query(df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return each query's top `k` rows with their `rank`. Spark also limits before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc(score_col), "vec_id")
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _prune_candidates(
    candidates: DataFrame, scores: DataFrame, score_col: str, k: int
) -> DataFrame:
    """Drop candidates whose upper bound is below their query's k-th highest `score_col`."""
    thresholds = _top_k_per_query(scores, score_col, k).filter(col("rank") == k)
    thresholds = thresholds.select("query_id", col(score_col).alias("to_beat"))
    joined = candidates.join(thresholds, "query_id", "left")
    return joined.filter("to_beat IS NULL OR upper >= to_beat").drop("to_beat")


def _refine_top_k(
    bounds: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    pending = _prune_candidates(bounds, bounds, "lower", k)
    results = None
    for round_size in (*_REFINEMENT_ROUND_SIZES, None):
        batch = (
            _top_k_per_query(pending, "upper", round_size * k)
            if round_size
            else pending
        )
        scored = materialize(_compute_exact_scores(batch, queries, vectors), "scores")
        results = scored if results is None else results.union(scored)
        pending = pending.join(scored, ["query_id", "vec_id"], "left_anti")
        pending, num_pending = materialize_with_count(
            _prune_candidates(pending, results, "score", k), "unread"
        )
        if not num_pending:
            break
    return _top_k_per_query(results, "score", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _compute_exact_scores(
    pairs: DataFrame, queries: DataFrame, vectors: DataFrame
) -> DataFrame:
    pairs = pairs.select("query_id", "vec_id").join(vectors, "vec_id")
    pairs = pairs.join(queries.toDF("query_id", "query"), "query_id")
    terms = array_compact(
        zip_with("query", "embedding", lambda left, right: left * right)
    )
    pairs = pairs.withColumn("terms", terms)
    zero = lit(0).cast(pairs.schema["terms"].dataType.elementType)
    score = aggregate("terms", zero, lambda acc, x: acc + x)
    return pairs.select("query_id", "vec_id", score.alias("score"))


def _to_matrix(embeddings: pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dim` (default: the maximum length)."""
    values, offsets = flatten_lists(embeddings)
    row, column = expand_counts(np.diff(offsets))
    matrix = np.zeros(
        (len(embeddings), column.max(initial=0) + 1 if dim is None else dim)
    )
    in_bounds = column < matrix.shape[1]
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _quantize_block(block: pa.Table, cells: int) -> pa.Table:
    block = block.sort_by("vec_id")
    matrix = _to_matrix(block["embedding"])
    grid_min, grid_max = np.quantile(
        matrix, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION], axis=0
    )
    grid_range = np.where(grid_max > grid_min, grid_max - grid_min, 1)
    cell_ids = np.clip((matrix - grid_min) / grid_range * cells, 0, cells - 1).astype(
        np.uint8
    )
    # Bound each cell by the min and max of its actual values. Empty cells are never looked up.
    flat_idx = cell_ids + cells * np.arange(matrix.shape[1])
    lows, highs = np.zeros((2, cells * matrix.shape[1]))
    lows[flat_idx] = highs[flat_idx] = matrix
    np.minimum.at(lows, flat_idx, matrix)
    np.maximum.at(highs, flat_idx, matrix)

    def to_single_row(values: np.ndarray) -> pa.Array:
        return to_list_array(values, np.array([0, len(values)]))

    return pa.table(
        {
            "block": block["block"][:1],
            "ids": to_single_row(block["vec_id"].to_numpy()),
            "cells": [cell_ids.tobytes()],
            "lows": to_single_row(lows),
            "highs": to_single_row(highs),
        }
    )


def _scan_block(
    queries: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return score bounds for the block's vectors that could be in each query's top `k`."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if len(queries) and len(block):
        ids, lows, highs = (
            flatten_lists(block[name])[0] for name in ("ids", "lows", "highs")
        )
        cell_ids = np.frombuffer(block["cells"][0].as_py(), np.uint8).reshape(
            len(ids), -1
        )
        dim = cell_ids.shape[1]
        flat_idx = cell_ids + len(lows) // dim * np.arange(dim)
        centres = (lows / 2 + highs / 2)[flat_idx].T
        radii = (
            highs / 2
            - lows / 2
            + _ROUNDING_TOLERANCE * np.maximum(abs(lows), abs(highs))
        )[flat_idx].T
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = queries[start : start + _QUERIES_PER_SCAN]
            query_ids = batch["vec_id"].to_numpy()
            query_vecs = _to_matrix(batch["embedding"], dim)
            estimate = query_vecs @ centres
            margin = abs(query_vecs) @ radii
            is_eligible = (query_ids[:, None] != ids) | (not exclude_self)
            lower = np.where(is_eligible, estimate - margin, -np.inf)
            upper = estimate + margin
            row, column = np.nonzero(is_eligible & _candidate_mask(lower, upper, k))
            results.append(
                (query_ids[row], ids[column], lower[row, column], upper[row, column])
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "lower", "upper"])


def _candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Flag the vectors that could rank in the top `k`. Columns must be sorted by vector id."""
    if lower.shape[1] <= k:
        return np.ones(lower.shape, bool)
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    meets_threshold = lower >= threshold
    tie_break_rank = meets_threshold.cumsum(axis=1, dtype=np.int32) - meets_threshold
    return (upper > threshold) | ((upper == threshold) & (tie_break_rank < k))
