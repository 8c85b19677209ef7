"""Connected components for in-memory and distributed graphs."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.llm.batches import Columns, map_partitions
from tallyhouse.llm.corpus import materialize_lookup
from tallyhouse.sources.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 2**19


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `size` - 1 with the minimum node in its component."""
    root = np.arange(size)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Contract (node, parent) edges, each with `parent < node`, into one star per component.

    Every node except its component's minimum appears once in the result, with that minimum as its
    parent. Large-star and small-star steps alternate (Kiveris et al., 2014), so a chain converges
    in a logarithmic number of iterations. A node's neighbours are never collected into a list.

    Each iteration costs several shuffles regardless of edge count, so tasks first contract their
    edges locally, about `edges_per_task` at a time. A graph within that limit needs no iterations.
    """
    edges, num_edges = materialize_with_count(edges.select("node", "parent"), "edges")
    num_tasks = max(1, ceil(num_edges / edges_per_task))
    contract_fn = partial(_contract_partition, most_edges=edges_per_task)
    edges = map_partitions(
        edges.coalesce(num_tasks), contract_fn, "node long, parent long"
    )
    if num_tasks == 1:
        return materialize(edges, "edges")
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _contract_partition(
    batches: Iterator[pa.RecordBatch], most_edges: int
) -> Iterator[Columns]:
    """Contract one partition's edges into stars, preserving connectivity."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(
            np.array([batch["node"].to_numpy(), batch["parent"].to_numpy()], np.int64)
        )
        num_buffered += len(batch)
        if num_buffered > most_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_components(len(nodes), *node_indices.reshape(endpoints.shape))]
    return nodes[roots < nodes], roots[roots < nodes]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    as_child = edges.select("node", lit(1).alias("parents"), lit(0).alias("children"))
    as_parent = edges.select("parent", lit(0), lit(1))
    role_count = (F.sum("parents") + F.max("children")).alias("roles")
    return (
        as_child.union(as_parent)
        .groupBy("node")
        .agg(role_count)
        .filter("roles > 1")
        .isEmpty()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return materialize_lookup(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "least_parents"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each child to its minimum grandparent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its minimum parent."""
    joined = edges.join(_get_min_parents(edges), "node")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()
