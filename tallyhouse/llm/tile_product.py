"""Per-task kernel of the Jaccard join, which multiplies two tiles of the incidence matrix.

Both tiles arrive as one table of class_id, size, copies and grams, with each row flagged `on_left`
or `on_right`. When a tile is multiplied by itself, its rows have both flags set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import flatten_lists, run_start_mask
from tallyhouse.llm.components import local_components

LINKED_PAIRS = "left_id long, right_id long, overlap long, similarity double"
LINK_SUMMARY = "class_id long, parent long, links long"

_COLUMNS_PER_BLOCK = 2048


def linked_pairs(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the row pairs whose Jaccard similarity is at least `threshold`."""
    left, right, overlap = _find_similar_pairs(rows, threshold)
    ids = rows["class_id"].to_numpy()
    sizes = rows["size"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "overlap": overlap,
            "similarity": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )


def link_summary(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return, per matched row, its local component's minimum id and its matching document count."""
    rows = rows.sort_by("class_id")
    left, right, _ = _find_similar_pairs(rows, threshold)
    ids = rows["class_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    degrees = np.zeros(len(rows), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    parents = ids[local_components(len(rows), left, right)]
    return pa.table({"class_id": ids, "parent": parents, "links": degrees}).filter(
        degrees > 0
    )


def _find_similar_pairs(
    rows: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap of each distinct pair that meets the threshold."""
    on_left = rows["on_left"].to_numpy()
    on_right = rows["on_right"].to_numpy()
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    overlaps = _compute_overlaps(*flatten_lists(rows["grams"]), on_left, on_right)
    # overlap / (x + y - overlap) >= t is equivalent to overlap * (1 + t) >= t * (x + y).
    sizes, (numer, denom) = rows["size"].to_numpy(), threshold.as_integer_ratio()
    is_similar = overlaps * (denom + numer) >= numer * np.add.outer(
        sizes[left], sizes[right]
    )
    if (on_left & on_right).any():
        is_similar = np.triu(is_similar, 1)
    left_idx, right_idx = np.nonzero(is_similar)
    return left[left_idx], right[right_idx], overlaps[is_similar]


def _compute_overlaps(
    ngrams: np.ndarray, offsets: np.ndarray, on_left: np.ndarray, on_right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying the two tiles over their shared columns."""
    sort_order = np.argsort(ngrams)
    row = np.repeat(np.arange(len(on_left)), np.diff(offsets))[sort_order]
    column = np.cumsum(run_start_mask(ngrams[sort_order])) - 1
    on_both = (np.bincount(column, on_left[row]) > 0) & (
        np.bincount(column, on_right[row]) > 0
    )
    is_shared = on_both & (np.bincount(column) > 1)
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]

    overlaps = np.zeros((on_left.sum(), on_right.sum()), np.int64)
    width = is_shared.sum()
    for first_column in range(0, width, _COLUMNS_PER_BLOCK):
        start, end = np.searchsorted(
            column, [first_column, first_column + _COLUMNS_PER_BLOCK]
        )
        block = np.zeros(
            (len(on_left), min(_COLUMNS_PER_BLOCK, width - first_column)), np.float32
        )
        block[row[start:end], column[start:end] - first_column] = 1
        overlaps += (block[on_left] @ block[on_right].T).astype(np.int64)
    return overlaps
