"""Hashed character n-grams of a batch of texts, as a sparse TF-IDF matrix."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import run_start_mask

MAX_NGRAM_LENGTH = 3

# The feature index and the row index within a slice are packed into one 32-bit key.
_FEATURE_BITS = 18
NUM_FEATURES = 2**_FEATURE_BITS

# 2^32 divided by the golden ratio, the usual factor for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with at least one entry per row.

    Row r holds the `features` and `values` from `bounds[r]` to `bounds[r + 1]`.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row, given one value per stored matrix entry."""
        return np.add.reduceat(entries, self.bounds[:-1])


def _normalize_code_point(code: int) -> int:
    """Lowercase letters and marks. Map the rest to a space, as it has little language signal."""
    character = chr(code)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points, with single spaces around words, and their row indices."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {(text or b'').decode(errors='replace')} " for text in raw]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        _normalize_code_point(code) for code in distinct_codes
    ]
    codes = lookup_table[codes]
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.uint32), list(map(len, padded))
    )
    keep_mask = (
        (codes != ord(" ")) | run_start_mask(codes) | run_start_mask(row_indices)
    )
    return codes[keep_mask], row_indices[keep_mask]


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the occurrences of each hashed n-gram feature in each full text."""
    codes, row_indices = _extract_code_points(texts)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for end_offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[end_offset:]) * _HASH_MULTIPLIER
        start_rows = row_indices[: len(hashes)]
        key = (start_rows << _FEATURE_BITS) | (hashes >> (32 - _FEATURE_BITS))
        keys.append(key[start_rows == row_indices[end_offset:]])
    keys = np.concatenate(keys)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    bounds = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return SparseRows(
        bounds, distinct_keys % NUM_FEATURES, np.diff(run_starts, append=len(keys))
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF rows with sublinear (logarithmic) term frequencies."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    values /= np.repeat(np.sqrt(counts.row_sums(values**2)), np.diff(counts.bounds))
    return SparseRows(counts.bounds, counts.features, values)
