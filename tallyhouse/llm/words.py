"""Vectorized tokenization and hashing of words and word n-grams for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import to_binary_array, flatten_bytes, expand_counts

# SplitMix64 constants: the increment and the finalizer's multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, an invertible bit mixer, to each value in place."""
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`; text t starts at word `bounds[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        data, text_offsets = flatten_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = uint64_view[self.starts[word_idx] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(
            hashes, word_idx, _mix64(_mix64(chunks) + byte_offsets.view(np.uint64))
        )
        return _mix64(hashes + lengths.view(np.uint64) * _GOLDEN_RATIO_64)

    def passage(self, start: int, end: int) -> bytes:
        """Return the bytes spanning words `[start, end)`, without surrounding whitespace."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Return the texts as bytes with only A-Z lowercased. Nulls become empty."""
    data, offsets = flatten_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return to_binary_array(
        data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")), offsets
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram at each position by repeatedly doubling the window width."""
    hashes, width = word_hashes, 1
    while width < n:
        step = min(width, n - width)
        hashes = _mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in `values` of each sliding window's minimum, taking the first on ties."""
    minima = values
    offsets = np.zeros(len(values), np.int32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        right_is_smaller = minima[step:] < minima[:-step]
        offsets = offsets[:-step] + right_is_smaller * (
            offsets[step:] + step - offsets[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return np.arange(len(offsets)) + offsets
