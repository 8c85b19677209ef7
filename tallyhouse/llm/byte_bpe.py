"""Byte-level BPE encoding and decoding, with the `tokenizers` library over Arrow batches.

A byte-level vocabulary maps every byte to a printable character, so any text can be encoded, and
a token may end in the middle of a character. Decoding therefore inverts the byte mapping and
concatenates a row's bytes before interpreting them as UTF-8.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_partitions,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The vocabulary file is broadcast, so files above this size are rejected.
MAX_VOCABULARY_BYTES = 64 * 2**20

# Limits on the per-task token cache: number of words, and length of a cached word.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 1000

# Bytes that map to their own printable Latin-1 character. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame,
    vocab_path: str | None = None,
    offsets: bool = False,
    verify: bool = False,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's text and return its integer `keys` and `ids`, without special tokens.

    `vocab_path` points to a byte-level tokenizer file and defaults to the one in TOKENIZER_DIR.
    With `offsets`, `starts` and `ends` give each token's code point range; tokens that split a
    character each span the whole character. Null and empty texts have no tokens. Long texts are not
    truncated, special token strings are treated as ordinary text, and invalid UTF-8 becomes U+FFFD.

    With `verify`, the ids are decoded again, and `lossless` flags whether they match the text.
    """
    definition = _broadcast_tokenizer(docs, vocab_path)
    encode_fn = partial(
        _encode_slices, definition=definition, offsets=offsets, verify=verify
    )
    columns = [*(f"`{key}` long" for key in keys), "ids array<int>"]
    columns += ["starts array<int>", "ends array<int>"] * offsets + [
        "lossless boolean"
    ] * verify
    return map_partitions(_sanitize_utf8(docs, keys), encode_fn, ", ".join(columns))


def decode(encoded: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Decode (doc_id, ids) rows into doc_id, ids, the exact token `bytes` and their UTF-8 `text`.

    A truncated character, such as at either end of a slice of ids, becomes U+FFFD in `text` only.
    A null or unknown id decodes to U+FFFD. A null `ids` array is treated as empty.
    """
    decode_fn = partial(
        _decode_slices, definition=_broadcast_tokenizer(encoded, vocab_path)
    )
    schema = "doc_id long, ids array<int>, bytes binary"
    decoded = map_partitions(encoded.select("doc_id", "ids"), decode_fn, schema)
    return decoded.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def round_trip(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Encode and decode within a single task, to verify that tokenization is lossless.

    Returns doc_id, `packed_ids` (little-endian, four bytes each), the decoded `bytes`, and
    `packed_offsets`: each token's (start, end) pair, as in `encode` and packed like the ids.
    """
    round_trip_fn = partial(
        _round_trip_slices, definition=_broadcast_tokenizer(docs, vocab_path)
    )
    schema = "doc_id long, packed_ids binary, bytes binary, packed_offsets binary"
    return map_partitions(_sanitize_utf8(docs), round_trip_fn, schema)


def _sanitize_utf8(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    return docs.select(*keys, make_valid_utf8("text").alias("text"))


def _broadcast_tokenizer(df: DataFrame, vocab_path: str | None) -> Broadcast:
    """Validate and broadcast the tokenizer definition, so executors do not need the file."""
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves texts unchanged"
        )
    if not build_byte_decoder().keys() <= set(config["model"]["vocab"]):
        raise ValueError(f"{path} lacks a token for some bytes, which would be dropped")
    return df.sparkSession.sparkContext.broadcast(definition)


def build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    shifted = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | shifted


def _build_token_bytes(definition: str) -> pa.Array:
    """Return token bytes indexed by id, with a final fallback entry for unknown ids."""
    config = json.loads(definition)
    to_latin1 = str.maketrans(build_byte_decoder())
    by_id = {token["id"]: token["content"].encode() for token in config["added_tokens"]}
    for token_text, token_id in config["model"]["vocab"].items():
        if token_id not in by_id:
            by_id[token_id] = token_text.translate(to_latin1).encode("latin-1")
    tokens = [
        by_id.get(token_id, _REPLACEMENT_CHAR_BYTES)
        for token_id in range(max(by_id) + 2)
    ]
    return pa.array(tokens, pa.large_binary())


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and of whitespace that follows non-whitespace.

    No match of the pre-tokenizer regex spans such a boundary. A boundary is skipped, which is safe,
    if the preceding character might be non-ASCII whitespace.
    """
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_ambiguous = (data[splits - 1] >= 0x80) & np.isin(
        data[splits - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[~is_ambiguous]] = is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """Encodes texts word by word, caching results to avoid tokenizing repeated words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.tokens = _build_token_bytes(definition)
        self._token_lengths = np.diff(flatten_bytes(self.tokens)[1])
        self._remembered: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's bounds within it."""
        word_bounds = _find_word_boundaries(data, text_bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        packed = pa.array(
            self._packed_ids(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, id_bounds = flatten_bytes(packed.take(words.indices))
        return (
            ids.view(np.int32),
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // 4,
        )

    def offsets(
        self,
        data: np.ndarray,
        text_bounds: np.ndarray,
        ids: np.ndarray,
        id_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end within its text, in code points."""
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        base = np.repeat(char_offsets[text_bounds[:-1]], np.diff(id_bounds))
        token_bounds = lengths_to_offsets(self._token_lengths[ids])
        return (
            char_offsets[token_bounds[:-1] + 1] - 1 - base,
            char_offsets[token_bounds[1:]] - base,
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            word_batch = [words[i] for i in indices]
            for i, word, ids in zip(
                indices, word_batch, self._tokenize(word_batch), strict=True
            ):
                packed[i] = ids
                has_capacity = len(self._remembered) < _MAX_CACHED_WORDS
                if has_capacity and len(word) <= _MAX_CACHED_WORD_BYTES:
                    self._remembered[word] = ids
        return packed

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return each word's ids as packed integers, using token lengths to find word bounds."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [[word.decode() for word in words]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        token_bounds = lengths_to_offsets(self._token_lengths[ids])
        id_bounds = np.searchsorted(
            token_bounds, lengths_to_offsets(list(map(len, words)))
        )
        return to_binary_array(ids, 4 * id_bounds).to_pylist()


def _encode_slices(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    offsets: bool,
    verify: bool,
) -> Iterator[Columns]:
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(definition.value)
        data, text_bounds = flatten_bytes(batch["text"])
        ids, id_bounds = encoder.encode(data, text_bounds)
        spans = encoder.offsets(data, text_bounds, ids, id_bounds) if offsets else ()
        columns = [
            *batch.columns[:-1],
            *(to_list_array(values, id_bounds) for values in (ids, *spans)),
        ]
        if verify:
            decoded = _decode_token_ids(encoder.tokens, ids, id_bounds)
            columns.append(pc.equal(decoded, to_binary_array(data, text_bounds)))
        yield columns


def _decode_slices(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[Columns]:
    tokens = None
    for batch in batches:
        tokens = tokens or _build_token_bytes(definition.value)
        yield batch["doc_id"], batch["ids"], _decode_token_ids(
            tokens, *flatten_lists(batch["ids"])
        )


def _round_trip_slices(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[Columns]:
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(definition.value)
        data, text_bounds = flatten_bytes(batch["text"])
        ids, id_bounds = encoder.encode(data, text_bounds)
        spans = np.column_stack(encoder.offsets(data, text_bounds, ids, id_bounds))
        packed_ids = to_binary_array(ids.astype("<u4"), 4 * id_bounds)
        packed_offsets = to_binary_array(spans.astype("<u4").ravel(), 8 * id_bounds)
        yield batch["doc_id"], packed_ids, _decode_token_ids(
            encoder.tokens, ids, id_bounds
        ), packed_offsets


def _decode_token_ids(
    tokens: pa.Array, ids: np.ndarray, id_bounds: np.ndarray
) -> pa.Array:
    """Return the concatenated token bytes for each row."""
    unknown_id = len(tokens) - 1
    ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(np.int32)
    data, token_bounds = flatten_bytes(tokens.take(ids))
    return to_binary_array(data, token_bounds[id_bounds])
